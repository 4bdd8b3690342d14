SELECT loan_id, library_id, user_id, loan_date, due_date, returned_date FROM loans
