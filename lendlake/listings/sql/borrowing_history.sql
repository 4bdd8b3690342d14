SELECT loan_id, loan_date, user_id, surname, copy_id, title
FROM users
JOIN loans USING (user_id)
JOIN loans_copies USING (loan_id)
JOIN copies USING (copy_id)
JOIN books USING (book_id)
