SELECT user_id, surname, loan_id, due_date
FROM users LEFT JOIN (FROM loans WHERE returned_date IS NULL) USING (user_id)
