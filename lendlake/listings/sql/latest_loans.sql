SELECT user_id, loan_date, loan_id
FROM loans
WHERE user_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY loan_date DESC) = 1
