SELECT user_id, count(*) AS n_open_loans
FROM loans
WHERE returned_date IS NULL AND user_id IS NOT NULL
GROUP BY user_id
HAVING n_open_loans >= 3
