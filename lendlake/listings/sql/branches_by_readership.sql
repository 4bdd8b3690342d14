SELECT library_id, count(*) AS n_loans
FROM loans
WHERE library_id IS NOT NULL
GROUP BY library_id
ORDER BY count(DISTINCT user_id) DESC, library_id
