SELECT library_id,
    round((count(*) / count(DISTINCT user_id))::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS mean_loans
FROM loans
WHERE user_id IS NOT NULL
GROUP BY library_id
