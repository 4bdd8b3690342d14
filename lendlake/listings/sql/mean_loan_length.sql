SELECT library_id,
    round(avg(returned_date - loan_date)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS mean_days
FROM loans
WHERE returned_date >= loan_date
GROUP BY library_id
