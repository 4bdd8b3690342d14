WITH covered AS (
    SELECT copy_id, loan_id, day
    FROM loans_copies
    JOIN loans USING (loan_id)
    JOIN generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) days(day)
        ON day BETWEEN loan_date AND greatest(loan_date, coalesce(returned_date, DATE '9999-12-31'))
)
SELECT copy_id, count(DISTINCT loan_id) AS n_loans, count(DISTINCT day)::INT AS days_out,
    days_out / 365 AS utilization
FROM copies LEFT JOIN covered USING (copy_id)
GROUP BY copy_id
