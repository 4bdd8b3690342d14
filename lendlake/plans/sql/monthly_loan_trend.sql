WITH grid AS (
    SELECT library_id, unnest((
        SELECT generate_series(
            date_trunc('month', min(loan_date)), max(loan_date), INTERVAL 1 MONTH
        )
        FROM loans
    )) AS month
    FROM libraries
),
counts AS (
    SELECT grid.*, count(loan_id) AS n
    FROM grid
    LEFT JOIN loans ON loans.library_id = grid.library_id AND date_trunc('month', loan_date) = month
    GROUP BY ALL
)
SELECT now.library_id, strftime(now.month, '%Y-%m') AS loan_month, now.n AS n_loans,
    max(past.n) FILTER (date_diff('month', past.month, now.month) = 12) AS n_year_before,
    (now.n - n_year_before) / nullif(n_year_before, 0) AS growth,
    sum(past.n) FILTER (date_diff('month', past.month, now.month) < 12)::BIGINT AS n_last_12_months
FROM counts now JOIN counts past ON past.library_id = now.library_id AND past.month <= now.month
GROUP BY now.library_id, now.month, now.n
