SELECT user_id,
    count(*) FILTER (loan_date < DATE '2022-01-15' AND returned_date < DATE '2022-01-15')
        AS n_detached,
    count(loan_id) - n_detached AS n_kept,
    CASE
        WHEN n_detached = 0 THEN 'untouched'
        WHEN n_kept > 0 OR user_id IN (SELECT user_id FROM desk_requests) THEN 'trimmed'
        ELSE 'erased'
    END AS outcome
FROM users LEFT JOIN loans USING (user_id)
GROUP BY user_id
