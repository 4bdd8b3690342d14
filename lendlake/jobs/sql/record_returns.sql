WITH requests AS (
    SELECT DISTINCT seq, loan_id, requested_at::DATE AS today
    FROM desk_requests
    WHERE kind = 'return'
),
judged AS (
    SELECT seq, loan_id, today, due_date,
        CASE
            WHEN loan_date IS NULL THEN 'unknown_loan'
            WHEN returned_date IS NOT NULL OR bool_or(today >= loan_date) OVER earlier
                THEN 'already_returned'
            WHEN today < loan_date THEN 'before_loan'
            ELSE 'accepted'
        END AS status
    FROM requests LEFT JOIN loans USING (loan_id)
    WINDOW earlier AS (
        PARTITION BY loan_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT seq, loan_id, status, if(status = 'accepted', today, NULL) AS returned_date,
    if(returned_date < due_date, 0, returned_date - due_date)::INT AS days_late
FROM judged
