extension_requests AS (
    SELECT seq, loan_id, days, requested_at::DATE AS today,
        row_number() OVER (PARTITION BY loan_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM desk_requests WHERE kind = 'extend')
),
turns(loan_id, returned, turn, status, due_date) AS (
    SELECT loan_id, returned_date IS NOT NULL, 0::BIGINT, NULL::VARCHAR, due_date FROM loans
    UNION ALL
    SELECT loan_id, returned, turn, outcome, if(outcome = 'accepted', due_date + days, due_date)
    FROM (
        SELECT t.loan_id, t.returned, r.turn, t.due_date, r.days,
            CASE
                WHEN t.returned THEN 'already_returned'
                WHEN r.days NOT BETWEEN DATE '0001-01-01' - t.due_date AND r.today + 60 - t.due_date
                    THEN 'beyond_cap'
                ELSE 'accepted'
            END AS outcome
        FROM turns t JOIN extension_requests r ON r.loan_id = t.loan_id AND r.turn = t.turn + 1
    )
),
extension_decisions AS (
    SELECT seq, loan_id, days, coalesce(status, 'unknown_loan') AS status, due_date
    FROM extension_requests LEFT JOIN turns USING (loan_id, turn)
)
