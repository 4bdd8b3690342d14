WITH closings AS (
    SELECT loan_id, arg_min(requested_at::DATE, seq) AS closed_on
    FROM desk_requests JOIN loans USING (loan_id)
    WHERE kind = 'return' AND returned_date IS NULL AND requested_at::DATE >= loan_date
    GROUP BY loan_id
)
SELECT library_id, count(closed_on) AS n_returned, count(*) FILTER (closed_on > due_date) AS n_late,
    count(*) FILTER (returned_date IS NULL AND closed_on IS NULL) AS n_open
FROM loans LEFT JOIN closings USING (loan_id)
GROUP BY library_id
