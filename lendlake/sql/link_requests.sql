link_requests AS (
    SELECT r.seq, r.loan_id, r.copy_id, l.user_id AS borrower_id,
        CASE
            WHEN r.loan_id IS NOT NULL AND l.loan_id IS NULL THEN 'unknown_loan'
            WHEN r.copy_id IS NOT NULL AND c.copy_id IS NULL THEN 'unknown_copy'
        END AS fault,
        l.loan_id IS NOT NULL AND l.returned_date IS NULL AND c.copy_id IS NOT NULL AS adds
    FROM (SELECT DISTINCT * FROM desk_requests WHERE kind = 'link') r
    LEFT JOIN loans l ON l.loan_id = r.loan_id
    LEFT JOIN copies c ON c.copy_id = r.copy_id
),
open_links AS (
    SELECT copy_id, user_id AS borrower_id
    FROM loans_copies JOIN loans USING (loan_id)
    WHERE returned_date IS NULL AND copy_id IS NOT NULL
),
link_decisions AS (
    SELECT seq, loan_id, copy_id,
        coalesce(fault, if(coalesce(stored, 0) + added >= 3, 'limit_reached', 'accepted')) AS status
    FROM (
        SELECT *, sum(adds::INT) OVER (PARTITION BY copy_id ORDER BY seq) - adds::INT AS added
        FROM link_requests
    )
    LEFT JOIN (SELECT copy_id, count(*) AS stored FROM open_links GROUP BY copy_id) USING (copy_id)
)
