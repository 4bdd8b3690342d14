WITH
-- include: link_requests
SELECT seq, loan_id, copy_id, borrower_id,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN borrower_id IS NOT NULL AND coalesce(stored, 0) + added >= 3 THEN 'limit_reached'
        ELSE 'accepted'
    END AS status
FROM (
    SELECT *, sum(adds::INT) OVER (PARTITION BY borrower_id ORDER BY seq) - adds::INT AS added
    FROM link_requests
)
LEFT JOIN (SELECT borrower_id, count(*) AS stored FROM open_links GROUP BY ALL) USING (borrower_id)
