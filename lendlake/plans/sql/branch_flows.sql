WITH flows AS (
    SELECT copies.library_id AS owner_library_id, loans.library_id AS lender_library_id,
        count(*) AS n_links, count(DISTINCT copy_id) AS n_copies
    FROM loans_copies JOIN loans USING (loan_id) JOIN copies USING (copy_id)
    WHERE copies.library_id <> loans.library_id
    GROUP BY ALL
)
SELECT there.*, there.n_links - coalesce(back.n_links, 0) AS net_links
FROM flows there
LEFT JOIN flows back
    ON back.owner_library_id = there.lender_library_id
    AND back.lender_library_id = there.owner_library_id
