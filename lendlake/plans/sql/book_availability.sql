WITH open_links AS (
    SELECT copy_id, loan_id, due_date
    FROM loans_copies JOIN loans USING (loan_id)
    WHERE returned_date IS NULL
)
SELECT book_id, library_id, count(DISTINCT copy_id) AS n_copies,
    count(*) FILTER (loan_id IS NULL) AS n_available, min(due_date) AS next_due_date
FROM copies LEFT JOIN open_links USING (copy_id)
WHERE book_id IS NOT NULL AND library_id IS NOT NULL
GROUP BY ALL
