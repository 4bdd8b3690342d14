WITH unreturned AS (
    SELECT copy_id
    FROM loans_copies
    WHERE loan_id IS NOT NULL
        AND loan_id NOT IN (SELECT loan_id FROM loans WHERE returned_date IS NOT NULL)
)
SELECT book_id, title, count(*) AS n_open_loans
FROM unreturned JOIN copies USING (copy_id) JOIN books USING (book_id)
GROUP BY ALL
HAVING n_open_loans >= 10
