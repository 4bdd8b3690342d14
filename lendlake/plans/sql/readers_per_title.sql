WITH readers AS (
    SELECT DISTINCT title, user_id
    FROM loans_copies
    JOIN loans USING (loan_id)
    JOIN copies USING (copy_id)
    JOIN books USING (book_id)
    WHERE user_id IN (SELECT user_id FROM users)
)
SELECT title, count(*) AS n_readers FROM readers GROUP BY title
