WITH readings AS (
    SELECT user_id, book_id, count(*) OVER (PARTITION BY book_id) AS n_readers
    FROM loans JOIN loans_copies USING (loan_id) JOIN copies USING (copy_id)
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    GROUP BY user_id, book_id
    QUALIFY n_readers >= 5
)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS n_shared,
    n_shared / (a.n_readers + b.n_readers - n_shared) AS similarity
FROM readings a JOIN readings b ON a.user_id = b.user_id AND a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.n_readers, b.n_readers
HAVING 5 * n_shared >= a.n_readers + b.n_readers - n_shared
