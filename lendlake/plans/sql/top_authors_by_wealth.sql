WITH earnings AS (
    SELECT DISTINCT author_id, book_id,
        (SELECT count(*) FROM copies WHERE copies.book_id = book_authors.book_id) AS n_copies,
        count(*) OVER (PARTITION BY book_id) AS n_credits
    FROM book_authors
)
SELECT author_id, name, surname,
    round(sum(sqrt(n_copies / n_credits))::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS wealth
FROM earnings JOIN authors USING (author_id)
WHERE n_copies > 0
GROUP BY ALL
ORDER BY wealth DESC, author_id
LIMIT 10
