WITH grid AS (
    SELECT author_id, name, surname,
        unnest((SELECT list(DISTINCT book_type) FROM books)) AS book_type
    FROM authors
),
lendings AS (
    SELECT author_id, book_type, count(*) AS n
    FROM loans_copies
    JOIN copies USING (copy_id)
    JOIN books USING (book_id)
    JOIN book_authors USING (book_id)
    GROUP BY ALL
)
SELECT author_id, name, surname, coalesce(book_type, 'Nepoznato') AS genre,
    coalesce(n, 0) AS n_loans
FROM grid LEFT JOIN lendings USING (author_id, book_type)
ORDER BY author_id, n_loans DESC, genre
