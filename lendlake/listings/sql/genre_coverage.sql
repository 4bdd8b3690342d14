WITH labelled AS (
    SELECT book_id, coalesce(book_type, 'Nepoznato') AS genre FROM books
),
grid AS (
    SELECT library_id, unnest((SELECT list(DISTINCT genre) FROM labelled)) AS genre FROM libraries
)
SELECT library_id, genre, count(copy_id) AS n_copies
FROM grid LEFT JOIN (FROM copies JOIN labelled USING (book_id)) USING (library_id, genre)
GROUP BY ALL
