WITH works AS (
    SELECT DISTINCT author_id, book_id, title, release_date
    FROM book_authors JOIN books USING (book_id)
)
SELECT author_id, name, surname, book_id, title, release_date,
    count(book_id) OVER (PARTITION BY author_id) AS n_books
FROM authors LEFT JOIN works USING (author_id)
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY release_date, book_id) = 1
