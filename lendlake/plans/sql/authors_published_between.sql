SELECT author_id, name, surname
FROM authors
WHERE author_id IN (
    SELECT author_id
    FROM book_authors JOIN books USING (book_id)
    WHERE year(release_date) BETWEEN 2019 AND 2022
)
