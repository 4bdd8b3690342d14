WITH art_credits AS (
    SELECT author_id, book_id
    FROM book_authors
    WHERE book_id IN (SELECT book_id FROM books WHERE book_type = 'Umjetnička')
)
SELECT countries.name AS country_name, count(DISTINCT book_id) AS n_books
FROM art_credits JOIN authors USING (author_id) JOIN countries USING (country_id)
GROUP BY country_name
ORDER BY count(DISTINCT author_id) DESC, country_name
