WITH seconds AS (
    SELECT DISTINCT country_id, book_id, title, release_date
    FROM authors JOIN book_authors USING (author_id) JOIN books USING (book_id)
    QUALIFY dense_rank() OVER (PARTITION BY country_id ORDER BY release_date, book_id) = 2
)
SELECT country_id, name AS country_name, book_id, title, release_date
FROM countries LEFT JOIN seconds USING (country_id)
