WITH entries AS (
    SELECT book_id, book_author_id, format('{}, {}; ', surname, name[1:1]) AS entry
    FROM book_authors JOIN authors USING (author_id)
    WHERE authorship_type = 'Glavni'
)
SELECT title, release_date, string_agg(entry, '' ORDER BY book_author_id) AS main_authors
FROM entries JOIN books USING (book_id)
WHERE book_type = 'Znanstvena'
GROUP BY ALL
