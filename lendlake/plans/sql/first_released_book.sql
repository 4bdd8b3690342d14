WITH listed AS (
    SELECT a.author_id, a.name, a.surname, b.title,
        (
            SELECT count(*)
            FROM book_authors c
            WHERE c.author_id = a.author_id AND c.book_id = b.book_id
        )
            AS own_credits
    FROM (
        SELECT *, (
            SELECT min(release_date)
            FROM book_authors c JOIN books USING (book_id)
            WHERE c.author_id = authors.author_id
        ) AS debut
        FROM authors
    ) a
    LEFT JOIN books b ON b.release_date = a.debut
)
SELECT author_id, name, surname, unnest(repeat([title], greatest(own_credits, 1))) AS first_title
FROM listed
