SELECT book_author_id, author_id, release_date,
    lead(release_date) OVER (
        PARTITION BY author_id ORDER BY release_date NULLS LAST, book_author_id
    ) AS next_release_date
FROM book_authors LEFT JOIN books USING (book_id)
WHERE author_id IS NOT NULL
