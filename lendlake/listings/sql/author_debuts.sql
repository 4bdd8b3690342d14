SELECT author_id, min(release_date) AS debut_date
FROM book_authors LEFT JOIN books USING (book_id)
WHERE author_id IS NOT NULL
GROUP BY author_id
