SELECT DISTINCT author_id, book_id, sqrt(n_copies / count(*) OVER (PARTITION BY book_id)) AS share
FROM book_authors
JOIN (SELECT book_id, count(*) AS n_copies FROM copies GROUP BY ALL) USING (book_id)
QUALIFY author_id IS NOT NULL
