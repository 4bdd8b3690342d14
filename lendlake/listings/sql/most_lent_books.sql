SELECT book_id, title, count(*) AS n_links
FROM books JOIN copies USING (book_id) JOIN loans_copies USING (copy_id)
GROUP BY ALL
ORDER BY n_links DESC, book_id
LIMIT 10
