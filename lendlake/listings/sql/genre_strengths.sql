SELECT library_id, coalesce(book_type, 'Nepoznato') AS genre, count(*) AS n_copies
FROM libraries JOIN copies USING (library_id) JOIN books USING (book_id)
GROUP BY ALL
ORDER BY library_id, n_copies DESC, genre
