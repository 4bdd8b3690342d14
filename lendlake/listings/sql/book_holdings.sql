SELECT book_id, title, count(*) AS n_copies FROM books JOIN copies USING (book_id) GROUP BY ALL
