SELECT book_id, title, coalesce(book_type, 'Nepoznato') AS genre FROM books
