SELECT DISTINCT author_id, surname, book_id, title
FROM authors JOIN book_authors USING (author_id) JOIN books USING (book_id)
