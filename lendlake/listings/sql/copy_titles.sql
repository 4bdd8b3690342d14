SELECT copy_id, book_id, title FROM copies JOIN books USING (book_id)
