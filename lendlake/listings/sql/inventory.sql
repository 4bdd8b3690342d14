SELECT copy_id, title, name AS library_name
FROM copies LEFT JOIN books USING (book_id) LEFT JOIN libraries USING (library_id)
