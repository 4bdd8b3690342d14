SELECT library_id, arg_min_null(book_type, copy_id) AS book_type
FROM copies JOIN books USING (book_id)
WHERE library_id IS NOT NULL
GROUP BY library_id
