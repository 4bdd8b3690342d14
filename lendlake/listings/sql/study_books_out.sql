SELECT loan_id, copy_id, title, book_type, due_date
FROM loans JOIN loans_copies USING (loan_id) JOIN copies USING (copy_id) JOIN books USING (book_id)
WHERE returned_date IS NULL AND book_type IN ('Lektira', 'Znanstvena', 'Stručna')
