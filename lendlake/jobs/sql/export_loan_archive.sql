SELECT strftime(loan_date, '%Y-%m') AS loan_month, count(*) AS n_rows,
    count(DISTINCT loan_id) AS n_loans,
    count(DISTINCT loan_id) FILTER (returned_date IS NULL) AS n_open_loans,
    count(DISTINCT books.book_id) AS n_books
FROM loans
LEFT JOIN loans_copies USING (loan_id)
LEFT JOIN copies USING (copy_id)
LEFT JOIN books ON books.book_id = copies.book_id
GROUP BY ALL
