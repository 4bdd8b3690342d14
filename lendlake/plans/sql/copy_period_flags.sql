SELECT copy_id, title,
    count(DISTINCT loan_id) FILTER (strftime(loan_date, '%Y-%m') = '2023-12') AS n_loans,
    if(n_loans > 0, 'Posuđeno', NULL) AS loan_status
FROM copies
LEFT JOIN books USING (book_id)
LEFT JOIN loans_copies USING (copy_id)
LEFT JOIN loans USING (loan_id)
GROUP BY copy_id, title
