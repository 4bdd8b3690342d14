SELECT user_id, name, surname, count(DISTINCT loan_id) AS n_loans, min(due_date) AS oldest_due_date,
    list_sort(list_distinct(list(title))) AS titles
FROM users
JOIN loans USING (user_id)
LEFT JOIN loans_copies USING (loan_id)
LEFT JOIN copies USING (copy_id)
LEFT JOIN books USING (book_id)
WHERE returned_date IS NULL AND due_date < DATE '2024-01-15'
GROUP BY ALL
