SELECT * EXCLUDE (returned_date)
FROM loans
WHERE returned_date IS NULL AND due_date = DATE '2024-01-15'
