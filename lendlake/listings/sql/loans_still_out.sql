SELECT * EXCLUDE (returned_date), due_date IS NOT NULL AS has_due_date
FROM loans
WHERE returned_date IS NULL
