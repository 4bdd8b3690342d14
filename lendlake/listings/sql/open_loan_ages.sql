SELECT loan_id, greatest(DATE '2024-01-15' - loan_date, 0)::INT AS days_out
FROM loans
WHERE returned_date IS NULL
