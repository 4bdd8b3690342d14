SELECT loan_id, due_date,
    greatest(due_date, least(due_date + (due_date - loan_date)::INT, DATE '2024-01-15' + 60))
        AS renewed_due_date
FROM loans
WHERE returned_date IS NULL AND due_date > loan_date
