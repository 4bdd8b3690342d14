SELECT * FROM loans WHERE due_date < coalesce(returned_date, DATE '2024-01-15')
