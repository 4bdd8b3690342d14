SELECT loan_id,
    if(
        returned_date IS NULL,
        if(due_date < DATE '2024-01-15', 'overdue', 'out'),
        if(returned_date > due_date, 'returned_late', 'returned')
    ) AS state
FROM loans
