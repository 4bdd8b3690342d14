overdue AS (
    SELECT *, least(returned_date, DATE '2024-01-15') AS last_day
    FROM loans
    WHERE due_date < last_day
),
overdue_charges AS (
    SELECT loan_id, count(DISTINCT copy_id) AS n_copies, sum(rate) AS fee
    FROM overdue
    JOIN (SELECT DISTINCT * FROM loans_copies) USING (loan_id)
    JOIN copies USING (copy_id)
    JOIN books USING (book_id)
    JOIN daily_rates
        ON school_reading = (book_type = 'Lektira') AND day > due_date AND day <= last_day
    GROUP BY loan_id
)
