WITH lendings AS (
    SELECT title, loan_date, coalesce(strftime(loan_date, '%Y-%m') = '2023-12', false) AS in_period
    FROM copies
    JOIN books USING (book_id)
    LEFT JOIN loans_copies USING (copy_id)
    LEFT JOIN loans USING (loan_id)
)
SELECT title, 'Posuđeno' AS loan_status FROM (SELECT DISTINCT * FROM lendings WHERE in_period)
UNION ALL
SELECT DISTINCT title, NULL FROM lendings WHERE NOT in_period
