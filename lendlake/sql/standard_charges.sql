branch_genres AS (
    SELECT library_id, arg_min_null(book_type, copy_id) AS genre
    FROM copies JOIN books USING (book_id)
    GROUP BY library_id
),
standard_charges AS NOT MATERIALIZED (
    SELECT loans.*, day, rate
    FROM loans
    JOIN branch_genres USING (library_id)
    JOIN daily_rates
        ON school_reading = (genre = 'Lektira')
        AND day BETWEEN loan_date AND greatest(loan_date, DATE '2024-01-15')
)
