WITH counts AS (
    SELECT loans.library_id, year(loan_date)::INT AS loan_year, book_id, title,
        count(DISTINCT loan_id) AS n_loans
    FROM loans_copies
    JOIN loans USING (loan_id)
    JOIN copies USING (copy_id)
    JOIN books USING (book_id)
    WHERE loans.library_id IS NOT NULL
    GROUP BY ALL
)
SELECT library_id, loan_year,
    row_number() OVER (PARTITION BY library_id, loan_year ORDER BY n_loans DESC, book_id)::INT
        AS place,
    book_id, title, n_loans
FROM counts
QUALIFY place <= 10
