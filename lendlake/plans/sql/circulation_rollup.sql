WITH links AS (
    SELECT loans.library_id, coalesce(book_type, 'Nepoznato') AS genre,
        strftime(loan_date, '%Y-%m') AS loan_month, loan_id, user_id
    FROM loans_copies
    JOIN loans USING (loan_id)
    LEFT JOIN copies USING (copy_id)
    LEFT JOIN books USING (book_id)
)
SELECT grouping(library_id, genre, loan_month)::INT AS total_level, library_id, genre, loan_month,
    count(*) AS n_links, count(DISTINCT loan_id) AS n_loans, count(DISTINCT user_id) AS n_readers
FROM links
GROUP BY CUBE (library_id, genre, loan_month)
HAVING n_links > 0
