SELECT copy_id, c.book_id, c.library_id, max(loan_date) AS last_loan_date,
    (
        SELECT nullif(count(*), 0) - 1
        FROM copies other
        WHERE other.book_id = c.book_id AND other.library_id = c.library_id
    ) AS n_other_copies
FROM copies c LEFT JOIN loans_copies USING (copy_id) LEFT JOIN loans USING (loan_id)
GROUP BY copy_id, c.book_id, c.library_id
HAVING count(loan_date) FILTER (returned_date IS NULL OR loan_date >= DATE '2022-01-15') = 0
