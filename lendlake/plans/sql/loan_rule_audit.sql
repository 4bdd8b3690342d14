SELECT loan_id, 'returned_before_loan' AS finding FROM loans WHERE returned_date < loan_date
UNION
SELECT loan_id, 'due_before_loan' FROM loans WHERE due_date < loan_date
UNION
SELECT loan_id, 'no_due_date' FROM loans WHERE due_date IS NULL
UNION
SELECT loan_id, 'future_loan' FROM loans WHERE loan_date > DATE '2024-01-15'
UNION
SELECT loan_id, 'no_copies'
FROM loans ANTI JOIN (FROM loans_copies WHERE copy_id IS NOT NULL) USING (loan_id)
UNION
SELECT loan_id, 'repeated_link'
FROM loans JOIN loans_copies USING (loan_id)
GROUP BY loan_id
HAVING count(copy_id) > count(DISTINCT copy_id)
UNION
SELECT loan_id, 'before_release'
FROM loans JOIN loans_copies USING (loan_id) JOIN copies USING (copy_id) JOIN books USING (book_id)
WHERE release_date > loan_date
UNION
SELECT loan_id, 'second_loan_that_day'
FROM loans
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, loan_date ORDER BY loan_id) > 1
