SELECT *
FROM copies
WHERE library_id IN (SELECT library_id FROM libraries)
    AND NOT EXISTS (
        FROM loans_copies links JOIN loans USING (loan_id)
        WHERE links.copy_id = copies.copy_id AND returned_date IS NULL
    )
