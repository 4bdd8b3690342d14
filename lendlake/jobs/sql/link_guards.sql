WITH held AS (
    SELECT k.copy_id, l.user_id
    FROM loans_copies k JOIN loans l ON l.loan_id = k.loan_id
    WHERE k.copy_id IS NOT NULL AND l.returned_date IS NULL
)
SELECT r.seq, r.loan_id, r.copy_id, l.user_id AS borrower_id,
    l.loan_id IS NOT NULL AS loan_known,
    l.loan_id IS NOT NULL AND l.returned_date IS NULL AS loan_open,
    EXISTS (FROM copies c WHERE c.copy_id = r.copy_id) AS copy_known,
    (SELECT count(*) FROM held h WHERE h.copy_id = r.copy_id) AS n_copy_holds,
    (SELECT count(*) FROM held h WHERE h.user_id = l.user_id) AS n_borrower_holds
FROM (SELECT DISTINCT * FROM desk_requests WHERE kind = 'link') r
LEFT JOIN loans l ON l.loan_id = r.loan_id
