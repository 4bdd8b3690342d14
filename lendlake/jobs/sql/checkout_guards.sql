SELECT seq, copy_id, user_id,
    EXISTS (FROM copies c WHERE c.copy_id = r.copy_id) AS copy_known,
    EXISTS (FROM users u WHERE u.user_id = r.user_id) AS user_known,
    EXISTS (
        FROM loans_copies k JOIN loans l ON l.loan_id = k.loan_id
        WHERE k.copy_id = r.copy_id AND l.returned_date IS NULL
    ) AS copy_out,
    EXISTS (
        FROM loans l WHERE l.user_id = r.user_id AND l.loan_date = r.requested_at::DATE
    ) AS borrowed_today
FROM (SELECT DISTINCT * FROM desk_requests WHERE kind = 'checkout') r
