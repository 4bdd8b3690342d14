SELECT seq, r.user_id, count(l.loan_id) AS n_loans, if(n_loans = 1, min(l.loan_id), NULL) AS loan_id
FROM (SELECT DISTINCT * FROM desk_requests WHERE kind = 'checkout') r
LEFT JOIN loans l ON l.user_id = r.user_id AND loan_date = requested_at::DATE
GROUP BY seq, r.user_id
