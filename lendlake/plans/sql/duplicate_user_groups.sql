WITH RECURSIVE
-- include: account_chains
SELECT reach.user_id, min(other) AS kept_user_id, count(DISTINCT other) AS group_size,
    count(loan_id) AS group_open_loans
FROM reach LEFT JOIN (FROM loans WHERE returned_date IS NULL) loans ON loans.user_id = other
GROUP BY ALL
HAVING group_size > 1
