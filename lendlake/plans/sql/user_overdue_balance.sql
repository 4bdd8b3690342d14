WITH
-- include: daily_rates
,
-- include: overdue_charges
SELECT user_id, count(loan_id) AS n_overdue_loans, coalesce(sum(fee), 0)::DECIMAL(18, 2) AS balance,
    if(balance = 0, 'ČISTO', balance || 'e') AS fee_status
FROM users
LEFT JOIN (FROM overdue WHERE returned_date IS NULL) USING (user_id)
LEFT JOIN overdue_charges USING (loan_id)
GROUP BY user_id
