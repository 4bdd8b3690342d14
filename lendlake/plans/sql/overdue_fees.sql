WITH
-- include: daily_rates
,
-- include: overdue_charges
SELECT loan_id, (last_day - due_date)::INT AS days_overdue, coalesce(n_copies, 0) AS n_copies,
    coalesce(fee, 0)::DECIMAL(18, 2) AS fee
FROM overdue LEFT JOIN overdue_charges USING (loan_id)
