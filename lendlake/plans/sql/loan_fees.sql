WITH
-- include: daily_rates
,
-- include: standard_charges
SELECT loan_id, coalesce(fee, 0)::DECIMAL(18, 2) AS fee
FROM loans
LEFT JOIN (SELECT loan_id, sum(rate) AS fee FROM standard_charges GROUP BY ALL) USING (loan_id)
