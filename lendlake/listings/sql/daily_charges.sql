WITH
-- include: daily_rates
,
-- include: standard_charges
SELECT loan_id, day, rate::DECIMAL(18, 2) AS rate
FROM standard_charges
WHERE returned_date IS NULL
