WITH
-- include: daily_rates
,
-- include: standard_charges
SELECT loan_id, strftime(day, '%Y-%m') AS fee_month, user_id, count(*)::INT AS n_days,
    count(*) FILTER (isodow(day) > 5)::INT AS n_weekend_days, sum(rate)::DECIMAL(18, 2) AS fee
FROM standard_charges
WHERE returned_date IS NULL
GROUP BY ALL
