WITH
-- include: daily_rates
,
-- include: standard_charges
,
owed AS (
    SELECT user_id, sum(rate) || 'e' AS printed
    FROM standard_charges
    WHERE returned_date IS NULL
    GROUP BY user_id
)
SELECT user_id, name, surname, coalesce(printed, '0.0e') AS fee_status
FROM users LEFT JOIN owed USING (user_id)
