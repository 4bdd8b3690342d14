SELECT library_id,
    CASE
        WHEN days <= 7 THEN '1-7'
        WHEN days <= 30 THEN '8-30'
        WHEN days <= 90 THEN '31-90'
        WHEN days <= 365 THEN '91-365'
        ELSE '366+'
    END AS bucket,
    count(*) AS n_loans, count(DISTINCT user_id) AS n_users, max(days)::INT AS max_days
FROM (SELECT *, DATE '2024-01-15' - due_date AS days FROM loans)
WHERE returned_date IS NULL AND days > 0
GROUP BY ALL
