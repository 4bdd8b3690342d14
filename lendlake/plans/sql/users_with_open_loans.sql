SELECT name, surname
FROM users
WHERE user_id IN (SELECT user_id FROM loans WHERE returned_date IS NULL)
GROUP BY ALL
