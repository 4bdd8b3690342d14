WITH first_uses AS (
    SELECT user_id, library_id, name, min(loan_date) AS day
    FROM loans JOIN libraries USING (library_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, string_agg(name, '; ' ORDER BY day, library_id) AS branches
FROM first_uses
GROUP BY user_id
