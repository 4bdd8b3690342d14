WITH
-- include: judged_lines
,
winners AS (
    SELECT try_cast(field[1] AS BIGINT) AS user_id, field[2][:50] AS name, field[3][:50] AS surname,
        try_cast(field[4] AS DATE) AS date_of_birth, field[5][:1] AS gender,
        line_id AS source_line_id
    FROM judged_lines
    WHERE target_table = 'users' AND verdict = 'sound' AND field[1] <> 'DEFAULT'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, line_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM users ANTI JOIN winners USING (user_id)
