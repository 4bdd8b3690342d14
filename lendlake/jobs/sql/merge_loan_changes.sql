WITH
-- include: judged_lines
,
updates AS (
    SELECT try_cast(field[1] AS BIGINT) AS loan_id, try_cast(field[2] AS BIGINT) AS library_id,
        try_cast(field[3] AS BIGINT) AS user_id, try_cast(field[4] AS DATE) AS loan_date,
        try_cast(field[5] AS DATE) AS due_date,
        if(field[6] > field[4], NULL, try_cast(field[6] AS DATE)) AS returned_date,
        line_id AS source_line_id, changed_at
    FROM judged_lines
    WHERE target_table = 'loans' AND change_kind = 'update' AND verdict = 'sound'
),
winners AS (
    SELECT * EXCLUDE (changed_at)
    FROM updates
    WHERE loan_id IN (SELECT loan_id FROM loans)
        AND (library_id IS NULL OR library_id IN (SELECT library_id FROM libraries))
        AND (user_id IS NULL OR user_id IN (SELECT user_id FROM users))
    QUALIFY
        row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, source_line_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM loans ANTI JOIN winners USING (loan_id)
