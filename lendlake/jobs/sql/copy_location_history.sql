WITH
-- include: judged_lines
,
moves AS (
    SELECT try_cast(field[1] AS BIGINT) AS copy_id,
        arg_max_null(try_cast(field[3] AS BIGINT), line_id) AS library_id, changed_at AS valid_from
    FROM judged_lines
    WHERE target_table = 'copies' AND change_kind = 'update' AND verdict = 'sound'
    GROUP BY ALL
),
starts AS (
    SELECT *
    FROM (
        FROM moves SEMI JOIN copies USING (copy_id)
        UNION ALL
        SELECT copy_id, library_id, NULL FROM copies
    )
    QUALIFY valid_from IS NULL OR library_id IS DISTINCT FROM
        lag(library_id) OVER (PARTITION BY copy_id ORDER BY valid_from NULLS FIRST)
)
SELECT copy_id, (row_number() OVER history)::INT AS version, library_id, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY copy_id ORDER BY valid_from NULLS FIRST)
