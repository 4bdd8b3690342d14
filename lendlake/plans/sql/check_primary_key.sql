WITH
-- include: judged_lines
,
-- include: stored_keys
SELECT target_table, number AS row_key,
    CASE
        WHEN number IS NULL THEN 'null_key'
        WHEN count(table_name) > 0 THEN 'already_stored'
        WHEN count(*) > 1 THEN 'repeated'
    END AS problem,
    count(*) AS n_lines, min(line_id) AS first_line_id
FROM fields LEFT JOIN stored_keys ON table_name = target_table AND stored_keys.row_key = number
WHERE change_kind = 'insert' AND kind = 'key' AND (text IS NULL OR number IS NOT NULL)
GROUP BY target_table, number
HAVING problem IS NOT NULL
