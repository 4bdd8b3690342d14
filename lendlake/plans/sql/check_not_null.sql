WITH
-- include: judged_lines
SELECT line_id, target_table, column_name
FROM fields
WHERE required AND kind <> 'key' AND text IS NULL
