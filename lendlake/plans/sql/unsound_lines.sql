WITH
-- include: judged_lines
SELECT line_id, target_table, change_kind, verdict, payload
FROM judged_lines
WHERE verdict <> 'sound'
