WITH
-- include: judged_lines
SELECT column_name, text AS bad_value, count(*) AS n_lines, min(line_id) AS first_line_id
FROM fields
WHERE outside_list
GROUP BY ALL
