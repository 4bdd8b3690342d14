WITH
-- include: judged_lines
SELECT line_id, target_table, column_name,
    CASE
        WHEN kind IN ('key', 'id', 'int', 'decimal') THEN 'bad_number'
        WHEN kind IN ('date', 'time') THEN 'bad_' || kind
        ELSE 'too_long'
    END AS problem,
    length(text)::INT AS field_length
FROM fields
WHERE NOT fits
