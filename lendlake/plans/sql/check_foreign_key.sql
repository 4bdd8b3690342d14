WITH
-- include: judged_lines
,
-- include: stored_keys
,
parents(column_name, parent_table) AS (
    VALUES ('country_id', 'countries'), ('author_id', 'authors'), ('book_id', 'books'),
        ('library_id', 'libraries'), ('copy_id', 'copies'), ('user_id', 'users'),
        ('loan_id', 'loans')
),
known AS (
    FROM stored_keys
    UNION ALL
    SELECT target_table, number FROM fields WHERE change_kind = 'insert' AND kind = 'key'
)
SELECT line_id, target_table, column_name, parent_table, number AS missing_id
FROM fields
JOIN parents USING (column_name)
ANTI JOIN known ON table_name = parent_table AND row_key = number
WHERE kind = 'id' AND number IS NOT NULL
