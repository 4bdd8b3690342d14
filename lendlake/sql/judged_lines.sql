-- Each column is written as name:type, with ? if it may be null.
layouts(target_table, layout) AS (
    VALUES
        ('countries', 'country_id:key name:70 population:int average_salary:decimal'),
        ('authors', 'author_id:key name:50 surname:50 date_of_birth:date country_id:id? gender:1?'),
        ('books', 'book_id:key title:150 release_date:date book_type:50?'),
        ('book_authors', 'book_author_id:key book_id:id? author_id:id? authorship_type:20'),
        ('libraries', 'library_id:key name:100 opening_hour:time closing_hour:time'),
        ('employees',
            'employee_id:key library_id:id? name:50 surname:50 date_of_birth:date gender:1?'),
        ('copies', 'copy_id:key book_id:id? library_id:id?'),
        ('users', 'user_id:key name:50 surname:50 date_of_birth:date gender:1?'),
        ('loans', 'loan_id:key library_id:id? user_id:id? loan_date:date due_date:date? '
            || 'returned_date:date?'),
        ('loans_copies', 'loan_id:id? copy_id:id?')
),
raw_fields AS (
    SELECT line_id, target_table, change_kind,
        unnest(string_split(layout, ' ')) AS declaration,
        unnest(string_split(payload, chr(9))) AS raw
    FROM import_lines JOIN layouts USING (target_table)
    WHERE change_kind IN ('insert', 'update')
        AND len(string_split(payload, chr(9))) = len(string_split(layout, ' '))
),
fields AS (
    SELECT line_id, target_table, change_kind,
        split_part(declaration, ':', 1) AS column_name,
        rtrim(split_part(declaration, ':', 2), '?') AS kind,
        declaration NOT LIKE '%?' AS required,
        nullif(raw, '\N') AS text,
        if(regexp_full_match(text, '-?[0-9]+'), try_cast(text AS BIGINT), NULL) AS number,
        CASE
            WHEN text IS NULL OR (kind = 'key' AND change_kind = 'insert' AND text = 'DEFAULT')
                THEN true
            WHEN kind IN ('key', 'id') THEN number IS NOT NULL
            WHEN kind = 'int' THEN try_cast(number AS INT) IS NOT NULL
            WHEN kind = 'decimal' THEN regexp_full_match(text, '-?\d{1,8}(\.\d\d?)?')
            WHEN kind = 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
            WHEN kind = 'time' THEN regexp_full_match(text, '\d\d:[0-5]\d:[0-5]\d') AND text < '24'
            ELSE length(rtrim(text, ' ')) <= try_cast(kind AS INT)
        END AS fits,
        CASE column_name
            WHEN 'book_type'
                THEN text NOT IN ('Lektira', 'Umjetnička', 'Znanstvena', 'Biografija', 'Stručna')
            WHEN 'authorship_type' THEN text NOT IN ('Glavni', 'Sporedni')
        END AS outside_list
    FROM raw_fields
),
verdicts AS (
    SELECT line_id,
        CASE
            WHEN bool_or(NOT fits) THEN 'bad_type'
            WHEN bool_or(required AND text IS NULL) THEN 'missing_value'
            WHEN bool_or(outside_list) THEN 'bad_domain'
            ELSE 'sound'
        END AS verdict
    FROM fields
    GROUP BY line_id
),
judged_lines AS (
    SELECT import_lines.*, coalesce(verdict, 'malformed') AS verdict,
        [nullif(raw, '\N') FOR raw IN string_split(payload, chr(9))] AS field
    FROM import_lines LEFT JOIN verdicts USING (line_id)
)
