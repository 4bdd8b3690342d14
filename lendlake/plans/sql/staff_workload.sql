WITH branches AS (
    SELECT library_id,
        (SELECT count(*) FROM employees e WHERE e.library_id = l.library_id) AS n_employees,
        (SELECT count(*) FROM copies c WHERE c.library_id = l.library_id) AS n_copies,
        (SELECT count(*) FROM loans o WHERE o.library_id = l.library_id AND year(loan_date) = 2023)
            AS n_loans,
        if(
            list_bool_and([
                regexp_full_match(hour, '([01]\d|2[0-3])(:[0-5]\d){2}')
                FOR hour IN [opening_hour, closing_hour]
            ]),
            date_diff('second', try_cast(opening_hour AS TIME), try_cast(closing_hour AS TIME)),
            NULL
        ) AS span
    FROM libraries l
)
SELECT * EXCLUDE (span), if(span <= 0, span + 86400, span)::INT AS open_seconds,
    n_loans / nullif(n_employees, 0) AS loans_per_employee,
    n_loans / (open_seconds * 365 / 3600) AS loans_per_open_hour
FROM branches
