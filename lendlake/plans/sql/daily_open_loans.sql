WITH spans AS (
    SELECT library_id, loan_date, if(returned_date < loan_date, loan_date, returned_date) AS ended
    FROM loans
),
grid AS (
    SELECT library_id,
        unnest(generate_series(DATE '2019-01-01', DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS day
    FROM libraries
)
SELECT grid.library_id, day AS calendar_date,
    count(*) FILTER (loan_date = day) AS n_lent,
    count(*) FILTER (ended = day) AS n_returned,
    count(loan_date) FILTER (ended IS NULL OR ended > day) AS n_out
FROM grid LEFT JOIN spans ON spans.library_id = grid.library_id AND loan_date <= day
GROUP BY ALL
