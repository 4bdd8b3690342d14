WITH lengths AS (
    SELECT library_id, coalesce(returned_date <= DATE '2024-01-15', false) AS returned,
        (if(returned, returned_date, DATE '2024-01-15') - loan_date)::INT AS days_out
    FROM loans
    WHERE loan_date <= DATE '2024-01-15' AND (returned_date < loan_date) IS NOT TRUE
),
steps AS (
    SELECT step.library_id, step.days_out, count(*) AS n_at_risk,
        count(*) FILTER (other.returned AND other.days_out = step.days_out) AS n_returned
    FROM (SELECT DISTINCT * FROM lengths WHERE returned) step
    JOIN lengths other
        ON other.library_id IS NOT DISTINCT FROM step.library_id AND other.days_out >= step.days_out
    GROUP BY ALL
)
SELECT *,
    product(1 - n_returned / n_at_risk) OVER (PARTITION BY library_id ORDER BY days_out)
        AS still_out
FROM steps
