WITH holds AS (
    SELECT DISTINCT copy_id, loan_id, loan_date, coalesce(returned_date, DATE 'infinity') AS freed
    FROM loans_copies JOIN loans USING (loan_id)
),
levels AS (
    SELECT starts.copy_id, starts.day, count(*) AS held
    FROM (SELECT DISTINCT copy_id, loan_date AS day FROM holds) starts
    JOIN holds ON holds.copy_id = starts.copy_id AND day >= loan_date AND day < freed
    GROUP BY ALL
)
SELECT copy_id, held AS peak_loans, day AS first_peak_date, held > 3 AS over_limit
FROM levels
WHERE held >= 2
QUALIFY row_number() OVER (PARTITION BY copy_id ORDER BY held DESC, day) = 1
