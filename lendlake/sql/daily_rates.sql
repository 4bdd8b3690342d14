charged_days AS (
    SELECT unnest(generate_series(
        min(least(loan_date, due_date)), greatest(max(loan_date), DATE '2024-01-15'), INTERVAL 1 DAY
    ))::DATE AS day
    FROM loans
),
daily_rates AS (
    SELECT day, school_reading,
        CASE
            WHEN month(day) BETWEEN 6 AND 9 THEN if(isodow(day) <= 5, 0.40, 0.20)
            WHEN school_reading THEN 0.50
            ELSE if(isodow(day) <= 5, 0.30, 0.20)
        END AS rate
    FROM (SELECT day, unnest([true, false]) AS school_reading FROM charged_days)
)
