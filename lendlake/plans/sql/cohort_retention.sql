WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(loan_date)) AS cohort,
        count(*) OVER (PARTITION BY date_trunc('month', min(loan_date))) AS cohort_size
    FROM loans
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, loan_date)::INT AS months_since,
    count(DISTINCT user_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM loans JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
