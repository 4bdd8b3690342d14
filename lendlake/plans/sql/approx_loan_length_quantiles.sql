SELECT library_id, year(loan_date)::INT AS loan_year, count(*) AS n_loans,
    quantile_disc(days, 0.5) AS p50,
    quantile_disc(days, 0.9) AS p90,
    quantile_disc(days, 0.99) AS p99
FROM (SELECT *, (returned_date - loan_date)::INT AS days FROM loans)
WHERE days >= 0
GROUP BY ALL
