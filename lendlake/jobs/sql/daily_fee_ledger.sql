WITH
-- include: daily_rates
,
-- include: standard_charges
,
loans_out AS (
    SELECT night::DATE AS ledger_date, library_id, loan_id
    FROM loans
    JOIN generate_series(DATE '2024-01-01', DATE '2024-01-15', INTERVAL 1 DAY) nights(night)
        ON loan_date <= night AND night < coalesce(returned_date, DATE '9999-12-31')
)
SELECT ledger_date, loans_out.library_id, count(DISTINCT loan_id) AS n_loans,
    coalesce(sum(rate) FILTER (day = ledger_date), 0)::DECIMAL(18, 2) AS accrued,
    coalesce(sum(rate) FILTER (day <= ledger_date), 0)::DECIMAL(18, 2) AS outstanding
FROM loans_out LEFT JOIN standard_charges USING (loan_id)
GROUP BY ALL
