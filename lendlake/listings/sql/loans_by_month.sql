SELECT library_id, month(loan_date)::INT AS month, count(*) AS n_loans FROM loans GROUP BY ALL
