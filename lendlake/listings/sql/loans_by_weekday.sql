SELECT library_id, isodow(loan_date)::INT AS weekday, count(*) AS n_loans FROM loans GROUP BY ALL
