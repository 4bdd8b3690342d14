SELECT library_id, count(DISTINCT user_id) AS n_borrowers,
    count(DISTINCT loan_date) AS n_lending_days
FROM loans
GROUP BY library_id
