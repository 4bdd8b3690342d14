SELECT * FROM loans WHERE strftime(loan_date, '%Y-%m') = '2023-12'
