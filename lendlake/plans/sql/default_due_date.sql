SELECT * REPLACE (if(defaulted, loan_date + 20, due_date) AS due_date)
FROM (SELECT *, due_date IS NULL AS defaulted FROM loans)
