SELECT * REPLACE (if(erased, NULL, returned_date) AS returned_date)
FROM (SELECT *, (returned_date > loan_date) IS TRUE AS erased FROM loans)
