SELECT library_id, sum(returned_date - due_date)::BIGINT AS days_late
FROM loans
WHERE returned_date > due_date
GROUP BY library_id
