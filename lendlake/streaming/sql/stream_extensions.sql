WITH RECURSIVE
-- include: extension_decisions
SELECT loan_id, arg_max_null(due_date, seq) AS due_date,
    count(*) FILTER (status = 'accepted') AS n_accepted,
    count(*) FILTER (status <> 'accepted') AS n_refused
FROM extension_decisions
WHERE status <> 'unknown_loan'
GROUP BY loan_id
