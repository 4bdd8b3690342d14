WITH RECURSIVE
-- include: extension_decisions
SELECT loan_id, library_id, user_id, loan_date, turns.due_date, returned_date
FROM loans JOIN turns USING (loan_id)
QUALIFY turn = max(turn) OVER (PARTITION BY loan_id)
