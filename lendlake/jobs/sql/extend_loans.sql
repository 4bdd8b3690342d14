WITH RECURSIVE
-- include: extension_decisions
SELECT * FROM extension_decisions
