WITH
-- include: link_requests
SELECT * FROM link_decisions
