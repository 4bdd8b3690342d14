SELECT library_id, name, n_copies
FROM libraries
JOIN (SELECT library_id, count(*) AS n_copies FROM copies GROUP BY ALL) USING (library_id)
ORDER BY n_copies DESC, library_id
LIMIT 3
