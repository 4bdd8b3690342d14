SELECT library_id, count(*) AS n_copies FROM copies GROUP BY library_id
