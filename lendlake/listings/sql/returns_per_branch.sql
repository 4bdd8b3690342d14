SELECT library_id, name, count(returned_date) AS n_returned
FROM libraries LEFT JOIN loans USING (library_id)
GROUP BY ALL
