SELECT surname[1:1] AS letter, count(*) AS n_authors FROM authors GROUP BY ALL
