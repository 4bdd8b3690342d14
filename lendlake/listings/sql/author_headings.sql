SELECT author_id, surname || ', ' || authors.name || ' (' || countries.name || ')' AS heading
FROM authors LEFT JOIN countries USING (country_id)
