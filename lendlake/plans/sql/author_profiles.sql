SELECT a.name, a.surname,
    if(a.gender IS NULL, 'NEPOZNATO', coalesce(labels.label, 'OSTALO')) AS gender,
    c.name AS country_name, c.average_salary
FROM authors a
LEFT JOIN countries c USING (country_id)
LEFT JOIN (VALUES ('M', 'MUŠKI'), ('Ž', 'ŽENSKI')) labels(code, label) ON labels.code = a.gender
