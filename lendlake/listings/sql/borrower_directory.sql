SELECT user_id AS card_number, surname || ', ' || name AS listed_as,
    if(users.gender IS NULL, 'NEPOZNATO', coalesce(label, 'OSTALO')) AS gender
FROM users
LEFT JOIN (VALUES ('M', 'MUŠKI'), ('Ž', 'ŽENSKI')) labels(code, label) ON code = users.gender
