cleaned AS (
    SELECT user_id, date_of_birth,
        lower(trim(name, ' ')) AS name, lower(trim(surname, ' ')) AS surname
    FROM users
),
matches AS (
    SELECT a.user_id AS a, b.user_id AS b
    FROM cleaned a JOIN cleaned b USING (date_of_birth, name)
    WHERE list_bool_or([
        a.surname[:n] = b.surname[:n] AND list_has_any(
            [a.surname[n + 1:], a.surname[n + 2:]], [b.surname[n + 1:], b.surname[n + 2:]]
        )
        FOR n IN range(length(a.surname) + 1)
    ])
),
reach(user_id, other) AS (
    SELECT a, b FROM matches
    UNION
    SELECT user_id, b FROM reach JOIN matches ON a = other
)
