WITH links AS (
    SELECT user_id, gender AS code, book_type,
        floor((strftime(loan_date, '%Y%m%d')::INT - strftime(date_of_birth, '%Y%m%d')::INT) / 10000)
            AS age
    FROM loans_copies
    JOIN loans USING (loan_id)
    JOIN users USING (user_id)
    LEFT JOIN copies USING (copy_id)
    LEFT JOIN books USING (book_id)
)
SELECT
    CASE
        WHEN age NOT BETWEEN 0 AND 109 THEN 'Nepoznato'
        WHEN age < 15 THEN '0-14'
        WHEN age < 25 THEN '15-24'
        WHEN age < 45 THEN '25-44'
        WHEN age < 65 THEN '45-64'
        ELSE '65-109'
    END AS age_band,
    if(code IS NULL, 'NEPOZNATO', coalesce(label, 'OSTALO')) AS gender,
    coalesce(book_type, 'Nepoznato') AS genre,
    count(*) AS n_links, count(DISTINCT user_id) AS n_readers
FROM links LEFT JOIN (VALUES ('M', 'MUŠKI'), ('Ž', 'ŽENSKI')) labels(code, label) USING (code)
GROUP BY ALL
