WITH demand AS (
    SELECT book_id, count(loans_copies.copy_id) AS n_links
    FROM books LEFT JOIN copies USING (book_id) LEFT JOIN loans_copies USING (copy_id)
    GROUP BY book_id
),
ranked AS (
    SELECT *, row_number() OVER ranking AS place,
        (sum(n_links) OVER ranking - n_links)::BIGINT AS links_before, sum(n_links) OVER () AS total
    FROM demand
    WINDOW ranking AS (ORDER BY n_links DESC, book_id)
)
SELECT book_id, n_links, place, links_before,
    CASE
        WHEN n_links > 0 AND links_before < total * 0.80 THEN 'A'
        WHEN n_links > 0 AND links_before < total * 0.95 THEN 'B'
        ELSE 'C'
    END AS demand_class
FROM ranked
