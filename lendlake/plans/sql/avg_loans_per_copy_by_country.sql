WITH ratios AS (
    SELECT book_id, count(copy_id) / nullif(count(DISTINCT copy_id), 0) AS ratio
    FROM loans_copies LEFT JOIN (FROM copies SEMI JOIN books USING (book_id)) USING (copy_id)
    GROUP BY book_id
),
placed AS (
    SELECT ratio, coalesce((SELECT country_id FROM authors WHERE author_id = book_id), 0) AS home
    FROM ratios
)
SELECT country_id, coalesce(name, 'Nepoznato') AS country_name,
    round(avg(ratio)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_loans_per_copy
FROM placed LEFT JOIN countries ON country_id = home
GROUP BY ALL
