WITH ratios AS (
    SELECT book_id, count(*) / count(DISTINCT copy_id) AS ratio
    FROM loans_copies JOIN copies USING (copy_id) JOIN books USING (book_id)
    GROUP BY book_id
),
homes AS (
    SELECT DISTINCT book_id, country_id, countries.name
    FROM book_authors JOIN authors USING (author_id) JOIN countries USING (country_id)
)
SELECT country_id, coalesce(name, 'Nepoznato') AS country_name, count(*) AS n_books,
    round(avg(ratio)::DECIMAL(28, 9), 2)::DECIMAL(18, 2) AS avg_loans_per_copy
FROM ratios LEFT JOIN homes USING (book_id)
GROUP BY ALL
