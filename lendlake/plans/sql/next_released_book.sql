WITH numbered AS (
    SELECT author_id, country_id, release_date,
        row_number() OVER (PARTITION BY author_id ORDER BY release_date NULLS LAST) AS place
    FROM authors LEFT JOIN book_authors USING (author_id) LEFT JOIN books USING (book_id)
),
own AS (
    SELECT author_id, book_id, count(*) AS n_credits FROM book_authors GROUP BY ALL
)
SELECT this.country_id, countries.name AS country_name,
    unnest(repeat([books.title], coalesce(own.n_credits, 1))) AS next_title
FROM numbered this
LEFT JOIN numbered later ON later.author_id = this.author_id AND later.place = this.place + 1
LEFT JOIN books ON books.release_date = later.release_date
LEFT JOIN own ON own.author_id = this.author_id AND own.book_id = books.book_id
LEFT JOIN countries ON countries.country_id = this.country_id
