SELECT book_id, min(book_id) OVER edition AS kept_book_id, count(*) OVER edition AS group_size,
    (SELECT count(*) FROM copies WHERE copies.book_id = books.book_id) AS n_copies
FROM books
WINDOW edition AS (
    PARTITION BY release_date, [word FOR word IN string_split(lower(title), ' ') IF word <> '']
)
QUALIFY group_size > 1
