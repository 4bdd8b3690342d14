WITH credited AS (
    SELECT book_id, author_id, surname || ', ' || name AS entry,
        bool_or(authorship_type = 'Glavni') AS main
    FROM book_authors JOIN authors USING (author_id)
    GROUP BY ALL
)
SELECT b.*,
    coalesce(
        (
            SELECT list(entry ORDER BY main DESC, author_id)
            FROM credited c
            WHERE c.book_id = b.book_id
        ),
        []
    ) AS author_names,
    list_sort(list_distinct(list(library_id))) AS library_ids, count(copy_id) AS n_copies
FROM books b LEFT JOIN copies USING (book_id)
GROUP BY b.book_id, b.title, b.release_date, b.book_type
