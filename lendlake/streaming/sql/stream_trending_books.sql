WITH windowed AS (
    SELECT seq, copy_id, requested_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM desk_requests
    WHERE kind = 'checkout'
),
counts AS (
    SELECT window_start, book_id, title, count(DISTINCT seq) AS n_requests
    FROM windowed JOIN copies USING (copy_id) JOIN books USING (book_id)
    GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_requests DESC, book_id)::INT AS place,
    book_id, title, n_requests
FROM counts
QUALIFY place <= 10
