SELECT book_id, count(*) AS approx_links
FROM loans_copies JOIN copies USING (copy_id)
WHERE book_id IS NOT NULL
GROUP BY book_id
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
