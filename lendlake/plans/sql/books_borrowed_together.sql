WITH baskets AS (
    SELECT loan_id, book_id, count(*) OVER (PARTITION BY book_id) AS n_baskets
    FROM loans_copies JOIN copies USING (copy_id)
    WHERE loan_id IS NOT NULL AND book_id IS NOT NULL
    GROUP BY loan_id, book_id
)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS n_loans,
    n_loans * (SELECT count(DISTINCT loan_id) FROM baskets) / (a.n_baskets * b.n_baskets) AS lift
FROM baskets a JOIN baskets b ON a.loan_id = b.loan_id AND a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.n_baskets, b.n_baskets
HAVING n_loans >= 3
