WITH RECURSIVE credits AS (
    SELECT DISTINCT author_id, book_id FROM book_authors JOIN authors USING (author_id)
),
ties AS (
    SELECT DISTINCT a.author_id AS a, b.author_id AS b FROM credits a JOIN credits b USING (book_id)
),
-- Only an author with no lower co-author can name a group.
reach(root, author_id) AS (
    SELECT author_id, author_id FROM authors WHERE author_id NOT IN (SELECT a FROM ties WHERE b < a)
    UNION
    SELECT root, b FROM reach JOIN ties ON a = author_id WHERE b > root
)
SELECT author_id, min(root) AS group_id, count(*) OVER (PARTITION BY min(root)) AS group_size
FROM reach
GROUP BY author_id
