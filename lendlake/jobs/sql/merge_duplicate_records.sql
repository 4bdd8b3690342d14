WITH RECURSIVE
-- include: account_chains
,
extra_users AS (
    SELECT user_id AS duplicate_id, min(other) AS kept_id
    FROM reach
    GROUP BY user_id
    HAVING duplicate_id <> kept_id
),
editions AS (
    SELECT book_id, min(book_id) OVER edition AS kept_id
    FROM books
    WINDOW edition AS (
        PARTITION BY release_date, [word FOR word IN string_split(lower(title), ' ') IF word <> '']
    )
),
extra_books AS (FROM editions WHERE book_id <> kept_id),
credits AS (FROM book_authors JOIN editions USING (book_id))
SELECT 'users' AS table_name, duplicate_id AS row_key, 'removed' AS action, duplicate_id, kept_id
FROM extra_users
UNION ALL
SELECT 'books', book_id, 'removed', book_id, kept_id FROM extra_books
UNION ALL
SELECT 'loans', loan_id, 'redirected', user_id, kept_id
FROM loans JOIN extra_users ON user_id = duplicate_id
UNION ALL
SELECT 'copies', copy_id, 'redirected', book_id, kept_id
FROM copies JOIN extra_books USING (book_id)
UNION ALL
SELECT 'book_authors', book_author_id,
    CASE WHEN EXISTS (
        FROM credits other
        WHERE other.kept_id = this.kept_id AND other.author_id = this.author_id
            AND other.authorship_type = this.authorship_type
            AND (other.book_id = other.kept_id OR other.book_author_id < this.book_author_id)
    ) THEN 'removed' ELSE 'redirected' END,
    book_id, kept_id
FROM credits this
WHERE book_id <> kept_id
