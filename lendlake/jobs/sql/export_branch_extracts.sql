WITH own_loans AS (
    SELECT library_id AS branch, loan_id, user_id FROM loans SEMI JOIN libraries USING (library_id)
), own_links AS (
    SELECT branch, loan_id, copy_id FROM own_loans JOIN loans_copies USING (loan_id)
), held_copies AS (
    SELECT library_id AS branch, copy_id, book_id, library_id
    FROM copies SEMI JOIN libraries USING (library_id)
    UNION SELECT branch, copy_id, book_id, library_id FROM own_links JOIN copies USING (copy_id)
), held_books AS (
    SELECT DISTINCT branch, book_id FROM held_copies JOIN books USING (book_id)
), held_credits AS (
    SELECT branch, book_author_id, author_id FROM held_books JOIN book_authors USING (book_id)
), held_authors AS (
    SELECT DISTINCT branch, author_id, country_id FROM held_credits JOIN authors USING (author_id)
), held_libraries AS (
    SELECT library_id AS branch, library_id FROM libraries
    UNION SELECT branch, library_id FROM held_copies JOIN libraries USING (library_id)
), members AS (
    SELECT 'libraries' AS table_name, branch, library_id AS row_key FROM held_libraries
    UNION ALL SELECT 'employees', library_id, employee_id FROM employees
    UNION ALL SELECT 'loans', branch, loan_id FROM own_loans
    UNION ALL SELECT 'loans_copies', branch, loan_id FROM own_links
    UNION ALL SELECT DISTINCT 'users', branch, user_id FROM own_loans JOIN users USING (user_id)
    UNION ALL SELECT 'copies', branch, copy_id FROM held_copies
    UNION ALL SELECT 'books', branch, book_id FROM held_books
    UNION ALL SELECT 'book_authors', branch, book_author_id FROM held_credits
    UNION ALL SELECT 'authors', branch, author_id FROM held_authors
    UNION ALL SELECT DISTINCT 'countries', branch, country_id
    FROM held_authors JOIN countries USING (country_id)
), marked AS (
    SELECT *, count(DISTINCT branch) OVER (PARTITION BY table_name, row_key) > 1 AS is_shared
    FROM members
), extract_tables AS (
    SELECT library_id, unnest([
        'countries', 'authors', 'books', 'book_authors', 'libraries', 'employees', 'copies',
        'users', 'loans', 'loans_copies'
    ]) AS table_name
    FROM libraries
)
SELECT t.library_id, t.table_name, count(m.branch) AS n_rows,
    count(*) FILTER (m.is_shared) AS n_shared
FROM extract_tables t LEFT JOIN marked m ON m.branch = t.library_id AND m.table_name = t.table_name
GROUP BY ALL
