WITH row_keys AS (
    SELECT 'countries' AS table_name, country_id AS row_key FROM countries
    UNION ALL SELECT 'authors', author_id FROM authors
    UNION ALL SELECT 'books', book_id FROM books
    UNION ALL SELECT 'book_authors', book_author_id FROM book_authors
    UNION ALL SELECT 'libraries', library_id FROM libraries
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'copies', copy_id FROM copies
    UNION ALL SELECT 'users', user_id FROM users
    UNION ALL SELECT 'loans', loan_id FROM loans
    UNION ALL SELECT 'loans_copies', loan_id FROM loans_copies
), names AS (
    SELECT unnest([
        'countries', 'authors', 'books', 'book_authors', 'libraries', 'employees', 'copies',
        'users', 'loans', 'loans_copies'
    ]) AS table_name
)
SELECT n.table_name, count(k.table_name) AS n_rows, min(row_key) AS lowest_key,
    max(row_key) AS highest_key
FROM names n LEFT JOIN row_keys k ON k.table_name = n.table_name
GROUP BY n.table_name
