stored_keys(table_name, row_key) AS (
    SELECT 'countries', country_id FROM countries
    UNION ALL SELECT 'authors', author_id FROM authors
    UNION ALL SELECT 'books', book_id FROM books
    UNION ALL SELECT 'book_authors', book_author_id FROM book_authors
    UNION ALL SELECT 'libraries', library_id FROM libraries
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'copies', copy_id FROM copies
    UNION ALL SELECT 'users', user_id FROM users
    UNION ALL SELECT 'loans', loan_id FROM loans
)
