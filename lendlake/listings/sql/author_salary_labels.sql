SELECT author_id, average_salary || 'e' AS printed,
    round(average_salary)::DECIMAL(18, 0) AS whole_euros
FROM authors JOIN countries USING (country_id)
