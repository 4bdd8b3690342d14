SELECT country_id, count(*) * 1e6 / nullif(population, 0) AS authors_per_million,
    sum(average_salary)::DECIMAL(32, 2) AS salary_total
FROM authors JOIN countries USING (country_id)
GROUP BY country_id, population
