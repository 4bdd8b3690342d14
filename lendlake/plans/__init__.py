"""Report queries. Each takes a SparkSession and a table source, and returns a DataFrame.

`sql/` contains the equivalent DuckDB queries, and the tests compare their results.
"""
