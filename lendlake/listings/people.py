"""Reports on borrowers and on authors by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    try_divide,
)

from lendlake.functions.loans import is_open
from lendlake.functions.numbers import format_euros
from lendlake.functions.text import catalogue_name, gender_label
from lendlake.sources.tables import Source, read_table, read_tables


def borrower_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each borrower's card number, catalogue name and gender label."""
    return read_table(spark, source, "users").select(
        col("user_id").alias("card_number"),
        catalogue_name("surname", "name").alias("listed_as"),
        gender_label(col("gender")).alias("gender"),
    )


def borrower_trails(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate the names of the branches each borrower has used, ordered by first loan date.

    Distinct branches with the same name are listed separately.
    """
    loans, libraries = read_tables(spark, source, "loans", "libraries")
    sorted_branches = sort_array(
        collect_list(struct("first_used", "library_id", "name"))
    )
    return (
        loans.dropna(subset="user_id")
        .groupBy("user_id", "library_id")
        .agg(F.min("loan_date").alias("first_used"))
        .join(libraries, "library_id")
        .groupBy("user_id")
        .agg(array_join(sorted_branches["name"], "; ").alias("branches"))
    )


def borrower_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per borrower and open loan, or one with a null loan if they have none."""
    users, loans = read_tables(spark, source, "users", "loans")
    users = users.select("user_id", "surname")
    loans = loans.filter(is_open())
    # An outer join cannot split a skewed borrower's loans, so union an inner and an anti join.
    with_loans = loans.join(users, "user_id").select(
        *users.columns, "loan_id", "due_date"
    )
    without_loans = users.join(loans.select("user_id").distinct(), "user_id", "anti")
    return with_loans.unionByName(without_loans, allowMissingColumns=True)


def heavy_borrowers(
    spark: SparkSession, source: Source, min_loans: int = 3
) -> DataFrame:
    """Return borrowers with at least `min_loans` open loans."""
    return (
        read_table(spark, source, "loans")
        .filter(is_open() & col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("n_open_loans"))
        .filter(col("n_open_loans") >= min_loans)
    )


def author_salary_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average salary in each author's country, formatted and in whole euros.

    Authors without a matching country are excluded.
    """
    authors, countries = read_tables(spark, source, "authors", "countries")
    salary = col("average_salary")
    return authors.join(countries, "country_id").select(
        "author_id",
        format_euros(salary).alias("printed"),
        salary.cast("decimal(18,0)").alias("whole_euros"),
    )


def author_density(spark: SparkSession, source: Source) -> DataFrame:
    """Return authors per million people and their total salary for each country with authors."""
    authors, countries = read_tables(spark, source, "authors", "countries")
    n_authors = col("count")
    return countries.join(authors.groupBy("country_id").count(), "country_id").select(
        "country_id",
        try_divide(n_authors * 1_000_000, "population").alias("authors_per_million"),
        (n_authors * col("average_salary")).cast("decimal(32,2)").alias("salary_total"),
    )
