"""Reports on book loan activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    stack,
    when,
    year,
)

from lendlake.functions.loans import is_loaned_between, is_open
from lendlake.functions.numbers import or_zero, round_two_decimals
from lendlake.functions.text import or_unknown
from lendlake.operators.joins import skew_join
from lendlake.operators.lending import (
    copies_with_books,
    links_with_book_id,
    links_of_period,
    links_per_book,
    registered_links,
    cross_join_genres,
)
from lendlake.operators.ordering import with_running_totals
from lendlake.operators.sizing import in_tasks
from lendlake.policy import BORROWED
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_tables


def period_loan_status(
    spark: SparkSession,
    source: Source,
    first: date = date(2023, 12, 1),
    last: date = date(2023, 12, 31),
) -> DataFrame:
    """Report which titles were borrowed in a period.

    A title gets one `Posuđeno` row per distinct loan date in the period. It also gets one row
    with a null status if any of its copies was never lent, or is on any other loan. Titles can
    therefore repeat; see `copy_period_flags` for one row per copy.
    """
    books, copies, links, loans = read_tables(
        spark, source, "books", "copies", "loans_copies", "loans"
    )
    period_links = links_of_period(links, loans.filter(is_loaned_between(first, last)))
    # Count every link under a null date, then use -1/+1 deltas to move in-period links to their
    # loan date. This avoids joining the remaining links to their loans.
    null_date = lit(None).cast("date")
    count_deltas = stack(lit(2), null_date, lit(-1), "loan_date", lit(1)).alias(
        "loan_date", "n"
    )
    copy_loan_dates = (
        period_links.select("copy_id", count_deltas)
        .union(links.select("copy_id", null_date, lit(1)))
        .groupBy("copy_id", "loan_date")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > 0)
    )
    return (
        copies.join(copy_loan_dates, "copy_id", "left")
        .join(books, "book_id")
        .select("title", "loan_date")
        .distinct()
        .select(
            "title", when(col("loan_date").isNotNull(), BORROWED).alias("loan_status")
        )
    )


def readers_per_title(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct registered borrowers for each title that has any."""
    books, copies, links, loans, users = read_tables(
        spark, source, "books", "copies", "loans_copies", "loans", "users"
    )
    # Use each title's lowest book id as a surrogate key, so loan rows need not carry the title text.
    titles = books.groupBy("title").agg(F.min("book_id").alias("title_id"))
    title_ids = skew_join(books, titles, "title").select("book_id", "title_id")
    return (
        registered_links(links, loans, users)
        .join(copies_with_books(copies, title_ids), "copy_id")
        .groupBy("title_id")
        .agg(count_distinct("user_id").alias("n_readers"))
        .join(titles, "title_id")
        .select("title", "n_readers")
    )


def author_genre_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per author and genre, including zeros, ordered by author and descending count.

    A book's loan-copy links are counted once per credit. Books with a null genre are labelled
    `Nepoznato`, always count 0, and are grouped separately from an actual genre with that name.
    """
    authors, books, credits, copies, links = read_tables(
        spark, source, "authors", "books", "book_authors", "copies", "loans_copies"
    )
    book_loan_counts = links_per_book(links, copies).join(books, "book_id")
    author_genre_counts = (
        skew_join(credits, book_loan_counts, "book_id")
        .groupBy("author_id", "book_type")
        .agg(F.sum("n_links").alias("n_loans"))
    )
    return (
        cross_join_genres(authors, books)
        .join(author_genre_counts, ["author_id", "book_type"], "left")
        .select(
            "author_id",
            "name",
            "surname",
            or_unknown("book_type").alias("genre"),
            or_zero("n_loans").alias("n_loans"),
        )
        .orderBy("author_id", desc("n_loans"), "genre")
    )


def books_with_many_open_loans(
    spark: SparkSession, source: Source, min_loans: int = 10
) -> DataFrame:
    """Return the books with at least `min_loans` links to loans that have no recorded return.

    Orphaned links, whose loan is missing from `loans`, have no recorded return and also count.
    """
    books, copies, links, loans = read_tables(
        spark, source, "books", "copies", "loans_copies", "loans"
    )
    unreturned_links = links.dropna().join(loans.filter(~is_open()), "loan_id", "anti")
    return (
        links_per_book(unreturned_links, copies)
        .filter(col("n_links") >= min_loans)
        .join(books, "book_id")
        .select("book_id", "title", col("n_links").alias("n_open_loans"))
    )


def avg_loans_per_copy_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each book's loans per lent copy, then average by country.

    A book's country comes from the author whose id equals the book's id, defaulting to country 0.
    Links with no matching book are grouped as one extra book. See
    `loans_per_copy_by_author_country` to assign countries through credits instead.
    """
    links, copies, books, authors, countries = read_tables(
        spark, source, "loans_copies", "copies", "books", "authors", "countries"
    )
    return mean_lendings_by_country(
        lendings_per_copy(links, copies, books), authors, countries
    )


def lendings_per_copy(
    links: DataFrame, copies: DataFrame, books: DataFrame
) -> DataFrame:
    """Return `n_links` per `copy_id`, including null, with the `book_id` if the book exists."""
    link_counts = links.groupBy("copy_id").agg(count("*").alias("n_links"))
    return link_counts.join(
        copies_with_books(copies, books).select("copy_id", "book_id"), "copy_id", "left"
    )


def mean_lendings_by_country(
    copy_loan_counts: DataFrame, authors: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute `avg_loans_per_copy_by_country` from the output of `lendings_per_copy`."""
    book_countries = authors.select(
        col("author_id").alias("book_id"), col("country_id").alias("home")
    )
    # Links with a null `copy_id` are excluded from the ratio but still create the null `book_id` group.
    loans_per_copy = avg(when(col("copy_id").isNotNull(), col("n_links"))).alias(
        "ratio"
    )
    return (
        copy_loan_counts.groupBy("book_id")
        .agg(loans_per_copy)
        .join(book_countries, "book_id", "left")
        .join(countries, or_zero("home") == col("country_id"), "left")
        .groupBy("country_id", or_unknown("name").alias("country_name"))
        .agg(round_two_decimals(avg("ratio")).alias("avg_loans_per_copy"))
    )


def loans_per_copy_by_author_country(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each lent book's loans per lent copy, then average by author country.

    A book counts once per distinct author country, or under `Nepoznato` if it has none.
    """
    links, copies, books, credits, authors, countries = read_tables(
        spark,
        source,
        "loans_copies",
        "copies",
        "books",
        "book_authors",
        "authors",
        "countries",
    )
    book_countries = (
        credits.join(authors.select("author_id", "country_id"), "author_id")
        .select("book_id", "country_id")
        .distinct()
        .join(countries, "country_id")
    )
    loans_per_copy = col("n_links") / col("n_lent_copies")
    return (
        links_per_book(links, copies)
        .join(books, "book_id", "semi")
        .join(book_countries, "book_id", "left")
        .groupBy("country_id", or_unknown("name").alias("country_name"))
        .agg(
            count("*").alias("n_books"),
            round_two_decimals(avg(loans_per_copy)).alias("avg_loans_per_copy"),
        )
    )


def top_books_per_library(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top `k` books by distinct loan count for each library and year."""
    loans, links, copies, books = read_tables(
        spark, source, "loans", "loans_copies", "copies", "books"
    )
    library_loans = loans.select(
        "loan_id", "library_id", year("loan_date").alias("loan_year")
    ).dropna()
    rank_window = Window.partitionBy("library_id", "loan_year").orderBy(
        desc("n_loans"), "book_id"
    )
    n_links = links.count()
    return (
        links_with_book_id(links, copies.join(books, "book_id", "semi"))
        .select("loan_id", "book_id")
        .transform(in_tasks, n_links, "loan_id")
        .distinct()
        .join(library_loans, "loan_id")
        .transform(in_tasks, n_links, "library_id", "loan_year", "book_id")
        .groupBy("library_id", "loan_year", "book_id")
        .agg(count("*").alias("n_loans"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .join(books, "book_id")
        .select("library_id", "loan_year", "place", "book_id", "title", "n_loans")
    )


def book_demand_classes(
    spark: SparkSession,
    source: Source,
    core_percent: int = 80,
    middle_percent: int = 95,
) -> DataFrame:
    """Rank all books by loan count and assign ABC demand classes for purchasing.

    A book is in class A if higher-ranked books account for less than `core_percent` of all
    loan-copy links, in B if they account for less than `middle_percent`, and in C otherwise.
    """
    books, copies, links = read_tables(spark, source, "books", "copies", "loans_copies")
    demand = materialize(
        books.join(links_per_book(links, copies), "book_id", "left").select(
            "book_id", or_zero("n_links").alias("n_links")
        )
    )
    ranked = with_running_totals(
        demand,
        [desc("n_links"), "book_id"],
        {"place": lit(1), "so_far": col("n_links")},
    )
    ranked = ranked.withColumn("total", demand.agg(F.sum("n_links")).scalar())
    links_before = col("so_far") - col("n_links")

    def is_below_threshold(percent: int) -> Column:
        return links_before * 100 < col("total") * percent

    demand_class = (
        when(is_below_threshold(core_percent), "A")
        .when(is_below_threshold(middle_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        "book_id",
        "n_links",
        "place",
        links_before.alias("links_before"),
        demand_class.alias("demand_class"),
    )
