"""Graph reports on co-authorship and on books connected by shared loans or readers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lendlake.functions.numbers import or_zero
from lendlake.operators.components import connected_components
from lendlake.operators.joins import skew_join
from lendlake.operators.lending import links_with_book_id, readings
from lendlake.operators.network import Network
from lendlake.operators.overlap import overlapping_pairs
from lendlake.operators.sizing import distinct_values, in_tasks
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_tables


def coauthor_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each author to a connected component of the co-authorship graph.

    A component is identified by its lowest author id. An author with no co-authors is a singleton.
    """
    authors, credits = read_tables(spark, source, "authors", "book_authors")
    credits = _credits_with_known_author(credits, authors)
    # Linking each author to the book's lowest author id gives the same components as all pairs.
    min_author_ids = credits.groupBy("book_id").agg(F.min("author_id").alias("a"))
    edges = skew_join(credits, min_author_ids, "book_id").select(
        "a", col("author_id").alias("b")
    )
    components = connected_components(materialize(edges.filter(col("a") != col("b"))))
    return authors.join(components, col("author_id") == col("node"), "left").select(
        "author_id",
        coalesce("group_id", "author_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def author_influence(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute each author's co-author count and their PageRank weighted by shared books."""
    authors, credits = read_tables(spark, source, "authors", "book_authors")
    network = Network(
        _credits_with_known_author(credits, authors).toDF("node", "group")
    )
    return (
        authors.select(col("author_id").alias("node"))
        .join(network.neighbour_counts(), "node", "left")
        .join(network.page_rank(damping), "node", "left")
        .select(
            col("node").alias("author_id"),
            or_zero("n_neighbours").alias("n_coauthors"),
            coalesce("score", lit(round(1 - damping, 12))).alias("score"),
        )
    )


def books_borrowed_together(
    spark: SparkSession, source: Source, min_loans: int = 3
) -> DataFrame:
    """Find pairs of books that co-occur in at least `min_loans` loans.

    `lift` is the ratio of observed co-occurrences to those expected if the books were independent.
    """
    links, copies = read_tables(spark, source, "loans_copies", "copies")
    n_links = links.count()
    baskets = (
        links_with_book_id(links.dropna(), copies)
        .select("book_id", "loan_id")
        .toDF("item", "group")
    )
    baskets = materialize(in_tasks(baskets, n_links, "group").distinct())
    n_baskets = (
        distinct_values(baskets, n_links, "group")
        .agg(count("*").cast("double"))
        .scalar()
    )
    size_product = col("size_a").cast("double") * col("size_b")
    return overlapping_pairs(baskets, min_shared=min_loans).select(
        col("item_a").alias("book_a"),
        col("item_b").alias("book_b"),
        col("n_shared").alias("n_loans"),
        (col("n_shared") * n_baskets / size_product).alias("lift"),
    )


def similar_books(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.2,
    min_readers: int = 5,
) -> DataFrame:
    """Find book pairs whose reader sets have a Jaccard similarity of at least `min_similarity`."""
    loans, links, copies = read_tables(spark, source, "loans", "loans_copies", "copies")
    pairs = overlapping_pairs(
        materialize(readings(loans, links, copies).toDF("group", "item")),
        min_similarity=Fraction(str(min_similarity)),
        min_size=min_readers,
    )
    union_size = col("size_a") + col("size_b") - col("n_shared")
    return pairs.select(
        col("item_a").alias("book_a"),
        col("item_b").alias("book_b"),
        "n_shared",
        (col("n_shared") / union_size).alias("similarity"),
    )


def _credits_with_known_author(credits: DataFrame, authors: DataFrame) -> DataFrame:
    pairs = credits.select("author_id", "book_id").dropna().distinct()
    return pairs.join(authors, "author_id", "semi")
