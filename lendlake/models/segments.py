"""Cluster borrowers into segments by the genre distribution of their loans."""

from math import dist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    map_from_arrays,
)

from lendlake.operators.lending import copies_with_books
from lendlake.policy import GENRES
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Source, read_tables

CENTROIDS_TABLE = "reader_segment_centres"

_SHARE_COLUMNS = [f"share_{n}" for n in range(len(GENRES))]
_CONVERGENCE_TOLERANCE = 1e-4

Centroids = list[tuple[float, ...]]


def reader_segments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Assign each borrower to one of five k-means segments, and write their centroids and sizes."""
    tables = read_tables(spark, source, "loans", "loans_copies", "copies", "books")
    profiles = materialize(genre_profiles(*tables))
    assignments = _assign_segments(profiles, _fit_centroids(profiles))
    centroid = map_from_arrays(
        lit(list(GENRES)), array([avg(column) for column in _SHARE_COLUMNS])
    )
    snapshot = Snapshot.for_output(spark, target)
    snapshot.replace(
        CENTROIDS_TABLE,
        assignments.groupBy("segment").agg(
            count("*").alias("n_users"), centroid.alias("centre")
        ),
    )
    snapshot.publish()
    return assignments.select("user_id", "n_links", "segment")


def genre_profiles(
    loans: DataFrame, links: DataFrame, copies: DataFrame, books: DataFrame
) -> DataFrame:
    """Return each borrower's loan-copy count in the five genres (`n_links`) and per-genre shares."""
    copy_genres = copies_with_books(
        copies, books.filter(col("book_type").isin(*GENRES))
    ).select(
        "copy_id",
        (array_position(lit(list(GENRES)), col("book_type")) - 1).alias("genre"),
    )
    shares = [
        (count_if(col("genre") == i) / count("*")).alias(column)
        for i, column in enumerate(_SHARE_COLUMNS)
    ]
    return (
        links.join(copy_genres, "copy_id")
        .join(loans.dropna(subset="user_id"), "loan_id")
        .groupBy("user_id")
        .agg(count("*").alias("n_links"), *shares)
    )


def _fit_centroids(profiles: DataFrame) -> Centroids:
    """Run Lloyd's algorithm from five one-hot genre centroids, with one aggregation per iteration.

    Most readers favour one genre, so this initialization is deterministic and converges in a few
    iterations, whereas random initialization often ends with two centroids in the same genre.
    """
    centroids = [
        tuple(float(column == hot_column) for column in _SHARE_COLUMNS)
        for hot_column in _SHARE_COLUMNS
    ]
    while True:
        assignments = _assign_segments(profiles, centroids)
        means = {
            row[0]: tuple(row[1:])
            for row in assignments.groupBy("segment").avg(*_SHARE_COLUMNS).collect()
        }
        new_centroids = [
            means.get(segment, centroid) for segment, centroid in enumerate(centroids)
        ]
        empty_segments = [
            segment for segment in range(len(centroids)) if segment not in means
        ]
        outlier = (
            _find_farthest_profile(profiles, list(means.values()))
            if empty_segments and means
            else None
        )
        if outlier is not None:
            new_centroids[empty_segments[0]] = outlier
        elif max(map(dist, centroids, new_centroids)) < _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = new_centroids


def _find_farthest_profile(
    profiles: DataFrame, centroids: Centroids
) -> tuple[float, ...] | None:
    """Return the profile farthest from its nearest centroid, or None if all match a centroid."""
    candidates = _assign_segments(profiles, centroids).filter(col("distance") > 1e-20)
    farthest = (
        candidates.orderBy(desc("distance"), *_SHARE_COLUMNS)
        .select(_SHARE_COLUMNS)
        .first()
    )
    return farthest and tuple(farthest)


def _assign_segments(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index as `segment`, and the squared `distance` to it."""

    def squared_distance(centroid: tuple[float, ...]) -> Column:
        return expr(
            " + ".join(
                f"pow({column} - {value!r}D, 2)"
                for column, value in zip(_SHARE_COLUMNS, centroid)
            )
        )

    return (
        profiles.withColumn(
            "distances", array([squared_distance(centroid) for centroid in centroids])
        )
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "segment", (array_position("distances", col("distance")) - 1).cast("int")
        )
    )
