"""Predict a book's genre from its title, since a missing genre invalidates fees and genre reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from lendlake.functions.numbers import or_zero
from lendlake.operators.joins import skew_join
from lendlake.operators.lending import cross_join_genres
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_table

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SMOOTHING = 0.5


def infer_missing_genre(
    spark: SparkSession, source: Source, learn_before: date = date(2019, 1, 1)
) -> DataFrame:
    """Return a `predicted_genre` for books with no genre or released on or after `learn_before`.

    The other books form the training set. Newer books keep their actual `book_type` alongside the
    prediction so that accuracy can be evaluated.
    """
    books = read_table(spark, source, "books")
    is_training = col("book_type").isNotNull() & (
        col("release_date") < lit(learn_before)
    )
    books_to_score = books.filter(~is_training)
    predictions = predict_genres(
        books.filter(is_training), books_to_score.select("book_id", "title")
    )
    return books_to_score.select("book_id", "book_type").join(
        predictions, "book_id", "left"
    )


def predict_genres(examples: DataFrame, titles: DataFrame) -> DataFrame:
    """Classify titles with multinomial naive Bayes, ignoring words that are not in `examples`.

    Word counts are joined as a DataFrame rather than collected, so the vocabulary can be any size.
    """
    word = explode(_tokenize_title()).alias("word")
    word_counts = materialize(
        examples.select("book_type", word).groupBy("word", "book_type").count()
    )
    vocabulary = word_counts.select("word").distinct()
    smoothed_total = (
        col("n_words") + _SMOOTHING * vocabulary.agg(count("*") + 1).scalar()
    )
    genre_stats = materialize(
        examples.groupBy("book_type")
        .agg(
            count("*").alias("n_books"), F.sum(size(_tokenize_title())).alias("n_words")
        )
        .select(
            "book_type",
            _fixed_point_log(col("n_books")).alias("prior"),
            _fixed_point_log(_SMOOTHING / smoothed_total).alias("per_word"),
        )
    )
    words = titles.select("book_id", word)
    known_words = skew_join(words, vocabulary, "word", "semi")
    title_lengths = known_words.groupBy("book_id").agg(count("*").alias("length"))
    word_scores = (
        words.join(word_counts, "word")
        .groupBy("book_id", "book_type")
        .agg(F.sum(_fixed_point_log(1 + col("count") / _SMOOTHING)).alias("evidence"))
    )
    log_score = col("prior") + or_zero("length") * col("per_word") + or_zero("evidence")
    return (
        cross_join_genres(
            titles.select("book_id").join(title_lengths, "book_id", "left"), genre_stats
        )
        .join(genre_stats, "book_type")
        .join(word_scores, ["book_id", "book_type"], "left")
        .groupBy("book_id")
        .agg(
            F.max(struct(log_score, "book_type"))["book_type"].alias("predicted_genre")
        )
    )


def _tokenize_title() -> Column:
    return regexp_extract_all(lower("title"), lit(_WORD_PATTERN), 0)


def _fixed_point_log(value: Column) -> Column:
    """Return the log in integer millionths, so sums, and hence ties, do not depend on row order."""
    return floor(log(value) * 1_000_000)
