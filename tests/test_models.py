"""Models beat simple baselines on held-out data without target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from lendlake.models import late_returns, segments
from lendlake.models.anomalies import unusual_borrowers
from lendlake.models.demand import forecast_library_demand
from lendlake.models.genres import infer_missing_genre
from lendlake.models.recommendations import count_adjacent_reads, recommend_books
from lendlake.policy import DEFAULT_AS_OF, GENRES
from lendlake.sources.snapshot import Snapshot
from tests.support import (
    LARGE_SCALE_SETTINGS,
    bag,
    create_df,
    settings,
    fetch_sql_rows,
    write_tables,
)

READINGS_SQL = """
    SELECT DISTINCT user_id, book_id
    FROM loans JOIN loans_copies USING (loan_id) JOIN copies USING (copy_id)
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND loan_date {} DATE '2023-07-01'
"""
BORROWED_GENRES_SQL = f"""
    SELECT user_id, list(book_type)
    FROM loans JOIN loans_copies USING (loan_id) JOIN copies USING (copy_id)
    JOIN books USING (book_id)
    WHERE user_id IS NOT NULL AND book_type IN {GENRES}
    GROUP BY user_id ORDER BY user_id
"""


def test_late_return_risk_meets_auc_threshold_without_leakage(spark, medium, target):
    scored = late_returns.late_return_risk(spark, medium, target).toPandas()
    assert scored.risk.between(0, 1).all()
    labelled = scored.dropna().astype({"is_late": bool})
    n_late = labelled.is_late.sum()
    n_on_time = (~labelled.is_late).sum()
    u_statistic = (
        labelled.risk.rank()[labelled.is_late].sum() - n_late * (n_late + 1) / 2
    )
    assert u_statistic / (n_late * n_on_time) > 0.7
    assert abs(labelled.risk.mean() - labelled.is_late.mean()) < 0.02

    tables = dict(Snapshot(spark, medium))
    is_training = col("loan_date") < lit(date(2023, 1, 1))
    masked_returned_date = when(is_training, col("returned_date"))
    tables["loans"] = tables["loans"].withColumn("returned_date", masked_returned_date)
    expected_risks = bag(zip(scored.loan_id, scored.risk))
    assert (
        bag(late_returns.late_return_risk(spark, tables).drop("is_late"))
        == expected_risks
    )
    rescored_df = late_returns.score(
        tables["loans"].where(~is_training), tables["users"], Snapshot(spark, target)
    )
    assert bag(rescored_df.select("loan_id", "risk")) == expected_risks


def test_late_return_risk_defaults_to_half_without_history(spark, tmp_path):
    source = write_tables(
        tmp_path, {"loans": [(1, None, None, date(2023, 5, 1), None, None)]}
    )
    assert bag(late_returns.late_return_risk(spark, source)) == [(1, None, 0.5)]


def get_validated_suggestions(spark, source):
    history = defaultdict(set)
    recommended = defaultdict(list)
    for user, book in fetch_sql_rows(READINGS_SQL.format("<"), source):
        history[user].add(book)
    for user, *recommendation in bag(recommend_books(spark, source)):
        recommended[user].append(recommendation)
    candidate_books = set().union(*history.values())
    assert recommended.keys() <= history.keys()
    for user, read_books in history.items():
        n_expected, rows = min(10, len(candidate_books - read_books)), recommended[user]
        assert [rank for rank, _, _ in rows] == list(range(1, n_expected + 1))
        assert (
            len({book for _, book, _ in rows} & (candidate_books - read_books))
            == n_expected
        )
        assert [row[2] for row in rows] == sorted(
            (row[2] for row in rows), reverse=True
        )
    return history, {
        (user, book) for user, rows in recommended.items() for _, book, _ in rows
    }


def test_recommendations_beat_popularity_baseline(spark, medium):
    history, recommended = get_validated_suggestions(spark, medium)
    reader_counts = Counter(book for books in history.values() for book in books)
    popular_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    baseline = {
        (user, book)
        for user, read_books in history.items()
        for book in islice(
            (book for book in popular_books if book not in read_books), 10
        )
    }
    holdout = set(fetch_sql_rows(READINGS_SQL.format(">="), medium))
    assert len(recommended & holdout) > len(baseline & holdout)
    assert len({book for _, book in recommended}) > 2 * len(
        {book for _, book in baseline}
    )


def test_recommendations_are_backfilled_for_users_with_few_unread_books(spark, awkward):
    get_validated_suggestions(spark, awkward)


def test_adjacent_read_counts_are_exact_for_large_account(spark):
    reads = sorted(
        (date(2020, 1, 1) + timedelta(book * 7 % 900), book) for book in range(6_000)
    )
    history_df = create_df(
        spark,
        "user_id long, first_read date, book_id long",
        [(1, *row) for row in reads],
    )
    adjacent_pairs = list(pairwise(book for _, book in reads))
    with settings(spark, LARGE_SCALE_SETTINGS):
        actual = bag(count_adjacent_reads(history_df))
    assert actual == bag(
        (*pair[::step], 1) for pair in adjacent_pairs for step in (1, -1)
    )


def test_segments_are_compact_and_match_stored_centroids(spark, medium, target):
    borrowed = fetch_sql_rows(BORROWED_GENRES_SQL, medium)
    rows = bag(segments.reader_segments(spark, medium, target))
    assert [row[:2] for row in rows] == [
        (user, len(genres)) for user, genres in borrowed
    ]
    profiles = np.array(
        [[genres.count(g) / len(genres) for g in GENRES] for _, genres in borrowed]
    )
    labels = np.array([row[2] for row in rows])
    centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(5)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.99
    assert (
        distances.min(axis=1).sum()
        < 0.25 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    for centroid_row in Snapshot(spark, target)[segments.CENTROIDS_TABLE].collect():
        assert centroid_row.n_users == (labels == centroid_row.segment).sum()
        assert [centroid_row.centre[g] for g in GENRES] == pytest.approx(
            centroids[centroid_row.segment]
        )


@pytest.mark.parametrize("n_profiles", [2, 5])
def test_distinct_profiles_with_same_top_genre_get_separate_segments(
    spark, tmp_path, n_profiles
):
    tables = {
        "books": [(n, "Naslov", date(2020, 1, 1), GENRES[n]) for n in (0, 1)],
        "copies": [(n, n, None) for n in (0, 1)],
        "loans": [
            (user, None, user, date(2023, 1, 1), None, None) for user in range(10)
        ],
        "loans_copies": [
            (user, int(n < user % n_profiles)) for user in range(10) for n in range(20)
        ],
    }
    rows = bag(segments.reader_segments(spark, write_tables(tmp_path, tables)))
    assert len({segment for _, _, segment in rows}) == n_profiles
    assert (
        len({(user % n_profiles, segment) for user, _, segment in rows}) == n_profiles
    )


def test_forecast_beats_yearly_mean_without_leakage(spark, medium):
    last_year_filter = "loan_date BETWEEN DATE '2023-10-02' - 364 AND DATE '2023-10-01'"
    yearly_mean_sql = f"SELECT library_id, count(*) / 364 FROM loans WHERE {last_year_filter} GROUP BY 1"
    means = dict(fetch_sql_rows(yearly_mean_sql, medium))
    rows = bag(forecast_library_demand(spark, medium))
    assert len(rows) == 91 * len(fetch_sql_rows("FROM libraries", medium))
    assert all(forecast >= 0 for *_, forecast in rows)
    squared_error = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    assert squared_error < 0.95 * sum(
        (means.get(library, 0) - actual) ** 2 for library, _, actual, _ in rows
    )

    tables = dict(Snapshot(spark, medium))
    tables["loans"] = tables["loans"].where("loan_date < '2023-10-02'")
    rows_without_holdout = bag(forecast_library_demand(spark, tables))
    assert [row[3] for row in rows_without_holdout] == [row[3] for row in rows]


def test_forecast_training_includes_oldest_loans(spark, small):
    tables = dict(Snapshot(spark, small))
    tables["loans"] = tables["loans"].where("trunc(loan_date, 'month') != '2019-11-01'")
    with_oldest, without_oldest = (
        forecast_library_demand(spark, source)
        .where("month(calendar_date) = 11")
        .toPandas()
        for source in (small, tables)
    )
    assert without_oldest.forecast.sum() < 0.97 * with_oldest.forecast.sum()


def test_genre_inference_meets_accuracy_threshold_on_newer_books(spark, medium):
    hits = [
        genre == predicted
        for _, genre, predicted in bag(infer_missing_genre(spark, medium))
        if genre
    ]
    assert len(hits) > 100 and np.mean(hits) > 0.65


def test_genre_inference_handles_empty_and_unseen_titles(spark, tmp_path):
    old, new = date(2000, 1, 1), date(2020, 1, 1)
    train_books = [
        ("Čudo atoma", old, "Znanstvena"),
        *[("Moj život", old, "Biografija")] * 2,
    ]
    test_books = [
        ("ČUDO", new, "Lektira"),
        ("čudo", old, None),
        ("", old, None),
        ("xyz", new, None),
    ]
    source = write_tables(
        tmp_path, {"books": [(n, *b) for n, b in enumerate(train_books + test_books)]}
    )
    predictions = [row[2] for row in bag(infer_missing_genre(spark, source))]
    assert predictions == ["Znanstvena", "Znanstvena", "Biografija", "Biografija"]
    untrained_df = infer_missing_genre(spark, source, learn_before=old)
    assert [row[2] for row in bag(untrained_df)] == [None] * 7


def test_only_borrowers_with_changed_behaviour_are_flagged(spark, tmp_path):
    school_user = 0
    stolen_card_user = 1
    shared_card_user = 2
    new_user = 400
    visits = [
        (user, 1, days) for user in range(400) for days in range(user % 30, 390, 30)
    ]
    visits += [(school_user, 1, days) for days in range(390) for _ in range(3)]
    visits += [(new_user, 1, days) for days in range(25)]
    visits += [(shared_card_user, library, 3) for library in range(2, 16)]
    tables = {
        "users": [(user, "Ana", "Kos", date(1990, 1, 1), None) for user in range(401)],
        "loans": [
            (n, library, user, DEFAULT_AS_OF - timedelta(days), None, None)
            for n, (user, library, days) in enumerate(visits)
        ],
        "desk_requests": [
            (n, "checkout", datetime(2024, 1, 20), 1, stolen_card_user, n, None, None)
            for n in range(40)
        ],
    }
    flagged_df = unusual_borrowers(spark, write_tables(tmp_path, tables))
    assert bag(flagged_df.select("user_id")) == [
        (stolen_card_user,),
        (shared_card_user,),
    ]
    assert bag(unusual_borrowers(spark, str(tmp_path), as_of=date(2023, 12, 1))) == []


@pytest.mark.parametrize(
    "model",
    [
        recommend_books,
        segments.reader_segments,
        forecast_library_demand,
        unusual_borrowers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert bag(model(spark, empty)) == []
