"""Helpers and small corpora for testing the text operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendlake.catalog import Query, get_equivalent_sql
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = """carried cut cuts end epoch fingerprint hash kept key leaks lines lot part piece rank
    row score shard size slot spans split words a.b""".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qué ri so tü va".split()
_STOP_WORDS = "the of and to in is".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate one line of synthetic words and real stop words that passes the quality filters."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(_STOP_WORDS) if n % 3 == 0 else "".join(rng.choices(_SYLLABLES, k=3))
        for n in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_clashing_columns: bool = True
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows, adding `CLASHING_COLUMNS` by default."""
    full_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, full_rows).repartition(3)
    return with_clashing_columns(docs_df) if add_clashing_columns else docs_df


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_reference_sql(query: Query, **tables: pa.Table) -> list[tuple]:
    """Run a query's equivalent SQL on the given tables in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(get_equivalent_sql(query)).fetchall()


def assert_extra_columns_kept(df: DataFrame, replaced: Iterable[str] = ()) -> None:
    rows = records(df)
    assert rows
    for name in set(CLASHING_COLUMNS) - set(replaced):
        assert {row[name] for row in rows} == {f"my {name}"}


# Null, empty, blank and very long texts, a very long word, duplicate rows, duplicate and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (903, "\n".join(generate_prose(seed, 60) for seed in range(10_000, 11_000))),
    (904, "ž" * 100_000),
    (905, generate_prose(905, 70)),
    (905, generate_prose(905, 70)),
    (906, generate_prose(906, 70)),
    (906, generate_prose(907, 70)),
    (None, generate_prose(908, 70)),
    (None, None),
    (-(2**63), "ÉCOLE İß 😀\u0085x\x00 Ab c"),
]
