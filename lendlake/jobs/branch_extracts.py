"""Split the library network's tables into one self-contained extract per branch.

The foreign key graph is acyclic, so a single pass from child to parent tables finds the required
rows for all branches. Each table is written as soon as its rows are resolved, and its parent rows
are looked up from the written output.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, regexp_extract

from lendlake.functions.numbers import or_zero
from lendlake.operators.joins import skew_join, union_all
from lendlake.schema import (
    AUTHORS,
    BOOK_AUTHORS,
    BOOKS,
    COPIES,
    COUNTRIES,
    EMPLOYEES,
    LIBRARIES,
    LINKS,
    LOANS,
    STORED_TABLES,
    USERS,
    Table,
)
from lendlake.session import map_concurrently
from lendlake.sources import files
from lendlake.sources.extracts import commit_staged_partitions
from lendlake.sources.scratch import create_scratch_folder
from lendlake.sources.tables import SchemaError, Source, Tables, open_tables

EXTRACTS_DIR = "branches"

_BRANCH = "branch"
# Dependency order: each table's rows depend only on tables in earlier stages.
_EXPORT_STAGES = (
    (LOANS, EMPLOYEES),
    (LINKS, USERS),
    (COPIES,),
    (BOOKS, LIBRARIES),
    (BOOK_AUTHORS,),
    (AUTHORS,),
    (COUNTRIES,),
)
# Detail tables whose rows are exported with their parent row.
_DETAIL_PARENTS = {LINKS: LOANS, BOOK_AUTHORS: BOOKS}
_BRANCH_EXCLUSIVE_TABLES = (LOANS, LINKS, EMPLOYEES)


def export_branch_extracts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export all ten tables per branch, with the branch's own rows and every row they reference.

    A branch owns its employees, copies, loans and loan links. Books include all their author
    credits. A copy from another branch includes that branch's library row but none of its other
    data. Null and orphaned foreign keys are preserved.

    Each `<target>/branches/branch=<id>` is a valid source directory for any report, and is only
    published once complete and validated. Returns counts read back per extract and table: `n_rows`
    in total, and `n_shared` for rows that also appear in another extract.
    """
    stored = open_tables(spark, source)
    target = target or create_scratch_folder(spark, "output")
    staging_dir = f"{target}/_new/{uuid4().hex}"
    branches = stored[LIBRARIES.name].select(LIBRARIES.key).dropna().distinct()
    staged_tables: dict[Table, DataFrame] = {}

    def write_table(table: Table) -> DataFrame:
        df = _members(table, stored, branches, staged_tables)
        path = f"{staging_dir}/{table.name}"
        files.write_parquet(df.hint("rebalance", _BRANCH), path, _BRANCH)
        files.write_parquet(
            stored[table.name].limit(0), f"{staging_dir}/empty/{table.name}"
        )
        return spark.read.schema(df.schema).parquet(path)

    for stage in _EXPORT_STAGES:
        staged_tables.update(zip(stage, map_concurrently(spark, write_table, stage)))
    _check_referential_integrity(staged_tables, stored)
    # Safe to collect: there is one row per extract directory, no more than a directory listing.
    partitions = [f"{_BRANCH}={branch}" for (branch,) in branches.collect()]
    map_concurrently(
        spark,
        lambda name: _regroup_by_branch(spark, staging_dir, name, partitions),
        STORED_TABLES,
    )
    published_dir = commit_staged_partitions(
        spark, f"{staging_dir}/{EXTRACTS_DIR}", target, EXTRACTS_DIR, _BRANCH
    )

    table_names = explode(lit(list(STORED_TABLES))).alias("table_name")
    paths = [f"{published_dir}/{partition}" for partition in partitions]
    counts = map_concurrently(
        spark, lambda t: _count_extract_rows(spark, t, paths), STORED_TABLES.values()
    )
    return (
        branches.select(LIBRARIES.key, table_names)
        .join(union_all(counts), [LIBRARIES.key, "table_name"], "left")
        .withColumns({column: or_zero(column) for column in ("n_rows", "n_shared")})
    )


def _members(
    table: Table, stored: Tables, branches: DataFrame, held: dict[Table, DataFrame]
) -> DataFrame:
    """Return a table's rows, repeated for each `branch` whose extract includes them."""
    df, subsets = stored[table.name], []
    if table in _DETAIL_PARENTS:
        parent = _DETAIL_PARENTS[table]
        subsets.append(df.join(held[parent].select(_BRANCH, parent.key), parent.key))
    is_branch_owned = LIBRARIES.key in table.columns
    if is_branch_owned:
        owned_df = df.join(branches, LIBRARIES.key, "semi")
        subsets.append(owned_df.withColumn(_BRANCH, col(LIBRARIES.key)))
    if references := _get_referenced_keys(table, held):
        referenced_df = skew_join(union_all(references).distinct(), df, table.key)
        is_other_branch = ~col(_BRANCH).eqNullSafe(col(LIBRARIES.key))
        subsets.append(
            referenced_df.filter(is_other_branch) if is_branch_owned else referenced_df
        )
    return union_all(subset.select(*table.columns, _BRANCH) for subset in subsets)


def _get_referenced_keys(
    parent: Table, held: dict[Table, DataFrame]
) -> list[DataFrame]:
    """Return one DataFrame of non-null (`branch`, key) pairs per foreign key to `parent`."""
    return [
        df.select(_BRANCH, field.name).dropna()
        for child, df in held.items()
        for field in child.foreign_keys
        if field.parent == parent.name
    ]


def _check_referential_integrity(held: dict[Table, DataFrame], stored: Tables) -> None:
    """Raise `SchemaError` if a staged extract references a source row that it does not contain."""
    missing_keys = union_all(
        union_all(references)
        .distinct()
        .join(df, [_BRANCH, table.key], "anti")
        .join(stored[table.name], table.key, "semi")
        .select(
            _BRANCH,
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
        )
        for table, df in held.items()
        if (references := _get_referenced_keys(table, held))
    )
    if violation := missing_keys.first():
        raise SchemaError(
            f"extract {violation.branch} lacks row {violation.row_key} of {violation.table_name}"
        )


def _regroup_by_branch(
    spark: SparkSession, work: str, name: str, folders: list[str]
) -> None:
    """Move a table's partitions into branch directories, using an empty table for missing ones."""
    written_partitions = set(files.list_names(spark, f"{work}/{name}"))
    for partition in folders:
        destination = f"{work}/{EXTRACTS_DIR}/{partition}/{name}.parquet"
        if partition in written_partitions:
            files.move(spark, f"{work}/{name}/{partition}", destination)
        else:
            files.copy(spark, f"{work}/empty/{name}", destination)


def _count_extract_rows(
    spark: SparkSession, table: Table, extracts: list[str]
) -> DataFrame:
    paths = [f"{extract}/{table.name}.parquet" for extract in extracts]
    branch = regexp_extract(
        "_metadata.file_path", rf"{_BRANCH}=(-?\d+)/[^/]+/[^/]+$", 1
    )
    df = (
        spark.read.schema(table.schema)
        .parquet(*paths)
        .withColumn(_BRANCH, branch.cast("long"))
    )
    if table in _BRANCH_EXCLUSIVE_TABLES:
        df = df.withColumn("count", lit(1))
    else:
        df = df.join(df.groupBy(table.key).count(), table.key)
    return df.groupBy(col(_BRANCH).alias(LIBRARIES.key)).agg(
        lit(table.name).alias("table_name"),
        count("*").alias("n_rows"),
        count_if(col("count") > 1).alias("n_shared"),
    )
