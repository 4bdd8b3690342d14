"""Reports that list every book of a release date, represented by their two join inputs.

The joined report grows quadratically with the catalogue, but its inputs do not. All processing
therefore runs on the inputs, and the join is expanded last, in the tasks that output the rows.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendlake.operators.joins import (
    ROWS_PER_SLICE,
    repeat_rows,
    skew_join,
    with_membership_flag,
)
from lendlake.operators.sizing import group_in_tasks, in_tasks
from lendlake.operators.slices import CHANGE_COLUMN
from lendlake.sources.scratch import materialize

DAY = "release_date"
TITLE = "title"
TIMES = "times"
FOLDER = "folder"


class DayListing(NamedTuple):
    """A deferred join of `listers` to `books` on `release_date`.

    `times` is each lister row's repeat count. A lister with a null date uses its own `title`,
    which is null otherwise. Report rows contain the remaining lister columns and a `title`.
    """

    listers: DataFrame
    books: DataFrame

    def folders(self, n_folders: int) -> list[int]:
        """Return the distinct folder ids that the listers and books hash to."""
        combined = self.listers.unionByName(
            self.books.select(DAY), allowMissingColumns=True
        )
        return [
            folder_id
            for (folder_id,) in combined.select(self._folder(n_folders))
            .distinct()
            .collect()
        ]

    def rows_in(self, folders: Collection[int], n_folders: int) -> DataFrame:
        """Return the report rows in `folders` with a `folder` column, with few folders per task."""
        folder = self._folder(n_folders)
        listers = self.listers.withColumn(FOLDER, folder).filter(
            col(FOLDER).isin(folders)
        )
        listers = listers.groupBy(listers.drop(TIMES).columns).agg(
            F.sum(TIMES).alias(TIMES)
        )
        listers = materialize(
            repeat_rows(listers, TIMES, numbered="_nth").hint("rebalance")
        )
        dated = listers.dropna(subset=DAY).drop(FOLDER, TITLE)
        tiles = _build_tiles(dated, self.books.select("book_id", DAY, TITLE))
        tiles = tiles.withColumn(FOLDER, pmod(xxhash64(DAY), lit(n_folders)))
        tiles = tiles.repartitionById(
            n_folders, (col(FOLDER) + col("tile")).cast("int")
        )
        columns = [*self._shown, TITLE, FOLDER]
        undated = listers.filter(col(DAY).isNull()).select(columns)
        return _explode_tiles(tiles).select(columns).union(undated)

    def differences_to(self, new: "DayListing") -> DataFrame:
        """Compute `slices.diff_row_counts` for the two reports without expanding unchanged rows.

        Changes can cancel out only if a title has several sources, so only those titles are
        re-aggregated.
        """
        columns = [*self._shown, TITLE]
        listers = _count_old_and_new(
            self.listers, new.listers, [*columns, DAY], col(TIMES)
        )
        books = _count_old_and_new(self.books, new.books, [DAY, TITLE], lit(1)).dropna(
            subset=DAY
        )
        is_changed = col("old") != col("new")
        undated = listers.filter(col(DAY).isNull() & is_changed)
        undated = undated.select(
            *columns, (col("new") - col("old")).alias(CHANGE_COLUMN)
        )
        title_counts = (
            books.select(TITLE).union(undated.select(TITLE)).groupBy(TITLE).count()
        )
        books = with_membership_flag(
            books, title_counts.filter(col("count") > 1).select(TITLE), "recurs"
        )
        books = materialize(
            books.withColumnsRenamed({"old": "old_books", "new": "new_books"})
        )
        count_delta = col("new") * col("new_books") - col("old") * col("old_books")

        def build_diff_tiles(book_subset: DataFrame) -> DataFrame:
            """Per date, pair changed listers with all books and the rest with changed books."""
            changed_books = book_subset.filter(col("old_books") != col("new_books"))
            flagged_books = book_subset.withColumn("meets_all", lit(True)).union(
                changed_books.select("*", lit(False))
            )
            flagged_listers = listers.drop(TITLE).withColumn("meets_all", is_changed)
            return materialize(
                _build_tiles(flagged_listers, flagged_books, "meets_all")
            )

        def compute_deltas(tiles: DataFrame) -> DataFrame:
            pairs = _explode_tiles(in_tasks(tiles, _count_pairs(tiles), DAY, "tile"))
            return pairs.select(*columns, count_delta.alias(CHANGE_COLUMN))

        is_recurring = col("recurs") | col(TITLE).isNull()
        unique_tiles = build_diff_tiles(books.filter(~is_recurring))
        recurring_tiles = build_diff_tiles(books.filter(is_recurring))
        net_deltas = group_in_tasks(
            compute_deltas(recurring_tiles).union(undated),
            _count_pairs(recurring_tiles),
            *columns,
        )
        net_deltas = net_deltas.agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN))
        return (
            compute_deltas(unique_tiles)
            .union(net_deltas)
            .filter(col(CHANGE_COLUMN) != 0)
        )

    @property
    def _shown(self) -> list[str]:
        return [
            name for name in self.listers.columns if name not in (DAY, TITLE, TIMES)
        ]

    def _folder(self, n_folders: int) -> Column:
        undated_hash = when(col(DAY).isNull(), xxhash64(*self._shown, TITLE))
        return pmod(undated_hash.otherwise(xxhash64(DAY)), lit(n_folders))


def _count_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: list[str], weight: Column
) -> DataFrame:
    """Return the `old` and `new` row counts per key, weighting each row by `weight`."""
    combined = old_df.select(*keys, weight.alias("old"), lit(0).alias("new"))
    combined = combined.union(new_df.select(*keys, lit(0), weight))
    return materialize(
        combined.groupBy(keys).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )


def _build_tiles(listers: DataFrame, books: DataFrame, *extra_keys: str) -> DataFrame:
    """Cross join blocks of `listers` and `books` within each date, numbering the pairs as `tile`."""
    join_keys = [DAY, *extra_keys]

    def build_blocks(df: DataFrame, name: str) -> DataFrame:
        block_counts = df.groupBy(join_keys).agg(
            ceil(count("*") / ROWS_PER_SLICE).alias(f"n_{name}")
        )
        block_id = pmod(xxhash64(*df.columns), col(f"n_{name}")).alias(f"{name}_block")
        entries = sort_array(collect_list(struct(*df.drop(*join_keys).columns))).alias(
            name
        )
        return (
            skew_join(df, block_counts, join_keys)
            .groupBy(*block_counts.columns, block_id)
            .agg(entries)
        )

    tiles = skew_join(
        build_blocks(listers, "listers"), build_blocks(books, "books"), join_keys
    )
    tile_id = col("listers_block") * col("n_books") + col("books_block")
    return tiles.select(DAY, tile_id.alias("tile"), "listers", "books")


def _count_pairs(tiles: DataFrame) -> int:
    return (
        tiles.agg(F.sum(size("listers").cast("long") * size("books"))).first()[0] or 0
    )


def _explode_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.select("*", inline("listers")).select("*", inline("books"))
