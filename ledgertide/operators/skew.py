"""Running aggregates and joins that tolerate heavily skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgertide.functions.search import SortedValues
from ledgertide.functions.totals import add_nullable

SLICE_ROWS_SETTING = "spark.ledgertide.sliceRows"
BROADCAST_ROWS_SETTING = "spark.ledgertide.broadcastRows"

# Beyond this many slices the slice size grows instead, which limits the number of range boundaries.
MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 20
_MIN_TASK_ROWS = 10_000
_SALTS_PER_TASK = 8
_PARTITION_COUNT_UPPER_BOUND = 1_000_000


def get_slice_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should process for a single key."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "200000"))


def get_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "500000"))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Choose the task count for a stage with a high per-row cost. AQE sizes by bytes and would use too few."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
    )
    return min(
        MAX_SLICES,
        max(1, parallelism, row_count // max(get_slice_rows(spark), _MIN_TASK_ROWS)),
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, with a narrow `lookup` that has few rows per key.

    The lookup is broadcast only if its maximum row count, `at_most`, is within the broadcast threshold.
    Otherwise AQE splits the skewed partitions, but only if no upstream or downstream operator shares the
    join's partitioning. The rebalance hint and a `coalesce` too large to merge partitions ensure that.
    """
    if at_most is not None and at_most <= get_broadcast_rows(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return rows.join(lookup.hint("rebalance"), list(keys), how).coalesce(
        _PARTITION_COUNT_UPPER_BOUND
    )


def with_salt(rows: DataFrame, hash_column: str) -> DataFrame:
    """Add a `salt` column that, as part of a join key, distributes a hot key's rows across all tasks."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(hash_column), F.lit(_SALTS_PER_TASK * num_partitions))
    )


@dataclass(frozen=True, eq=False)
class Slices:
    """Range boundaries (`cuts`) that split each hot key's sorted rows into slices of roughly equal size.

    As in range partitioning, the boundaries come from a sample. They only decide which task gets a
    row, so results do not depend on them. A key with few rows has no boundaries and is not split;
    `is_hot` is true for the rows of all other keys. `row_count` is the approximate input row count.
    """

    keys: Sequence[str]
    cuts: SortedValues
    is_hot: Column
    row_count: int

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        row_count: int | None = None,
        worth_splitting: int = 1000,
    ) -> "Slices":
        """Sample `rows` to find the slice boundaries. Passing an approximate `row_count` saves a scan.

        A key is split if its row count exceeds `get_slice_rows`, or if it has at least `worth_splitting`
        rows and would cause a straggler task.
        """
        spark = rows.sparkSession
        row_count = rows.count() if row_count is None else row_count
        rows_per_core = row_count // spark.sparkContext.defaultParallelism
        slice_size = max(
            min(get_slice_rows(spark), max(worth_splitting, rows_per_core)),
            row_count // MAX_SLICES,
        )
        positions = rows.select(_sort_position(keys, order_by).alias("position"))
        boundaries = []
        if row_count > slice_size:
            stride = min(slice_size, _SAMPLES_PER_SLICE)
            rank = F.row_number().over(
                Window.partitionBy("position.key").orderBy("position")
            )
            ranked = positions.sample(stride / slice_size, seed=0).withColumn(
                "rank", rank
            )
            boundary_samples = ranked.where(F.col("rank") % stride == 0)
            boundaries = boundary_samples.select(
                F.to_json("position").alias("json"), "position.key"
            ).collect()
        is_hot = _key_hash(keys).isin({row.key for row in boundaries})
        sorted_boundaries = SortedValues(
            [row.json for row in boundaries], positions.schema["position"].dataType
        )
        return cls(keys, sorted_boundaries, is_hot, row_count)

    @property
    def any_hot(self) -> bool:
        return len(self.cuts) > 0

    def index(self, *order_by: Column | str) -> Column:
        """Return the slice index for this sort position within the row's key. It increments at each boundary."""
        return F.when(
            self.is_hot, self.cuts.count_below(_sort_position(self.keys, order_by))
        ).otherwise(0)


def slice_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Slices:
    """Compute slices only for keys whose estimated row count exceeds `get_slice_rows`."""
    return Slices.measure(
        rows, keys, [], worth_splitting=get_slice_rows(rows.sparkSession)
    )


class Running(NamedTuple):
    """A running aggregate of `value` whose partial results can be merged with `combine`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> "Running":
        return cls(value, F.sum, add_nullable)

    @classmethod
    def max(cls, value: Column) -> "Running":
        return cls(value, F.max, F.greatest)

    @classmethod
    def min(cls, value: Column) -> "Running":
        return cls(value, F.min, F.least)


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
    descending: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of the same key; null for a key's first row.

    Unlike a plain window, this scales with hot keys or no partition key: each slice is aggregated
    independently and then combined with the totals of preceding slices. `rows` is read several
    times and should be cached or materialized.
    """
    slices = Slices.measure(rows, keys, order_by, row_count)
    direction = F.desc if descending else F.asc
    sliced = rows.withColumn("slice_index", slices.index(*order_by))
    in_slice = Window.partitionBy(*keys, "slice_index").orderBy(
        *map(direction, order_by)
    )
    in_slice = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    partial = sliced.withColumns(
        {name: a.aggregate(a.value).over(in_slice) for name, a in aggregates.items()}
    )
    if not slices.any_hot:
        return partial.drop("slice_index")

    preceding = Window.partitionBy("slice_key").orderBy(direction("slice_index"))
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    prefix_totals = (
        sliced.where(slices.is_hot)
        .groupBy(_key_struct(keys).alias("slice_key"), "slice_index")
        .agg(*(a.aggregate(a.value).alias(name) for name, a in aggregates.items()))
        .withColumns(
            {
                f"carried_{name}": a.aggregate(F.col(name)).over(preceding)
                for name, a in aggregates.items()
            }
        )
        .drop(*aggregates)
    )
    # There are at most two hot slices per boundary.
    keyed = partial.withColumn("slice_key", _key_struct(keys))
    joined = join_lookup(
        keyed,
        prefix_totals,
        ["slice_key", "slice_index"],
        "left",
        at_most=2 * len(slices.cuts),
    )
    combined = (
        a.combine(F.col(name), F.col(f"carried_{name}")).alias(name)
        for name, a in aggregates.items()
    )
    return joined.select(*rows.columns, *combined)


def _key_struct(keys: Sequence[str]) -> Column:
    return F.struct(F.lit(0).alias("any"), *keys)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: colliding keys just share slice boundaries."""
    return F.xxhash64(F.lit(0), *keys)


def _sort_position(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    sort_columns = (
        F.col(column) if isinstance(column, str) else column for column in order_by
    )
    sort_fields = (
        column.alias(f"by{index}") for index, column in enumerate(sort_columns)
    )
    return F.struct(_key_hash(keys).alias("key"), *sort_fields)
