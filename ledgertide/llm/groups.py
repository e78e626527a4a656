"""Group operations for skewed data, where a single group may hold a third of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgertide.operators.skew import join_lookup


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_with_auto_broadcast(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a narrow, materialized lookup table, broadcasting it only if its row count is small enough."""
    return join_lookup(df, lookup, keys, how, at_most=lookup.count())


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest `order_column` value for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    non_null = df.where(F.col(id_column).isNotNull())
    if non_null.groupBy(id_column).count().where("count > 1").isEmpty():
        return non_null
    row_num = F.row_number().over(
        Window.partitionBy(f"row.{id_column}").orderBy(F.desc(f"row.{order_column}"))
    )
    return (
        non_null.select(F.struct("*").alias("row"))
        .withColumn("place", row_num)
        .where("place = 1")
        .select("row.*")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add each group's `aggregates` to its rows. Rows with a null key are dropped.

    Rows are salted by `salt_by`, and a group's aggregates are replicated only to the salts present in that group.
    `df` is read twice.
    """
    salted = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = salted.groupBy(*keys).agg(
        *agg_columns, F.collect_set("salt").alias("salt")
    )
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def with_cumulative_offset(
    df: DataFrame,
    output_column: str,
    key: str,
    bucket: Column,
    order_by: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add the cumulative `size` of preceding rows with the same `key`, ordered by `bucket` and then `order_by`.

    `bucket` must split each key into a bounded number of evenly sized buckets. Each bucket is summed independently
    and offset by the total of the preceding buckets. `df` is read twice, and keys must not be null.
    """
    bucketed = df.withColumns({"part": bucket, "part_size": size})
    key_window = Window.partitionBy(key).orderBy("part")
    totals = bucketed.groupBy(key, "part").agg(F.sum("part_size").alias("total"))
    bucket_offsets = totals.select(
        key,
        "part",
        (F.sum("total").over(key_window) - F.col("total")).alias("part_start"),
    )
    bucket_window = (
        Window.partitionBy(key, "part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        F.col("part_start")
        + F.sum("part_size").over(bucket_window)
        - F.col("part_size")
    )
    return bucketed.join(bucket_offsets, [key, "part"]).select(
        *df.columns, offset.alias(output_column)
    )
