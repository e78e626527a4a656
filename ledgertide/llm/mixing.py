"""Weighted source mixing, interleaved so that any contiguous range also approximates the target weights.

Each source is a stream of shuffled documents, repeated as needed and split into fixed-size blocks. Each
output slot maps to a point of a golden-ratio lattice, and the sources' cumulative shares determine which
source that point belongs to. A source's n-th slot is assigned its n-th shuffled block.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.llm.groups import join_with_auto_broadcast, with_cumulative_offset
from ledgertide.llm.tables import CheckpointStore
from ledgertide.llm.words import text_or_empty, words

# Number of buckets used to rank each source. Fixed because the shuffled order depends on it.
_SHUFFLE_BUCKETS = 1024
_POINTS_PER_CELL = 16


class MixResult(NamedTuple):
    """Result of `mix_sources`.

    `documents` has doc_id, source, size, source_size, the source's `target`, and `taken`: the number of tokens
    sampled from the document, including repeats. `spans` describes the mix: each row maps `length` tokens of a
    document, beginning at `start`, to `offset` in the block at `slot`. `epoch` numbers the passes over the source.
    """

    documents: DataFrame
    spans: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    block_tokens: int = 2048,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Mix `docs` (doc_id, source, text) by `weights` (source, weight). `size` counts tokens and defaults to words.

    The token budget, `budget_share` times the corpus size, is allocated by weight. Each source is capped at
    `max_epochs` times its size and the excess is redistributed. Targets are rounded to whole tokens, so at most
    one document per source is partially sampled. The result depends on the rows and the seed, not on partitioning.

    Null is a valid source, and sources without a positive weight are not sampled. Null text has size 0.
    Long documents span multiple blocks. Rows with the same doc_id (including null) and source are merged
    into one document with their sizes summed. Other columns are ignored, and empty input returns an empty mix.
    """
    size = (
        F.size(words(text_or_empty())) if size is None else F.coalesce(size, F.lit(0))
    )
    checkpoints = CheckpointStore(docs.sparkSession)
    doc_sizes = checkpoints.keep(
        docs.groupBy("doc_id", "source").agg(F.sum(size).alias("size"))
    )
    sources = checkpoints.keep(
        _with_blocks(
            _compute_token_targets(doc_sizes, weights, budget_share, max_epochs),
            block_tokens,
        )
    )

    doc_targets = join_with_auto_broadcast(
        doc_sizes.withColumn("key", F.struct("source")), sources, ["key"]
    ).drop("key")
    doc_positions = checkpoints.keep(
        _with_shuffled_offset(doc_targets, "position", "doc_id", F.col("size"), seed)
    )
    spans = _block_spans(doc_positions, block_tokens).join(
        _schedule_blocks(sources, seed), ["source_id", "block"]
    )

    doc_key = F.struct("doc_id", "source").alias("document")
    sampled_tokens = spans.groupBy(doc_key).agg(F.sum("length").alias("taken"))
    documents = (
        doc_positions.select("*", doc_key)
        .join(sampled_tokens, "document", "left")
        .fillna({"taken": 0})
    )
    return MixResult(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        spans.select("slot", "offset", "source", "doc_id", "epoch", "start", "length"),
    )


def resample_documents(docs: DataFrame, mix: MixResult) -> DataFrame:
    """Repeat each full row of `docs` as many times as the mix samples it, rounded to the nearest integer."""
    key = F.struct("doc_id", "source").alias("key")
    copies = mix.documents.select(
        key, F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
    )
    copies = CheckpointStore(docs.sparkSession).keep(copies.where("copies > 0"))
    sampled = join_with_auto_broadcast(
        docs.select(key, F.struct("*").alias("row")), copies, ["key"]
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by name with nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(map(float, cycle)))[index % len(cycle)])
    )


def golden_ratio_step(n_slots: int) -> int:
    """Return a step close to `n_slots` divided by the golden ratio that visits every point exactly once.

    The lattice's discrepancy is bounded by the sum of the continued fraction terms of
    step / n_slots, so the nearby step with the smallest sum is chosen.
    """

    def continued_fraction_sum(step: int) -> float:
        total, dividend = 0, n_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total if dividend == 1 else math.inf

    ideal_step = round(n_slots * (math.sqrt(5) - 1) / 2)
    return min(
        range(max(1, ideal_step - 100), ideal_step + 100),
        key=lambda step: (continued_fraction_sum(step), abs(step - ideal_step)),
    )


def _compute_token_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets the same tokens per unit of weight, up to its cap.

    Sources are sorted by the level at which they reach their cap. Each row computes a candidate level assuming
    that only the preceding sources are capped. The final level is the maximum of these candidates.
    """
    key = F.struct("source").alias("key")
    source_sizes = doc_sizes.groupBy(key).agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(
        weights.groupBy(key).agg(F.max("weight").alias("weight")), "key", "left"
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "key")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    full_window = window.rowsBetween(first, last)
    remaining_budget = (
        budget_share * F.sum("source_size").over(full_window)
        - F.sum(cap).over(window.rowsBetween(first, 0))
        + cap
    )
    levels = sources.withColumn(
        "level",
        F.try_divide(remaining_budget, F.sum(weight).over(window.rowsBetween(0, last))),
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    )
    return levels.select("key", "source_size", target.alias("target"))


def _with_blocks(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each source one lattice point per block, starting at `first_point`. Its last block may be partial."""
    quota = F.round("target").cast("bigint")
    window = Window.orderBy("key")
    n_blocks = _floor_divide(quota + block_tokens - 1, block_tokens)
    first_point = F.sum(n_blocks).over(window) - n_blocks
    source_id = F.row_number().over(window)
    return sources.withColumns(
        {
            "source_id": source_id,
            "quota": quota,
            "blocks": n_blocks,
            "first_point": first_point,
        }
    )


def _schedule_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """Assign a `slot` to each source `block`. The range join of points to sources is binned to avoid hot keys."""
    n_slots = sources.agg(F.sum("blocks")).first()[0] or 1
    point = (
        F.col("slot").cast("decimal(19)") * golden_ratio_step(n_slots) % n_slots
    ).cast("bigint")
    slots = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("blocks") - 1
    cells = F.explode(
        F.sequence(
            _floor_divide(first_point, _POINTS_PER_CELL),
            _floor_divide(last_point, _POINTS_PER_CELL),
        )
    )
    source_ranges = sources.where("blocks > 0").select(
        "source_id", "first_point", "blocks", cells.alias("cell")
    )
    assigned_slots = slots.withColumn(
        "cell", _floor_divide(F.col("point"), _POINTS_PER_CELL)
    ).join(source_ranges, "cell")
    assigned_slots = assigned_slots.where(
        F.col("point").between(first_point, last_point)
    )

    bucket = _floor_divide(F.col("slot") * _SHUFFLE_BUCKETS, n_slots)
    ranked_slots = with_cumulative_offset(
        assigned_slots.select("source_id", "slot"),
        "turn",
        "source_id",
        bucket,
        ["slot"],
        F.lit(1),
    )
    blocks = assigned_slots.select(
        "source_id", (F.col("point") - first_point).alias("block")
    )
    shuffled_blocks = _with_shuffled_offset(blocks, "turn", "block", F.lit(1), seed)
    return ranked_slots.join(shuffled_blocks, ["source_id", "turn"]).select(
        "source_id", "block", "slot"
    )


def _with_shuffled_offset(
    df: DataFrame, output_col: str, id_col: str, size: Column, seed: int
) -> DataFrame:
    """Add `output_col`, the cumulative `size` of the preceding rows in a seeded shuffle of each source."""
    hashed = df.withColumn("draw", F.xxhash64(F.lit(seed), "source_id", id_col))
    return with_cumulative_offset(
        hashed,
        output_col,
        "source_id",
        F.pmod("draw", F.lit(_SHUFFLE_BUCKETS)),
        ["draw", id_col],
        size,
    ).drop("draw")


def _block_spans(doc_positions: DataFrame, block_tokens: int) -> DataFrame:
    """Split documents into one span per epoch and block, within the first `quota` tokens of each source's stream."""
    position = F.col("position")
    quota = F.col("quota")
    source_size = F.col("source_size")
    sampled = doc_positions.where((F.col("size") > 0) & (position < quota))
    last_epoch = _floor_divide(quota - position - 1, source_size)
    doc_epochs = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    doc_start = position + F.col("epoch") * source_size
    doc_end = F.least(doc_start + F.col("size"), quota)
    blocks = F.explode(
        F.sequence(
            _floor_divide(doc_start, block_tokens),
            _floor_divide(doc_end - 1, block_tokens),
        )
    )
    block_start = F.col("block") * block_tokens
    span_start = F.greatest(doc_start, block_start)
    length = F.least(doc_end, block_start + block_tokens) - span_start
    return doc_epochs.withColumn("block", blocks).withColumns(
        {
            "offset": span_start - block_start,
            "start": span_start - doc_start,
            "length": length,
        }
    )


def _floor_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
