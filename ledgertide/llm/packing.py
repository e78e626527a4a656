"""Sequence packing for training data, with little padding and no unnecessary document splits.

The minimum bin slack heuristic (Gupta and Ho, 1999) fills one sequence at a time with the fullest
combination of the remaining pieces. It needs only a histogram of piece lengths, so a single plan of bounded
size covers the whole corpus, and Spark assigns the pieces to their positions in that plan.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.batches import split_batches, ranges
from ledgertide.llm.byte_pairs import BytePairTokenizer, broadcast_tokenizer
from ledgertide.llm.groups import get_shuffle_partitions, with_cumulative_offset
from ledgertide.llm.tables import CheckpointStore
from ledgertide.llm.words import text_or_empty

Plan = list[tuple[dict[int, int], int]]

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "lead",
)
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer_path: Path, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and split those that exceed `capacity`.

    Returns one row per piece: doc_id, piece (0-based), start, length, and `ids` as little-endian uint32
    values. Only a document's first piece may be shorter than `capacity`. Null or empty text produces just
    `end_id`. Every row is a separate document, including duplicates and null ids. Other columns are ignored.
    """
    tokenize_batches = partial(
        _tokenize_and_split_batches,
        load=broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset`, leaving no gaps between pieces.

    Every `length` must be between 1 and `capacity`. Pieces of equal length are interchangeable, and duplicate
    rows are packed separately. Existing `sequence_id` and `offset` columns are replaced; all others pass
    through. Empty input returns no rows. Pieces that fill an entire sequence skip the shuffle.
    """
    spark = pieces.sparkSession
    wrapped = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    checkpointed = CheckpointStore(spark).keep(
        wrapped.withColumn("serial", F.monotonically_increasing_id())
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    counts.pop(capacity, None)

    bucket = F.pmod(F.xxhash64("serial"), F.lit(get_shuffle_partitions(spark)))
    ranked = with_cumulative_offset(
        checkpointed.where(F.col("length") < capacity),
        "rank",
        "length",
        bucket,
        ["serial"],
        F.lit(1),
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    # Plan size is bounded by capacity alone (see `plan_sequences`). Using an Arrow table avoids a Python worker.
    plan = np.array(list(_plan_placements(counts, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = F.broadcast(
        spark.createDataFrame(
            pa.table(dict(zip(_PLACEMENT_COLUMNS, plan.T, strict=True)))
        )
    )
    assigned = ranked.join(placements, "length").where(
        (relative_rank >= 0) & (relative_rank < F.col("pieces"))
    )
    packed = assigned.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, "per_sequence")
        ).alias("sequence_id"),
        (F.col("lead") + relative_rank % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )
    full_pieces = checkpointed.where(F.col("length") == capacity)
    return packed.union(
        full_pieces.select("row.*", F.col("serial") + sum(counts.values()), F.lit(0))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def choose_packing_plan(counts: Mapping[int, int], capacity: int) -> Plan:
    """Return the zero-tolerance plan, unless it wastes over 0.1% of the space and a relaxed plan needs fewer sequences.

    In a small corpus, exact fits use up the short pieces and leave long ones that pack poorly. Allowing some
    slack in favour of long pieces avoids this (Fleszar and Hindi, 2002).
    """
    target_sequences = math.ceil(
        1.001 * sum(length * n_pieces for length, n_pieces in counts.items()) / capacity
    )
    plans_by_size = {}
    for tolerance in (0, 2, 8, 32, capacity):
        plan = list(plan_sequences(counts, capacity, tolerance))
        plans_by_size.setdefault(sum(n_sequences for _, n_sequences in plan), plan)
        if min(plans_by_size) <= target_sequences:
            break
    return plans_by_size[min(plans_by_size)]


def plan_sequences(
    counts: Mapping[int, int], capacity: int, tolerance: int = 0
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each combination, as piece counts by length, with the number of sequences that use it.

    The fullest combination stays optimal until one of its lengths runs short, so it is applied as many times as
    possible in one step. This leaves fewer pieces of that length than fit in a sequence and at least halves
    their count, so there are fewer than 3 * `capacity` combinations regardless of the number of pieces.
    """
    remaining = +Counter(counts)
    while remaining:
        combination = _find_fullest_combination(remaining, capacity, tolerance)
        n_sequences = min(
            remaining[length] // n_pieces for length, n_pieces in combination.items()
        )
        remaining -= {
            length: n_pieces * n_sequences for length, n_pieces in combination.items()
        }
        yield combination, n_sequences


def _find_fullest_combination(
    counts: Counter[int], capacity: int, tolerance: int
) -> dict[int, int]:
    """Return the combination with the longest pieces among those within `tolerance` of the minimum slack."""
    lengths = sorted(counts)
    if 0 < (complement := capacity - lengths[-1]) < lengths[-1] and counts[complement]:
        return {lengths[-1]: 1, complement: 1}

    # Bit s of subset_sums[i] is set if pieces of the i shortest lengths can sum to s.
    subset_sums = [1]
    capacity_mask = (2 << capacity) - 1
    for length in lengths:
        reachable = subset_sums[-1]
        n_pieces = min(counts[length], capacity // length)
        step = 1
        while n_pieces:
            step = min(step, n_pieces)
            reachable |= (reachable << step * length) & capacity_mask
            n_pieces, step = n_pieces - step, 2 * step
        subset_sums.append(reachable)

    combination = {}
    free_space = capacity
    max_slack = _min_slack(subset_sums.pop(), capacity) + tolerance
    for length, shorter_sums in zip(
        reversed(lengths), reversed(subset_sums), strict=True
    ):
        n_pieces = min(counts[length], free_space // length)
        while (
            n_pieces
            and _min_slack(shorter_sums, free_space - n_pieces * length) > max_slack
        ):
            n_pieces -= 1
        if n_pieces:
            combination[length] = n_pieces
            free_space -= n_pieces * length
    return combination


def _min_slack(subset_sums: int, free_space: int) -> int:
    return free_space + 1 - (subset_sums & ((2 << free_space) - 1)).bit_length()


def _plan_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per combination and length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for combination, n_sequences in choose_packing_plan(counts, capacity):
        offset = 0
        for length, per_sequence in combination.items():
            yield length, next_rank[
                length
            ], per_sequence * n_sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch],
    load: Callable[[], BytePairTokenizer],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer = load()
    for batch in split_batches(batches):
        documents = [tokenizer.encode(text) for text in batch["text"].to_pylist()]
        sizes = np.array([len(document) for document in documents])
        ids = np.insert(np.concatenate(documents), np.cumsum(sizes), end_id).astype(
            _TOKEN_ID_DTYPE
        )
        n_pieces = sizes // capacity + 1
        doc_index = np.repeat(np.arange(len(batch)), n_pieces)
        piece_index = ranges(np.zeros_like(sizes), n_pieces)
        end = sizes[doc_index] % capacity + 1 + piece_index * capacity
        length = np.minimum(end, capacity)
        offsets = np.cumsum([0, *length * _TOKEN_ID_DTYPE.itemsize], dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(piece_index),
                    [None, *map(pa.py_buffer, (offsets, ids))],
                ),
            }
        )
