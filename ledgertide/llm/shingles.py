"""Word n-gram shingling, and rare-shingle statistics for pruning documents that cannot have a near-duplicate.

Each n-gram (shingle) is identified by a 64-bit hash, and each shingle set by a 128-bit `fingerprint`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.batches import (
    split_batches,
    flatten_list_array,
    list_array,
    release_memory,
    with_memory_release,
)
from ledgertide.llm.groups import get_shuffle_partitions
from ledgertide.llm.words import text_or_empty

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BUCKET = 1_000_000
_BUCKET_SCHEMA = "bucket bigint, keys array<int>, values array<bigint>"


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if their `ngram`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    ngram: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.ngram < 1 or not 1 <= self.percent <= 100:
            raise ValueError("ngram must be at least 1, and percent from 1 to 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of `size` must share with another to match it."""
        return F.call_function("div", size * self.percent + 99, F.lit(100))

    def shingles(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """Return the shingle hash at each position, and the words. Fewer than `ngram` words form one shingle."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.ngram, len(words))
        shingles = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (
                shingles * _HASH_MULTIPLIER + hashes[offset : offset + len(shingles)]
            )
        return shingles.view(np.int64), words


def build_shingle_sets(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the doc_id and distinct `shingles` of each document."""
    return _as_bytes(docs).mapInArrow(
        with_memory_release(_shingle_batches, rule=rule),
        "doc_id bigint, shingles array<bigint>",
    )


def profile_documents(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return doc_id, n_shingles, fingerprint and `witnesses`: shingles likely to be unique to the document.

    Witnesses are the longest shingles that no other document in the batch contains, up to slightly more than
    the set's prefix-filter length. A frequent shingle is therefore rarely selected and cannot become a hot key.
    """
    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, witnesses array<bigint>"
    )
    return _as_bytes(docs).mapInArrow(
        with_memory_release(_profile_batches, rule=rule), schema
    )


def find_repeated_witnesses(
    docs: DataFrame, profiles: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return doc_id and `frequency` for each witness in `profiles` that occurs in more than one of `docs`.

    Every shingle in the corpus is counted. Shingles are pre-aggregated and packed by bucket for the shuffle, with
    four-byte keys: the bucket replaces the upper half of the hash. A collision can only overestimate a frequency.
    """
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        total_shingles // _SHINGLES_PER_BUCKET,
    )
    counts = _as_bytes(docs).mapInArrow(
        with_memory_release(_bucket_shingle_counts, rule=rule, n_buckets=n_buckets),
        _BUCKET_SCHEMA,
    )
    witnesses = profiles.select("doc_id", "witnesses")
    lookups = witnesses.mapInArrow(
        with_memory_release(_bucket_witnesses, n_buckets=n_buckets), _BUCKET_SCHEMA
    )
    cogrouped = counts.groupBy("bucket").cogroup(lookups.groupBy("bucket"))
    return cogrouped.applyInArrow(_look_up_witnesses, "doc_id bigint, frequency bigint")


def _as_bytes(docs: DataFrame) -> DataFrame:
    """Cast text to binary, so that `lower` and `split` only act on ASCII letters and ASCII whitespace."""
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = [
            _sorted_unique(rule.shingles(text)[0]) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "shingles": list_array(shingle_sets)}
        )


def _profile_batches(
    batches: Iterator[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets, shingle_lengths = [], []
        for shingles, words in map(rule.shingles, batch["text"].to_pylist()):
            distinct, starts = np.unique(shingles, return_index=True)
            word_offsets = np.cumsum([0, *map(len, words)])
            shingle_sets.append(distinct)
            shingle_lengths.append(
                word_offsets[starts + min(rule.ngram, len(words))]
                - word_offsets[starts]
            )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, inverse, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        unique_masks = np.split(counts[inverse] == 1, np.cumsum(sizes)[:-1])
        witnesses = []
        for shingles, lengths, is_unique in zip(
            shingle_sets, shingle_lengths, unique_masks, strict=True
        ):
            max_witnesses = len(shingles) * (100 - rule.percent) // 75 + 4
            witnesses.append(
                shingles[is_unique][np.argsort(lengths[is_unique])[-max_witnesses:]]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "witnesses": list_array(witnesses),
            }
        )


def _bucket_shingle_counts(
    batches: Iterator[pa.RecordBatch], rule: SimilarityRule, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in _shingle_batches(batches, rule):
        yield _group_by_bucket(
            *np.unique(flatten_list_array(batch["shingles"])[0], return_counts=True),
            n_buckets,
        )


def _bucket_witnesses(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        witnesses, sizes = flatten_list_array(batch["witnesses"])
        yield _group_by_bucket(
            witnesses, np.repeat(batch["doc_id"].to_numpy(), sizes), n_buckets
        )


def _group_by_bucket(
    shingles: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    bucket = ((shingles >> 32) + (1 << 31)) * n_buckets >> 32
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    offsets = np.append(starts, len(order)).astype(np.int32)
    keys, values = (
        pa.ListArray.from_arrays(offsets, column[order])
        for column in (shingles.astype(np.int32), values)
    )
    return pa.record_batch(
        {"bucket": bucket[order[starts]], "keys": keys, "values": values}
    )


def _look_up_witnesses(counts: pa.Table, asked: pa.Table) -> pa.Table:
    repeated = _find_repeated(counts, asked)
    release_memory()
    return repeated


def _find_repeated(counts: pa.Table, asked: pa.Table) -> pa.Table:
    keys, lookup_keys = (
        flatten_list_array(table["keys"])[0] for table in (counts, asked)
    )
    key_order = np.argsort(keys)
    lookup_order = np.argsort(lookup_keys)
    prefix_sums = np.append(
        0, np.cumsum(flatten_list_array(counts["values"])[0][key_order])
    )
    starts, ends = (
        np.searchsorted(keys[key_order], lookup_keys[lookup_order], side)
        for side in ("left", "right")
    )
    frequency = prefix_sums[ends] - prefix_sums[starts]
    doc_ids = flatten_list_array(asked["values"])[0][lookup_order]
    return pa.table(
        {"doc_id": doc_ids[frequency > 1], "frequency": frequency[frequency > 1]}
    )
