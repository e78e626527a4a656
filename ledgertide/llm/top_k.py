"""Exact top-k search by inner product, using the no-random-access algorithm (Fagin, Lotem and Naor, 2003).

Candidates and queries are hash-partitioned into blocks. For each pair of blocks (a tile), a task sorts the
candidates into one list per component and scans the lists inwards from both ends. A candidate's unread
components lie between the two frontiers, which gives lower and upper bounds on its score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.llm.batches import flatten_list_array
from ledgertide.llm.groups import deduplicate_by_id, get_shuffle_partitions
from ledgertide.llm.tables import CheckpointStore

_INT64_INFO = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 128
# Bounds are doubles, so allow for rounding error of this fraction of the largest possible score.
_ROUNDING_TOLERANCE = 1e-10


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return vec_id and `vector`, which holds floor(scale * x) for each component x of `embedding`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 8192
) -> DataFrame:
    """Return up to `k` candidates with the highest inner product for each query, excluding the query's own id.

    Both inputs have vec_id and an integer `vector`. The result has query_id, rank (1-based), vec_id and
    score; ties go to the smaller vec_id. Shorter vectors are zero-padded, and scores that overflow 64 bits
    saturate. Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    checkpoints = CheckpointStore(queries.sparkSession)
    query_side, candidate_side = (
        checkpoints.keep(_clean_vectors(df)) for df in (queries, candidates)
    )
    n_query_blocks, n_candidate_blocks = (
        df.count() // block_rows + 1 for df in (query_side, candidate_side)
    )
    tile_keys = ("query_block", "candidate_block")
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    query_side = query_side.select(
        "*",
        _own(n_query_blocks).alias(tile_keys[0]),
        _explode_block_ids(n_candidate_blocks).alias(tile_keys[1]),
    )
    candidate_side = candidate_side.select(
        "*",
        _explode_block_ids(n_query_blocks).alias(tile_keys[0]),
        _own(n_candidate_blocks).alias(tile_keys[1]),
    )
    # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing by size.
    query_side, candidate_side = (
        df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (query_side, candidate_side)
    )
    # Fetch k + 1 results, since a query may match itself.
    matches = query_side.cogroup(candidate_side).applyInArrow(
        lambda left, right: _search_tile(left, right, k + 1),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.where("query_id <> vec_id").select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


class SortedLists:
    """One list of all candidates per vector component, sorted by that component's value."""

    def __init__(self, vectors: np.ndarray):
        self._owners = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._owners, 0).astype(np.float64)

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the absolute score for each query."""
        return np.abs(queries.astype(np.float64)) @ np.abs(self._values[[0, -1]]).max(
            axis=0
        )

    def contenders(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each query's index, the indices of its possible top-`k` candidates, and the unread count per list.

        A query's scan stops once no candidate outside its top `k` has an upper bound that reaches the k-th
        lower bound. More than `k` candidates are yielded only on ties.
        """
        n_rows = len(self._values)
        k = min(k, len(self._values))
        seen_values = np.zeros(self._values.shape)
        is_unread = np.ones(self._values.shape)
        tolerances = self.reach(queries) * _ROUNDING_TOLERANCE
        pending = np.arange(len(queries))
        depth = 0
        while pending.size:
            prev_depth = depth
            depth = depth + (n_rows - 2 * depth) // 3 + 1
            for entries in (
                slice(prev_depth, depth),
                slice(n_rows - depth, n_rows - prev_depth),
            ):
                np.put_along_axis(
                    seen_values, self._owners[entries], self._values[entries], 0
                )
                np.put_along_axis(is_unread, self._owners[entries], 0, 0)
            weights = queries[pending].astype(np.float64)
            n_unread = max(0, n_rows - 2 * depth)
            frontier_scores = (
                weights * self._values[depth - 1],
                weights * self._values[n_rows - depth],
            )
            partial_scores = weights @ seen_values.T
            lower, upper = (
                partial_scores + op(*frontier_scores) @ is_unread.T
                for op in (np.minimum, np.maximum)
            )
            can_qualify = (
                upper >= (np.partition(lower, -k)[:, -k] - tolerances[pending])[:, None]
            )
            is_done = (can_qualify.sum(axis=1) == k) | (n_unread == 0)
            for index in np.flatnonzero(is_done):
                yield pending[index], np.flatnonzero(can_qualify[index]), n_unread
            pending = pending[~is_done]


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return deduplicate_by_id(
        vectors.where(F.forall("vector", F.isnotnull)), "vec_id", "vector"
    )


def _own(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _search_tile(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    matches = {"query_id": [], "vec_id": [], "score": []}
    if len(query_block) and len(candidate_block):
        query_ids = query_block["vec_id"].to_numpy()
        candidate_ids = candidate_block["vec_id"].to_numpy()
        queries, candidates = _to_padded_matrices(
            query_block["vector"], candidate_block["vector"]
        )
        sorted_lists = SortedLists(candidates)
        fits_int64 = sorted_lists.reach(queries) < _INT64_INFO.max / 2
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for index, row_indices, _ in sorted_lists.contenders(
                queries[start : start + _QUERY_BATCH_SIZE], k
            ):
                query = queries[start + index].astype(
                    np.int64 if fits_int64[start + index] else object
                )
                scores = np.clip(
                    candidates[row_indices] @ query, -_INT64_INFO.max, _INT64_INFO.max
                ).astype(np.int64)
                top_indices = np.lexsort((candidate_ids[row_indices], -scores))[:k]
                matches["query_id"] += [query_ids[start + index]] * len(top_indices)
                matches["vec_id"] += candidate_ids[row_indices[top_indices]].tolist()
                matches["score"] += scores[top_indices].tolist()
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in matches.items()}
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield each vector column as a matrix, zero-padded to a common width."""
    flattened = [flatten_list_array(column) for column in columns]
    width = max(1, *(lengths.max() for _, lengths in flattened))
    for values, lengths in flattened:
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = values
        yield matrix
