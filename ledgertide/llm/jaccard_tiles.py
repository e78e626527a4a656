"""Apply the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008) to a tile: the sets of two bounded-size blocks."""

import numpy as np
import pyarrow as pa

from ledgertide.llm.batches import flatten_list_array, ranges

LINK_SCHEMA = "doc_id bigint, partners bigint, root bigint"

_SUFFIX_PARTS = 4


def link_tile(tile: pa.Table, is_self_join: bool, percent: int) -> pa.Table:
    """Return each linked set's `partners` (in-tile match count, including copies) and `root` (minimum reachable id).

    Pairs are never materialized, so the output is linear in the tile size even if every pair matches.
    """
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    sets = _OrderedSets(tile, percent)
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    match_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    first_block_size = np.count_nonzero(blocks == blocks[0])
    for probe in range(1 if is_self_join else first_block_size, len(ids)):
        matches = sets.similar(probe, below=probe if is_self_join else first_block_size)
        match_counts[probe] += copies[matches].sum()
        match_counts[matches] += copies[probe]
        if (roots[matches] != roots[probe]).any():
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"doc_id": ids, "partners": match_counts, "root": roots}).filter(
        match_counts > 0
    )


class _OrderedSets:
    """Sets stored in a flat array as ascending shingle ranks (rarest first), with an inverted index of their prefixes.

    Shingles unique to one set count towards its size but are not stored.
    """

    def __init__(self, tile: pa.Table, percent: int):
        shingles, self._held = flatten_list_array(tile["shingles"])
        _, first_indices, inverse = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self._ranks = np.argsort(
            np.argsort(
                flatten_list_array(tile["frequencies"])[0][first_indices], kind="stable"
            )
        )[inverse]
        self._percent = percent
        self._n_ranks = len(first_indices)
        self._sizes, self._prefixes = (
            tile[name].to_numpy() for name in ("n_shingles", "prefix_length")
        )
        self._ends = np.cumsum(self._held)
        self._starts = self._ends - self._held
        self._owners = np.repeat(np.arange(len(tile)), self._held)
        self._by_owner_and_rank = self._owners * self._n_ranks + self._ranks
        prefix_pos = ranges(self._starts, self._prefixes)
        self._index = prefix_pos[np.argsort(self._ranks[prefix_pos], kind="stable")]
        self._index_keys = (
            self._ranks[self._index] * len(tile) + self._owners[self._index]
        )

    def similar(self, probe: int, below: int) -> np.ndarray:
        """Return the indices of the sets matching `probe` among the first `below`. Each is verified at most once."""
        candidates, probe_pos, candidate_pos = self._first_meetings(probe, below)
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidates]
        min_overlap = -(
            -self._percent * (probe_size + candidate_sizes) // (100 + self._percent)
        )
        length_filter = 100 * np.minimum(
            probe_size, candidate_sizes
        ) >= self._percent * np.maximum(probe_size, candidate_sizes)
        position_filter = (
            np.minimum(
                self._ends[probe] - probe_pos, self._ends[candidates] - candidate_pos
            )
            >= min_overlap
        )
        idx = np.flatnonzero(length_filter & position_filter)
        if idx.size:
            idx = idx[
                1
                + self._suffix_bound(
                    probe, candidates[idx], probe_pos[idx] + 1, candidate_pos[idx] + 1
                )
                >= min_overlap[idx]
            ]
        if idx.size:
            idx = idx[
                self._overlap(probe, candidates[idx], candidate_pos[idx])
                >= min_overlap[idx]
            ]
        return candidates[idx]

    def _first_meetings(
        self, probe: int, below: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sets whose prefix overlaps that of `probe`, and the rarest common shingle's position on each side."""
        prefix_pos = np.arange(
            self._starts[probe], self._starts[probe] + self._prefixes[probe]
        )
        keys = self._ranks[prefix_pos] * len(self._sizes)
        starts, ends = np.searchsorted(self._index_keys, [keys, keys + below])
        candidate_pos = self._index[ranges(starts, ends - starts)]
        candidates, first_indices = np.unique(
            self._owners[candidate_pos], return_index=True
        )
        return (
            candidates,
            np.repeat(prefix_pos, ends - starts)[first_indices],
            candidate_pos[first_indices],
        )

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the overlap: split both suffixes at the same pivots and sum the shorter length of each pair."""
        pivots = (
            self._starts[probe]
            + self._held[probe] * np.arange(1, _SUFFIX_PARTS) // _SUFFIX_PARTS
        )
        splits = np.searchsorted(
            self._by_owner_and_rank,
            candidates[:, None] * self._n_ranks + self._ranks[pivots],
        )
        probe_lengths = np.diff(
            np.maximum(pivots, probe_pos[:, None]),
            prepend=probe_pos[:, None],
            append=self._ends[probe],
        )
        candidate_lengths = np.diff(
            np.maximum(splits, candidate_pos[:, None]),
            prepend=candidate_pos[:, None],
            append=self._ends[candidates, None],
        )
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=1)

    def _overlap(
        self, probe: int, candidates: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        in_probe = np.zeros(self._n_ranks, bool)
        in_probe[self._ranks[self._starts[probe] : self._ends[probe]]] = True
        lengths = self._ends[candidates] - candidate_pos
        is_shared = in_probe[self._ranks[ranges(candidate_pos, lengths)]]
        return np.add.reduceat(is_shared, np.cumsum(lengths) - lengths, dtype=np.int64)
