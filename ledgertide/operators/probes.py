"""Executor-side range aggregation for `operators.arrival`: totals of the entries visible to each probe.

An *entry* has a `place`, a `slot` and `amount_*` totals, and is valid over the half-open interval
[`born`, `died`). A *probe* is a range query as of `born`: it matches the valid entries in its group whose
`place` is between `from_place` and `to_place`, inclusive. A row can be both. Spark forms the groups,
bounds their size and sorts them by `place`.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

GROUP_KEYS = ("user_id", "slice")
# `place` holds epoch seconds or a slice number, which leaves the high bits free for a group number.
MAX_POSITION = 2**40 - 1

# Small groups are batched together.
_CHUNK_ROWS = 50_000
_MIN_SENTINEL = -np.iinfo(np.int64).max


def answer_probes(
    batches: Iterable[pa.RecordBatch], prefixes: Sequence[str], kept: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per probe: the `kept` pass-through columns, then each slot's totals under its prefix."""
    for chunk in _rebatch_by_group(batches):
        columns = {name: chunk[name].to_numpy() for name in chunk.schema.names}
        group = np.cumsum(_change_mask(*(columns[name] for name in GROUP_KEYS)))
        valid_from, valid_to = _ranks(
            group,
            (columns["born_at"], columns["born_id"]),
            (columns["died_at"], columns["died_id"]),
        )
        probes = np.flatnonzero(columns["from_place"] <= columns["to_place"])
        probes = probes[np.argsort(valid_from[probes])]

        offset = group * (MAX_POSITION + 1)
        first = np.searchsorted(
            offset + columns["place"], (offset + columns["from_place"])[probes], "left"
        )
        end = np.searchsorted(
            offset + columns["place"], (offset + columns["to_place"])[probes], "right"
        )
        # The first three measures are summed; the last two (max and negated min) are reduced with max.
        measures = [
            columns[f"amount_{name}"] for name in ("count", "high", "low", "max")
        ]
        values = np.stack([*measures, -columns["amount_min"]], axis=1)

        results = {name: columns[name][probes] for name in kept}
        for slot, prefix in enumerate(prefixes):
            entries = np.flatnonzero(
                (columns["slot"] == slot) & (columns["amount_count"] > 0)
            )
            probe_start, probe_stop = np.searchsorted(
                valid_from[probes], [valid_from[entries], valid_to[entries]]
            )
            count, high, low, max_amount, negated_min = _aggregate_probe_ranges(
                values, entries, probe_start, probe_stop, first, end
            ).T
            results |= {
                f"{prefix}_count": count,
                f"{prefix}_high": high,
                f"{prefix}_low": low,
            }
            results[f"{prefix}_max"] = pa.array(max_amount, mask=count == 0)
            results[f"{prefix}_min"] = pa.array(-negated_min, mask=count == 0)
        yield pa.record_batch(results)


def _aggregate_probe_ranges(
    values: np.ndarray,
    entries: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """For each probe p, aggregate the `values` of the visible `entries` in rows `first[p]:end[p]`.

    An entry is visible to probes `start:stop`. As in a segment tree, that range splits into aligned blocks
    of 1, 2, 4, ... probes, at most two of each size. A block's entries are valid for all of its probes, so
    each probe matches one contiguous range of them in row order.
    """
    totals = np.tile([0, 0, 0, _MIN_SENTINEL, _MIN_SENTINEL], (len(first), 1))
    probe_blocks = np.arange(len(first))
    row_count = len(values)
    while (remaining := start < stop).any():
        entries = entries[remaining]
        start = start[remaining]
        stop = stop[remaining]
        start_is_odd = start % 2 == 1
        stop_is_odd = stop % 2 == 1
        blocks = np.concatenate([start[start_is_odd], stop[stop_is_odd] - 1])
        entry_keys = np.sort(
            blocks * row_count
            + np.concatenate([entries[start_is_odd], entries[stop_is_odd]])
        )

        active_probes = np.flatnonzero(np.isin(probe_blocks, blocks, kind="table"))
        left, right = np.searchsorted(
            entry_keys,
            probe_blocks[active_probes] * row_count
            + [first[active_probes], end[active_probes]],
        )
        active_probes, left, right = (
            active_probes[left < right],
            left[left < right],
            right[left < right],
        )
        entry_values = values[entry_keys % row_count]
        prefix_sums = np.concatenate(
            [np.zeros((1, 3), np.int64), np.cumsum(entry_values[:, :3], axis=0)]
        )
        totals[active_probes, :3] += prefix_sums[right] - prefix_sums[left]
        totals[active_probes, 3:] = np.maximum(
            totals[active_probes, 3:], _range_maxima(entry_values[:, 3:], left, right)
        )
        start = (start + 1) // 2
        stop = stop // 2
        probe_blocks = probe_blocks // 2
    return totals


def _range_maxima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the maximum of each non-empty range `left:right` from two overlapping power-of-two ranges (sparse table)."""
    maxima = values[left]
    lengths = right - left
    width = 1
    while 2 * width <= lengths.max(initial=0):
        values = np.maximum(values[:-width], values[width:])
        width = 2 * width
        covered = np.flatnonzero((width <= lengths) & (lengths < 2 * width))
        maxima[covered] = np.maximum(
            values[left[covered]], values[right[covered] - width]
        )
    return maxima


def _ranks(
    group: np.ndarray, *positions: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    """Return dense ranks that preserve the sort order of the (group, time, id) triples."""
    keys = [
        np.tile(group, len(positions)),
        *map(np.concatenate, zip(*positions, strict=True)),
    ]
    order = np.lexsort(keys[::-1])
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(_change_mask(*(key[order] for key in keys)))
    return np.split(ranks, len(positions))


def _change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows whose `keys` differ from the previous row's."""
    return np.concatenate(
        [[False], np.any([key[1:] != key[:-1] for key in keys], axis=0)]
    )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows into chunks that end on group boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        boundaries = np.flatnonzero(
            _change_mask(*(batch[name].to_numpy() for name in GROUP_KEYS))
        )
        if len(boundaries) and sum(map(len, buffered)) >= _CHUNK_ROWS:
            yield pa.concat_batches([*buffered, batch[: boundaries[-1]]])
            buffered, batch = [], batch[boundaries[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)
