"""Approve or decline requests against a rolling limit, within one sorted partition.

Decisions come in runs: approvals until the limit is reached, then declines until capacity frees up.
Each step speculates that every user's current run continues, validates a vectorized lookahead, and commits
the correct prefix. The step count therefore scales with the runs per user rather than the row count.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ledgertide.functions.money import LIMB_BASE

_ROWS_PER_STEP = 1024


def decide(
    batches: Iterable[pa.RecordBatch], limit: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Add `used_high`, `used_low` and `approved` to rows sorted by user and second. Units are cents and seconds.

    A row with a null transaction id represents previously approved amounts.
    """
    carryover = np.zeros((4, 0), np.int64)
    for batch in filter(len, batches):
        batch_slice = slice(carryover.shape[1], None)
        rows = np.hstack(
            [
                carryover,
                [
                    batch[name].to_numpy()
                    for name in ("user_id", "second", "high", "low")
                ],
            ]
        )
        users, seconds, high, low = rows
        could_overflow = (
            np.abs(high * float(LIMB_BASE)).sum() + np.abs(low.astype(float)).sum()
            > 2**62
        )
        cents = high.astype(object if could_overflow else np.int64) * LIMB_BASE + low
        is_preapproved = np.ones(len(cents), bool)
        is_preapproved[batch_slice] = (cents[batch_slice] <= 0) | batch[
            "transaction_id"
        ].is_null().to_numpy(zero_copy_only=False)

        # Sessionize: a new user or a gap longer than the window starts an independent sequence of decisions.
        gaps = np.append(
            window + 1, np.where(users[1:] == users[:-1], np.diff(seconds), window + 1)
        )
        logical_time = np.cumsum(np.minimum(gaps, window + 1))
        window_starts = np.searchsorted(logical_time, logical_time - window)
        approved, prefix_sums = _compute_approvals(
            cents, is_preapproved, window_starts, np.flatnonzero(gaps > window), limit
        )

        used = (prefix_sums - prefix_sums[window_starts])[batch_slice]
        new_columns = [
            (used // LIMB_BASE).astype(np.int64),
            (used % LIMB_BASE).astype(np.int64),
            approved[batch_slice],
        ]
        yield pa.record_batch(
            [*batch.columns, *new_columns],
            [*batch.schema.names, "used_high", "used_low", "approved"],
        )
        carryover = _sum_by_second(
            rows[:, window_starts[-1] :][:, approved[window_starts[-1] :]]
        )


def _compute_approvals(
    cents: np.ndarray,
    is_preapproved: np.ndarray,
    window_starts: np.ndarray,
    session_starts: np.ndarray,
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's approval flag and the exclusive prefix sum of approved amounts in its session."""
    approved = np.zeros(len(cents), bool)
    prefix_sums = np.zeros_like(cents)
    cursors = session_starts
    ends = np.append(session_starts[1:], len(cents))
    totals = prefix_sums[session_starts]
    approving = True
    while cursors.size:
        lookahead = cursors[:, None] + np.arange(max(4, _ROWS_PER_STEP // cursors.size))
        in_bounds = lookahead < ends[:, None]
        indices = np.minimum(lookahead, len(cents) - 1)
        predicted = is_preapproved[indices] | approving
        increments = cents[indices] * (predicted & in_bounds)
        prefix_sums[indices[in_bounds]] = (
            totals[:, None] + np.cumsum(increments, axis=1) - increments
        )[in_bounds]
        decisions = is_preapproved[indices] | (
            prefix_sums[indices] - prefix_sums[window_starts[indices]] + cents[indices]
            <= limit
        )
        valid_prefix = np.logical_and.accumulate(
            in_bounds & (decisions == predicted), axis=1
        )
        approved[indices[valid_prefix]] = decisions[valid_prefix]
        cursors = cursors + valid_prefix.sum(axis=1)
        totals = totals + (increments * valid_prefix).sum(axis=1)
        has_more = cursors < ends
        cursors = cursors[has_more]
        ends = ends[has_more]
        totals = totals[has_more]
        approving = not approving
    return approved, prefix_sums


def _sum_by_second(rows: np.ndarray) -> np.ndarray:
    """Sum a single user's amounts by second."""
    _, group_starts = np.unique(rows[1], return_index=True)
    return np.vstack(
        [rows[:2, group_starts], np.add.reduceat(rows[2:], group_starts, axis=1)]
    )
