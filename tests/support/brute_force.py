"""Row-by-row reference implementations of the business rules in plain Python."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from tests.support.rows import Txn

CENT = Decimal("0.01")


def compute_amount_aggregates(amounts: Sequence[Decimal]) -> list[Decimal | None]:
    if not amounts:
        return [Decimal(0)] * 4
    with localcontext(prec=60):
        total = sum(amounts)
        average = (total / len(amounts)).quantize(CENT, ROUND_HALF_UP)
    return [total if abs(total) < 10**16 else None, average, max(amounts), min(amounts)]


def indicators(
    transactions: Iterable[Txn],
    window_end: datetime,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> list[Decimal | None]:
    amounts = defaultdict(list)
    for txn in transactions:
        if (
            txn.amount is not None
            and window_end - spec.window <= txn.time <= window_end
        ):
            amounts[txn.kind, txn.direction].append(txn.amount)
    return [
        aggregate
        for category in spec.categories
        for aggregate in compute_amount_aggregates(amounts[category])
    ]


def compute_features_on_arrival(
    messages: Iterable[Txn],
    initial_state: Iterable[Txn],
    ttl: timedelta,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> list[tuple]:
    """Upsert each message into its user's state by transaction ID, then aggregate that user's unexpired entries."""
    state: dict[int, dict[int, Txn]] = defaultdict(dict)
    for entry in initial_state:
        state[entry.user_id][entry.transaction_id] = entry
    rows = []
    for msg in sorted(
        messages, key=lambda message: (message.arrival, message.message_id)
    ):
        state[msg.user_id][msg.transaction_id] = msg
        unexpired = [
            entry
            for entry in state[msg.user_id].values()
            if msg.arrival - entry.arrival < ttl
        ]
        window = (msg.time - spec.window, msg.time)
        rows.append(
            (
                msg.message_id,
                msg.user_id,
                msg.transaction_id,
                *window,
                *indicators(unexpired, msg.time, spec),
            )
        )
    return rows


def compute_limit_decisions(
    transactions: Iterable[Txn], limit: Decimal, window: timedelta
) -> list[tuple]:
    approved: dict[int, list[Txn]] = defaultdict(list)
    rows = []
    for txn in sorted(
        transactions,
        key=lambda transaction: (transaction.time, transaction.transaction_id),
    ):
        used = sum(
            (
                prior.amount
                for prior in approved[txn.user_id]
                if txn.time - prior.time <= window
            ),
            Decimal(0),
        )
        is_approved = txn.amount <= 0 or used + txn.amount <= limit
        if is_approved:
            approved[txn.user_id].append(txn)
        rows.append(
            (txn.user_id, txn.transaction_id, txn.time, txn.amount, used, is_approved)
        )
    return rows
