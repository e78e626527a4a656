"""Mergeable partial aggregates of amounts, from which every indicator is derived.

A wide DataFrame has one set of aggregate columns per category. The functions that build its column lists
are cached: each makes hundreds of JVM calls, which a job should not repeat for every micro-batch.
"""

from dataclasses import dataclass, fields
from functools import cache
from itertools import chain
from typing import NamedTuple, Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ledgertide.functions import money
from ledgertide.functions.evaluation import without_whole_stage_codegen
from ledgertide.functions.money import AMOUNT_TYPE, AMOUNT_SUM_TYPE
from ledgertide.settings import IndicatorSpec


class Indicators(NamedTuple):
    """The four metrics reported per category, each zero if there are no amounts."""

    sum: Column
    avg: Column
    max: Column
    min: Column

    def alias(self, prefix: str = "amount") -> list[Column]:
        return [
            column.alias(f"{prefix}_{field}")
            for field, column in self._asdict().items()
        ]


def add_nullable(left: Column, right: Column) -> Column:
    """Add two columns, skipping nulls as `greatest` and `least` do."""
    return F.coalesce(left + right, left, right)


@dataclass(frozen=True, eq=False)
class _BaseTotals:
    """Partial aggregates of amounts, which may all be null for empty input. All but `max` and `min` are additive."""

    @classmethod
    def named(cls, prefix: str = "amount") -> Self:
        """Reference the columns produced by `alias` with the same prefix."""
        return cls(*map(F.col, cls.names(prefix)))

    @classmethod
    def names(cls, prefix: str = "amount") -> list[str]:
        return [f"{prefix}_{field.name}" for field in fields(cls)]

    def alias(self, prefix: str = "amount") -> list[Column]:
        return [column.alias(f"{prefix}_{name}") for name, column in vars(self).items()]

    def where(self, condition: Column) -> Self:
        return type(self)(
            *(F.when(condition, column) for column in vars(self).values())
        )

    def merged(self, window: WindowSpec | None = None) -> Self:
        """Return aggregate expressions that merge these totals over a group, or over `window` if given."""
        agg_funcs = {"max": F.max, "min": F.min}
        aggregates = (
            agg_funcs.get(name, F.sum)(column) for name, column in vars(self).items()
        )
        return type(self)(
            *(
                aggregate if window is None else aggregate.over(window)
                for aggregate in aggregates
            )
        )

    def plus(self, other: Self) -> Self:
        merge_funcs = {"max": F.greatest, "min": F.least}
        pairs = (
            (name, column, getattr(other, name)) for name, column in vars(self).items()
        )
        return type(self)(
            *(
                merge_funcs.get(name, add_nullable)(left, right)
                for name, left, right in pairs
            )
        )


@dataclass(frozen=True, eq=False)
class Totals(_BaseTotals):
    """Count, sum, maximum and minimum of decimal amounts, for reports with one row per category."""

    count: Column
    sum: Column
    max: Column
    min: Column

    @classmethod
    def of(cls, amount_col: str = "transaction_amount") -> Self:
        """Return aggregate expressions over the non-null amounts of a group."""
        return cls(
            F.count(amount_col),
            F.try_sum(amount_col),
            F.max(amount_col),
            F.min(amount_col),
        )

    @staticmethod
    def schema(prefix: str = "amount") -> str:
        return f"{prefix}_count bigint, {prefix}_sum {AMOUNT_SUM_TYPE}, {prefix}_max {AMOUNT_TYPE}, {prefix}_min {AMOUNT_TYPE}"

    def indicators(self, sum_type: str = AMOUNT_TYPE) -> Indicators:
        other_metrics = (money.average(self.sum, self.count), self.max, self.min)
        return Indicators(
            money.fill_zero_and_cast(self.sum, sum_type),
            *(
                money.fill_zero_and_cast(metric, AMOUNT_TYPE)
                for metric in other_metrics
            ),
        )


@dataclass(frozen=True, eq=False)
class CentTotals(_BaseTotals):
    """`Totals` in integer cents, for wide DataFrames: Spark aggregates integers several times faster than decimals.

    The sum is stored as two limbs, `high` and `low`, to prevent overflow.
    """

    count: Column
    high: Column
    low: Column
    max: Column
    min: Column

    @classmethod
    def schema(cls, prefix: str = "amount") -> str:
        return ", ".join(f"{name} bigint" for name in cls.names(prefix))

    def in_decimals(self) -> Totals:
        extrema = (
            money.from_cents(cents).cast(AMOUNT_TYPE) for cents in (self.max, self.min)
        )
        return Totals(self.count, money.from_limbs(self.high, self.low), *extrema)

    def indicators(self) -> Indicators:
        high, low, max_cents, min_cents = map(
            F.zeroifnull, (self.high, self.low, self.max, self.min)
        )
        return Indicators(
            money.from_cents(money.limbs_to_cents(high, low)).try_cast(AMOUNT_TYPE),
            money.average_of_limbs(
                high, low, F.greatest(without_whole_stage_codegen(self.count), F.lit(1))
            ),
            money.from_cents(max_cents).cast(AMOUNT_TYPE),
            money.from_cents(min_cents).cast(AMOUNT_TYPE),
        )


def slot_prefix(slot: int) -> str:
    """Return the column prefix for one category's `CentTotals` in a wide DataFrame."""
    return f"slot{slot}"


@cache
def own_totals() -> tuple[Column, ...]:
    """Return the `CentTotals` columns for a single row's `transaction_amount`."""
    amount = F.col("transaction_amount")
    cents = money.to_cents(amount)
    return tuple(
        CentTotals(
            amount.isNotNull().cast("bigint"), *money.to_limbs(cents), cents, cents
        ).alias()
    )


@cache
def pivot_slots(spec: IndicatorSpec) -> tuple[Column, ...]:
    """Return aggregate expressions that pivot `CentTotals` rows on `slot` into one wide row."""
    totals = CentTotals.named()
    slot_column = F.col("slot")
    slot_aggregates = (
        totals.where(slot_column == slot).merged().alias(slot_prefix(slot))
        for slot in spec.slots
    )
    return tuple(chain.from_iterable(slot_aggregates))


@cache
def snapshot_indicators(spec: IndicatorSpec) -> tuple[Column, ...]:
    """Return the snapshot indicator columns to select from a wide DataFrame."""
    return _named_indicators(spec, spec.snapshot_names)


@cache
def rolling_indicators(spec: IndicatorSpec) -> tuple[Column, ...]:
    """Return the rolling indicator columns to select from a wide DataFrame."""
    return _named_indicators(spec, spec.rolling_names)


def indicator_schema(names: list[str]) -> str:
    return ", ".join(f"`{name}` {AMOUNT_TYPE}" for name in names)


def _named_indicators(spec: IndicatorSpec, names: list[str]) -> tuple[Column, ...]:
    columns = chain.from_iterable(map(_slot_indicators, spec.slots))
    return tuple(
        column.alias(name) for column, name in zip(columns, names, strict=True)
    )


@cache
def _slot_indicators(slot: int) -> Indicators:
    return CentTotals.named(slot_prefix(slot)).indicators()
