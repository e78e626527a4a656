"""Robust outlier limits for per-user window totals, computed by sigma clipping."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.categories import CATEGORY_COLUMNS, slot_of
from ledgertide.functions.money import LIMB_BASE, to_limbs
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import materialize


@dataclass(frozen=True)
class _Moments:
    """Exact moments of totals in cents, so that a total exactly on the boundary is classified correctly."""

    count: int
    sum: int
    sum_of_squares: int

    def bounds(self, sigmas: int) -> tuple[int, int]:
        """Return the inclusive range, in cents, within `sigmas` standard deviations of the mean."""
        scaled_margin = math.isqrt(
            sigmas**2 * (self.count * self.sum_of_squares - self.sum**2)
        )
        return (
            -((scaled_margin - self.sum) // self.count),
            (self.sum + scaled_margin) // self.count,
        )


def sigma_clipped_limits(
    totals: DataFrame, sigmas: int = 3, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Per category, drop sums beyond `sigmas` standard deviations until convergence, then summarize the rest.

    The inliers always form a contiguous range, so only two bounds per category are carried between iterations.
    """
    sums = materialize(
        totals.select(*CATEGORY_COLUMNS, slot_of(spec).alias("slot"), "amount_sum")
    )
    sums = sums.withColumn("cents", (F.col("amount_sum") * 100).cast("decimal(28,0)"))
    ranges = dict.fromkeys(spec.slots, (-(10**28), 10**28))
    iteration_counts = dict.fromkeys(spec.slots, 0)
    unconverged = set(spec.slots)
    while unconverged:
        stats, unconverged = (
            _collect_category_stats(
                sums.where(
                    _range_predicate({slot: ranges[slot] for slot in unconverged})
                )
            ),
            set(),
        )
        for slot, (moments, min_cents, max_cents) in stats.items():
            low, high = moments.bounds(sigmas)
            if min_cents < low or max_cents > high:
                ranges[slot] = (max(low, min_cents), min(high, max_cents))
                iteration_counts[slot] += 1
                unconverged.add(slot)

    inlier_amount = F.when(
        F.expr(_range_predicate(ranges)), F.col("amount_sum").cast("double")
    )
    summary = sums.groupBy(
        *CATEGORY_COLUMNS,
        F.lit(list(iteration_counts.values()))[F.col("slot")].alias("rounds"),
    ).agg(
        F.count(inlier_amount).alias("kept_users"),
        F.count_if(inlier_amount.isNull()).alias("removed_users"),
        F.avg(inlier_amount).alias("kept_mean"),
        F.stddev_pop(inlier_amount).alias("kept_stddev"),
    )
    return summary.withColumn(
        "upper_limit", F.col("kept_mean") + sigmas * F.col("kept_stddev")
    )


def _range_predicate(ranges: dict[int, tuple[int, int]]) -> str:
    conditions = (
        f"(slot = {slot} AND cents BETWEEN {low}BD AND {high}BD)"
        for slot, (low, high) in ranges.items()
    )
    return " OR ".join(conditions)


def _collect_category_stats(sums: DataFrame) -> dict[int, tuple[_Moments, int, int]]:
    """Collect each category's moments, minimum and maximum. Squares are summed by limb to avoid decimal overflow."""
    high, low = (limb.cast("decimal(18,0)") for limb in to_limbs(F.col("cents")))
    products = (high * high, high * low, low * low)
    aggregates = [
        F.count("*"),
        F.sum("cents"),
        F.min("cents"),
        F.max("cents"),
        *map(F.sum, products),
    ]
    stats = {}
    for row in sums.groupBy("slot").agg(*aggregates).collect():
        (
            slot,
            count,
            total,
            min_cents,
            max_cents,
            high_squares,
            cross_products,
            low_squares,
        ) = map(int, row)
        stats[slot] = (
            _Moments(
                count,
                total,
                high_squares * LIMB_BASE**2
                + 2 * cross_products * LIMB_BASE
                + low_squares,
            ),
            min_cents,
            max_cents,
        )
    return stats
