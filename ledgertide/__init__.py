"""Per-user transaction indicators on Spark, from stored history and from live topics."""

from ledgertide.settings import IndicatorSpec

__all__ = ["IndicatorSpec"]
