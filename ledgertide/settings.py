"""Indicator configuration: the window length and the categories to report."""

from dataclasses import dataclass
from datetime import timedelta
from itertools import product

# Transaction types and directions used by producers. `dep` is money in, `credit` is money out.
KNOWN_TYPES = ("atm", "wire", "check", "plp")
KNOWN_DIRECTIONS = ("dep", "credit")

# Names of the sum, average, maximum and minimum metrics in each kind of indicator table.
SNAPSHOT_METRICS = ("tot", "avg", "max", "min")
ROLLING_METRICS = ("sum", "avg", "max", "min")


@dataclass(frozen=True)
class IndicatorSpec:
    """Defines four indicators per (type, direction) pair over the last `window_days` days.

    Each pair is a *category*, and its index in `categories` is its *slot*.
    """

    window_days: int = 2
    types: tuple[str, ...] = ("atm", "check")
    directions: tuple[str, ...] = KNOWN_DIRECTIONS

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError(f"window_days must be at least 1, not {self.window_days}")
        for name in ("types", "directions"):
            values = tuple(dict.fromkeys(getattr(self, name)))
            if not values:
                raise ValueError(f"{name} must not be empty")
            object.__setattr__(self, name, values)

    @property
    def window(self) -> timedelta:
        return timedelta(days=self.window_days)

    @property
    def categories(self) -> list[tuple[str, str]]:
        return list(product(self.types, self.directions))

    @property
    def slots(self) -> range:
        return range(len(self.categories))

    @property
    def snapshot_names(self) -> list[str]:
        """Indicator column names for a snapshot, such as `last_2d_tot_atm_dep`."""
        return [
            f"last_{self.window_days}d_{metric}_{transaction_type}_{direction}"
            for (transaction_type, direction), metric in product(
                self.categories, SNAPSHOT_METRICS
            )
        ]

    @property
    def rolling_names(self) -> list[str]:
        """Indicator column names for a rolling table, such as `last_2d_atm_dep_sum`."""
        return [
            f"last_{self.window_days}d_{transaction_type}_{direction}_{metric}"
            for (transaction_type, direction), metric in product(
                self.categories, ROLLING_METRICS
            )
        ]


STANDARD_SPEC = IndicatorSpec()
CASH_WITHDRAWALS_SPEC = IndicatorSpec(types=("atm",), directions=("credit",))
