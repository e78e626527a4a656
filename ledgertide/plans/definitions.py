"""Reference SQL for the queries, used to verify their results on small datasets with DuckDB.

The statements are written for clarity, with joins that would not scale, and share no logic with the Spark
code. Each is stored as `<query>.sql` next to its query. It may use the CTEs in `shared.sql`, and
`{{placeholders}}` that expand to lists of aggregates over a transactions table `t`, or to another query.
"""

import re
from pathlib import Path

from ledgertide.settings import KNOWN_TYPES, STANDARD_SPEC, IndicatorSpec

_ROOT = Path(__file__).parent


def list_definition_names() -> list[str]:
    return sorted(path.stem for path in _ROOT.glob("*/*.sql"))


def load_definition(name: str) -> str:
    """Return the fully rendered SQL statement for a query. It reads from views named after the tables."""
    return with_shared_relations(_read_template(name))


def with_shared_relations(query: str) -> str:
    return _render_template(
        f"{(_ROOT / 'shared.sql').read_text('utf-8')}SELECT * FROM (\n{query})"
    )


def _read_template(name: str) -> str:
    (path,) = _ROOT.glob(f"*/{name}.sql")
    return path.read_text("utf-8")


def _render_template(template: str) -> str:
    placeholders = _placeholders()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: placeholders.get(match[1])
        or _render_template(_read_template(match[1])),
        template,
    )


def _placeholders() -> dict[str, str]:
    weekly_spec = IndicatorSpec(7, KNOWN_TYPES)
    multi_window_sql = (
        _indicators_sql(
            spec,
            spec.rolling_names,
            f"t.event_timestamp >= m.event_timestamp - to_days({spec.window_days})",
        )
        for spec in map(IndicatorSpec, (1, 2, 7))
    )
    return {
        "average": _average_sql("true"),
        "snapshot_names": ", ".join(STANDARD_SPEC.snapshot_names),
        "snapshot_indicators": _indicators_sql(
            STANDARD_SPEC, STANDARD_SPEC.snapshot_names
        ),
        "rolling_indicators": _indicators_sql(
            STANDARD_SPEC, STANDARD_SPEC.rolling_names
        ),
        "rolling_changes": " + ".join(
            f"(a.{name} IS DISTINCT FROM b.{name})::INT"
            for name in STANDARD_SPEC.rolling_names
        ),
        "rolling_differences": ", ".join(
            f"(b.{name}::DECIMAL(27, 2) - a.{name})::DECIMAL(28, 2) AS {name}_diff"
            for name in STANDARD_SPEC.rolling_names
        ),
        "weekly_indicators": _indicators_sql(weekly_spec, weekly_spec.snapshot_names),
        "several_windows": ",\n".join(multi_window_sql),
    }


def _indicators_sql(
    spec: IndicatorSpec, names: list[str], condition: str = "true"
) -> str:
    aggregates = []
    for txn_type, direction in spec.categories:
        predicate = f"t.transaction_type = '{txn_type}' AND t.dep_or_withdraw = '{direction}' AND {condition}"
        sum_sql, max_sql, min_sql = (
            f"TRY_CAST(coalesce({function}(t.transaction_amount) FILTER ({predicate}), 0) AS DECIMAL(18, 2))"
            for function in ("sum", "max", "min")
        )
        aggregates += [sum_sql, _average_sql(predicate), max_sql, min_sql]
    return ",\n".join(
        f"{aggregate} AS {name}"
        for aggregate, name in zip(aggregates, names, strict=True)
    )


def _average_sql(condition: str) -> str:
    """Build SQL for the average amount using integer cents, since DuckDB's `avg` returns a double."""
    cents = f"CAST(sum(t.transaction_amount) FILTER ({condition}) * 100 AS HUGEINT)"
    count = f"nullif(count(t.transaction_amount) FILTER ({condition}), 0)"
    return f"CAST(coalesce((2 * {cents} + sign({cents}) * {count}) // (2 * {count}), 0) * 0.01 AS DECIMAL(18, 2))"
