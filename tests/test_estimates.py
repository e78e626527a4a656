"""Tests that check sketch error bounds and validate models against reference implementations or held-out data."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from ledgertide.functions.times import DAY
from ledgertide.models.anomaly import ANOMALY_THRESHOLD, AnomalyModel
from ledgertide.models.inactivity import build_inactivity_examples
from ledgertide.models.segments import SegmentModel
from ledgertide.operators.outliers import sigma_clipped_limits
from ledgertide.operators.sketches import active_user_estimates, daily_user_sketches
from ledgertide.plans.estimates import queries
from ledgertide.plans.monitoring.queries import approx_latency_percentiles
from ledgertide.plans.staging import CUTOVER
from ledgertide.settings import SNAPSHOT_METRICS, STANDARD_SPEC
from tests.support.brute_force import compute_amount_aggregates
from tests.support.rows import (
    NOON,
    Txn,
    assert_same_rows,
    make_df,
    make_history_df,
    make_txn,
    values,
)
from tests.support.runs import select

VECTOR_SCHEMA = "user_id bigint, features array<double>"


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(value, percentile: int, population: list) -> None:
    sorted_values = sorted(population)
    n = len(population)
    low = max(1, math.floor((percentile - 0.5) * n / 100))
    high = min(n, math.ceil((percentile + 0.5) * n / 100))
    assert sorted_values[low - 1] <= value <= sorted_values[high - 1]


def signed_log(numbers) -> np.ndarray:
    numbers = np.array(numbers, float)
    return np.sign(numbers) * np.log1p(np.abs(numbers))


def load_amounts_by_category(
    data_dir: str,
) -> dict[tuple[str, str], list[list[Decimal]]]:
    """Return the non-null amounts in the last window, grouped by category and then by user."""
    rows = select(
        """SELECT transaction_type, dep_or_withdraw, list(amounts) FROM (
               SELECT transaction_type, dep_or_withdraw, list(transaction_amount) AS amounts
               FROM last_window NATURAL JOIN listed WHERE transaction_amount IS NOT NULL GROUP BY 1, 2, user_id
           ) GROUP BY 1, 2""",
        data_dir,
    )
    return {
        (txn_type, direction): user_amounts
        for txn_type, direction, user_amounts in rows
    }


def load_snapshot_vectors(data_dir: str) -> tuple[list[int], np.ndarray]:
    rows = sorted(
        select(
            "SELECT user_id, {{snapshot_indicators}} FROM last_window t GROUP BY user_id",
            data_dir,
        )
    )
    return [row[0] for row in rows], signed_log([row[1:] for row in rows])


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_latency_percentiles_are_within_half_percent_rank_error(spark, data_dir):
    latencies = defaultdict(list)
    for arrival, event_time in select(
        "SELECT arrival_time, event_timestamp FROM live", data_dir
    ):
        for period in (str(arrival.date()), "all"):
            latencies[period].append((arrival - event_time).total_seconds())
    rows = approx_latency_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (period, percentile, len(samples))
        for period, samples in latencies.items()
        for percentile in (50, 90, 95, 99)
    )
    for row in rows:
        assert_near_rank(row.latency_sec, row.percentile, latencies[row.period])


def test_indicator_quantiles_are_within_half_percent_rank_error(spark, data_dir):
    by_category = load_amounts_by_category(data_dir)
    rows = queries.approx_indicator_quantiles(spark, data_dir).collect()
    assert len({row[:4] for row in rows}) == len(rows) == len(by_category) * 4 * 5
    for row in rows:
        population = [
            compute_amount_aggregates(amounts)[SNAPSHOT_METRICS.index(row.metric)]
            for amounts in by_category[row[:2]]
        ]
        assert row.user_count == len(population)
        assert_near_rank(row.indicator_value, row.percentile, population)


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    events = select(
        "SELECT event_timestamp::DATE, user_id FROM pooled WHERE is_valid", data_dir
    )
    rows = queries.approx_active_users(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        {(day, window_days) for day, _ in events for window_days in (1, 2, 7)}
    )
    for row in rows:
        users = [
            user
            for day, user in events
            if 0 <= (row.event_date - day).days < row.window_days
        ]
        assert row.txn_count == len(users)
        assert row.approx_users == pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_user_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    timestamp_expr = "timestamp_ntz'2024-03-01' + make_dt_interval(int(log(4, id + 1))) AS event_timestamp"
    unique_df = spark.range(300_000).selectExpr("id AS user_id", timestamp_expr)
    duplicated_df = unique_df.union(unique_df).repartition(7)
    baseline_df, result_df = (
        active_user_estimates(daily_user_sketches(df))
        for df in (unique_df, duplicated_df)
    )
    assert_same_rows(baseline_df.drop("txn_count"), result_df.drop("txn_count"))
    assert all(
        row.approx_users == pytest.approx(row.txn_count, rel=0.03, abs=2)
        for row in baseline_df.collect()
    )


def test_all_heavy_hitters_are_detected_with_bounded_count_error(spark, data_dir):
    counts = Counter(
        user
        for (user,) in select("SELECT user_id FROM pooled WHERE is_valid", data_dir)
    )
    rows = queries.approx_heavy_users(spark, data_dir).collect()
    total = counts.total()
    assert {user for user, count in counts.items() if count >= 0.01 * total} <= {
        row.user_id for row in rows
    }
    for row in rows:
        assert row.total_rows == total and counts[row.user_id] >= 0.008 * total
        assert abs(row.approx_rows - counts[row.user_id]) <= math.ceil(0.002 * total)


def test_outlier_limits_match_exact_sigma_clipping(spark, data_dir):
    expected = []
    for category, user_amounts in load_amounts_by_category(data_dir).items():
        inliers, previous, passes = (
            [Fraction(sum(amounts)) for amounts in user_amounts],
            None,
            -1,
        )
        while inliers != previous:
            mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
            inliers, previous, passes = (
                [x for x in inliers if (x - mean) ** 2 <= 9 * variance],
                inliers,
                passes + 1,
            )
        stddev = math.sqrt(variance)
        expected.append(
            (
                *category,
                passes,
                len(inliers),
                len(user_amounts) - len(inliers),
                float(mean),
                stddev,
                mean + 3 * stddev,
            )
        )
    assert_same_rows(queries.indicator_outlier_limits(spark, data_dir), expected)


@pytest.mark.parametrize(("others", "removed"), [(9, 0), (10, 1)])
def test_sum_at_exactly_three_sigma_is_not_clipped(spark, others, removed):
    sums = [("atm", "dep", Decimal("0.10"))] * others + [
        ("atm", "dep", Decimal("700.70"))
    ]
    totals_df = make_df(
        spark,
        sums,
        "transaction_type string, dep_or_withdraw string, amount_sum decimal(28,2)",
    )
    assert values(sigma_clipped_limits(totals_df), "removed_users") == [removed]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    users, vectors = load_snapshot_vectors(data_dir)
    centered = vectors - vectors.mean(axis=0)
    precision = np.linalg.inv(centered.T @ centered / len(users) + 0.01 * np.eye(16))
    scores = np.einsum("ui,ij,uj->u", centered, precision, centered).tolist()
    expected = [
        (user, score, score > ANOMALY_THRESHOLD)
        for user, score in zip(users, scores, strict=True)
    ]
    assert_same_rows(queries.indicator_anomaly_scores(spark, data_dir), expected)


def test_forecast_matches_ridge_regression(spark, data_dir):
    txns_by_user = defaultdict(list)
    columns = "user_id, transaction_id, transaction_amount, event_timestamp, transaction_type, dep_or_withdraw"
    for row in select(f"SELECT {columns} FROM stored WHERE is_valid", data_dir):
        txns_by_user[row[0]].append(Txn(*row))

    def compute_log_totals(txns: list[Txn]) -> np.ndarray:
        return signed_log(
            [
                sum(t.amount for t in txns if (t.kind, t.direction) == c)
                for c in STANDARD_SPEC.categories
            ]
        )

    def generate_examples(as_of: datetime):
        for user, txns in txns_by_user.items():
            if lookback_txns := [t for t in txns if as_of - 2 * DAY <= t.time <= as_of]:
                yield user, [1, *compute_log_totals(lookback_txns)], compute_log_totals(
                    [t for t in txns if as_of < t.time <= as_of + 2 * DAY]
                )[1]

    training_set = [
        example
        for day in (3, 5, 7, 9, 11)
        for example in generate_examples(datetime(2024, 3, day))
    ]
    x = np.array([example[1] for example in training_set])
    y = np.array([example[2] for example in training_set])
    weights = np.linalg.solve(
        x.T @ x / len(y) + np.diag([0, *[0.01] * 4]), x.T @ y / len(y)
    )
    log_predictions = {
        user: float(weights @ features)
        for user, features, _ in generate_examples(CUTOVER)
    }
    expected = [
        (user, pred, math.copysign(math.expm1(abs(pred)), pred))
        for user, pred in log_predictions.items()
    ]
    assert_same_rows(queries.next_window_forecast(spark, data_dir), expected)


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, data_dir):
    users, vectors = load_snapshot_vectors(data_dir)
    actual_users, segments, distances = zip(
        *sorted(queries.user_segments(spark, data_dir).collect()), strict=True
    )
    assert list(actual_users) == users and set(segments) == set(range(5))
    centroids = np.array(
        [vectors[np.array(segments) == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), segments]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.98
    assert sum(distances) <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_segment_count_does_not_exceed_distinct_vector_count(spark):
    users_df = make_df(
        spark, [(user, [float(user % 2), 0.0]) for user in range(9)], VECTOR_SCHEMA
    )
    assignments_df = SegmentModel.fit(users_df).assign(users_df)
    assert set(values(assignments_df, "segment", "squared_distance")) == {
        (0, 0),
        (1, 0),
    }


def test_reloaded_model_gives_same_scores_for_unseen_users(spark, folder):
    model = AnomalyModel.fit(
        make_df(
            spark,
            [(user, [user / 2, float(user % 3)]) for user in range(9)],
            VECTOR_SCHEMA,
        ),
        2,
    )
    model.save(folder / "model.json")
    unseen_df = make_df(spark, [(20, [50.0, -3.0])], VECTOR_SCHEMA)
    assert (
        AnomalyModel.load(folder / "model.json").score(unseen_df).collect()
        == model.score(unseen_df).collect()
    )


def test_inactivity_is_predicted_on_held_out_days(spark, sample_dir):
    rows = queries.user_inactivity_model(spark, sample_dir).collect()
    labels_sql = """SELECT user_id, count(*) FILTER (event_timestamp <= '2024-03-11') AS recent, count(*) = recent
                  FROM stored WHERE is_valid AND event_timestamp BETWEEN '2024-03-09' AND '2024-03-13'
                  GROUP BY user_id HAVING recent > 0"""
    assert_same_rows([row[:3] for row in rows], select(labels_sql, sample_dir))
    _, counts, inactive, probabilities = map(np.array, zip(*rows, strict=True))
    assert (
        area_under_roc(probabilities, inactive)
        >= area_under_roc(-counts, inactive) - 0.02
    )
    assert probabilities.mean() == pytest.approx(inactive.mean(), abs=0.12)


def test_future_transactions_set_label_without_leaking_into_features(spark):
    txns = [
        make_txn(1, at=-DAY, user_id=1),
        make_txn(1, at=-DAY, user_id=2),
        make_txn(2, at=DAY, user_id=2),
    ]
    inactive, active = values(
        build_inactivity_examples(make_history_df(spark, txns), [NOON]),
        "user_id",
        "went_inactive",
        "features",
    )
    assert (inactive[1], active[1]) == (True, False) and inactive[2] == active[2]
