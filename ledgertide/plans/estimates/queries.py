"""Sketches for sizing and threshold selection, and models of user indicators. Each training run saves its model."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgertide.functions.times import DAY
from ledgertide.models.anomaly import AnomalyModel
from ledgertide.models.base import indicator_features
from ledgertide.models.forecast import ForecastModel, build_forecast_examples
from ledgertide.models.inactivity import (
    InactivityModel,
    build_inactivity_examples,
    quality,
)
from ledgertide.models.segments import SegmentModel
from ledgertide.operators import sketches
from ledgertide.operators.category_reports import category_totals
from ledgertide.operators.outliers import sigma_clipped_limits
from ledgertide.operators.records import filter_valid
from ledgertide.operators.snapshot import snapshot
from ledgertide.plans.staging import CUTOVER, stored, read_all_transactions
from ledgertide.settings import STANDARD_SPEC
from ledgertide.sources.folders import Workspace, materialize
from ledgertide.sources.layouts import Layout
from ledgertide.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over trailing 1-, 2- and 7-day windows per date, using stored daily sketches."""
    sketch_table = VersionedTable(
        Workspace(spark) / "user_sketches", Layout(sketches.USER_SKETCH_COLUMNS)
    )
    sketch_table.replace(
        sketches.daily_user_sketches(read_all_transactions(spark, data_dir))
    )
    return sketches.active_user_estimates(sketch_table.read())


def approx_indicator_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Estimate each indicator's quantiles across users with a value for it, to help choose thresholds."""
    return sketches.indicator_quantiles(category_totals(stored(spark, data_dir), as_of))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with roughly 1% or more of all transactions, who drive state size and skew."""
    return sketches.heavy_users(read_all_transactions(spark, data_dir))


def indicator_outlier_limits(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Compute an upper limit for each category's two-day total, sigma-clipped so outliers do not inflate it."""
    return sigma_clipped_limits(category_totals(stored(spark, data_dir), as_of))


def user_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Fit five behavioural segments on a snapshot and assign each user to one."""
    features_df = _snapshot_features(spark, data_dir, as_of)
    model = SegmentModel.fit(features_df)
    model.save(Workspace(spark) / "segments.json")
    return model.assign(features_df)


def indicator_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Compute each user's anomaly score against the joint distribution of all users' snapshot indicators."""
    features_df = _snapshot_features(spark, data_dir, as_of)
    model = AnomalyModel.fit(features_df, len(STANDARD_SPEC.snapshot_names))
    model.save(Workspace(spark) / "anomaly.json")
    return model.score(features_df)


def next_window_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Forecast each active user's cash withdrawals for the next two days, training on the last five windows."""
    history_df = filter_valid(stored(spark, data_dir))
    training_df = build_forecast_examples(
        history_df, [as_of - lag * STANDARD_SPEC.window for lag in range(1, 6)]
    )
    model = ForecastModel.fit(training_df, len(STANDARD_SPEC.categories))
    model.save(Workspace(spark) / "forecast.json")
    return model.predict(build_forecast_examples(history_df, [as_of]))


def user_inactivity_model(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER - STANDARD_SPEC.window
) -> DataFrame:
    """Return each active user's probability of no transactions in the two days after `as_of`, with the true label.

    The model is trained on four earlier days whose labels were fully observed by `as_of`.
    """
    history_df = filter_valid(stored(spark, data_dir))
    workspace = Workspace(spark)
    model = InactivityModel.fit(
        build_inactivity_examples(
            history_df, [as_of - STANDARD_SPEC.window - lag * DAY for lag in range(4)]
        )
    )
    model.save(workspace / "inactivity.json")
    predictions_df = materialize(
        model.predict(build_inactivity_examples(history_df, [as_of]))
    )
    metrics = quality(predictions_df)
    log.info("inactivity model on the held-out window: %s", metrics)
    (workspace / "quality.json").write_json(metrics)
    return predictions_df


def _snapshot_features(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return materialize(indicator_features(snapshot(stored(spark, data_dir), as_of)))
