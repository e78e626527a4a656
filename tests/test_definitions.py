"""Tests that each query matches its reference SQL, where one is defined."""

import pytest

from ledgertide.plans.catalog import all_queries
from ledgertide.plans.definitions import list_definition_names
from tests.support.runs import (
    FORCE_PARTITIONING_SETTINGS,
    assert_matches_reference_sql,
    started_queries,
)

pytestmark = pytest.mark.slow

# These queries use a different code path when keys are skewed or a lookup table is too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "batch_throughput",
    "consumer_lag",
    "history_archive_reconcile",
    "latency_hourly_percentiles",
    "lateness_by_settings",
    "latest_indicators_upsert_job",
    "record_latency",
    "rolling_backfill_job",
    "rolling_emission_drift",
    "rolling_multi_window",
    "rolling_stream_corrections",
    "rolling_stream_job",
    "rolling_stream_late_routing",
    "stream_snapshot_enrichment",
    "stream_threshold_alerts",
    "throughput_milestones",
    "transaction_upsert_job",
    "watermark_late_messages",
    "watermark_reorder_job",
]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    with started_queries(request, spark, sample_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with started_queries(request, spark, awkward_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def split_on_awkward(request, spark, awkward_dir):
    with started_queries(
        request, spark, awkward_dir, FORCE_PARTITIONING_SETTINGS
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    with started_queries(request, spark, empty_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", all_queries())
def test_empty_tables(name, on_empty, empty_dir):
    result = on_empty[name].result()
    if name in list_definition_names():
        assert_matches_reference_sql(result, name, empty_dir)
    else:
        assert all(row.message_count == 0 for row in result.rows)
