"""Helpers for running queries end to end on Spark and their reference SQL on DuckDB."""

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgertide.operators.skew import BROADCAST_ROWS_SETTING, SLICE_ROWS_SETTING
from ledgertide.plans.catalog import all_queries
from ledgertide.plans.definitions import load_definition, with_shared_relations
from ledgertide.sources.keyed_table import BUCKET_BYTES_SETTING
from ledgertide.sources.tables import SCHEMAS
from tests.support.rows import assert_same_rows

FORCE_PARTITIONING_SETTINGS = {
    SLICE_ROWS_SETTING: "7",
    BROADCAST_ROWS_SETTING: "0",
    BUCKET_BYTES_SETTING: "3000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_MAX_CONCURRENT_QUERIES = 6


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def run_duckdb_query(statement: str, data_dir: str) -> Result:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(statement)
        return Result(result.columns, result.fetchall())


def select(statement: str, data_dir: str) -> list[tuple]:
    """Run a statement on DuckDB with the reference SQL's shared relations in scope, and return its rows."""
    return run_duckdb_query(with_shared_relations(statement), data_dir).rows


def assert_matches_reference_sql(
    result: Result, query_name: str, data_dir: str
) -> None:
    expected = run_duckdb_query(load_definition(query_name), data_dir)
    assert result.columns == expected.columns
    assert_same_rows(result.rows, expected.rows)


@contextmanager
def started_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, str] | None = None,
) -> Iterator[dict[str, Future[Result]]]:
    """Submit the query given by the `name` parameter of each selected test that uses the requesting fixture.

    Small queries spend most of their time in Spark query planning, so several run concurrently.
    """
    queries = all_queries()
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )

    def run_query(name: str) -> Result:
        df = queries[name](create_session(spark, settings or {}), data_dir)
        return Result(df.columns, df.collect())

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    try:
        yield {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)
