import pytest

from ledgertide.llm import queries
from tests.llm.support import run_on_duckdb


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "near_duplicate_groups", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    rows = getattr(queries, name)(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(
        run_on_duckdb(queries.get_reference_sql(name), sample_dir)
    )
