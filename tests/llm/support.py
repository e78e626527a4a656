"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.llm.tables import SCHEMAS

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    salt part row key place count serial size words lines letters shingles block offset sequence_id rank
    tokens votes kept quality payload digest blocks said segment path vector_id weight target taken copies
""".split()

_FUNCTION_WORDS = "the of and to a in is that it for".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: object, n_words: int = 120) -> str:
    """Generate seeded random text from pseudowords and function words, with four sentences per line."""
    rng, parts = random.Random(str(seed)), []
    for position in range(1, n_words + 1):
        pseudoword = "".join(rng.choices("abdeilmnorstuéß", k=rng.randint(4, 9)))
        parts += [rng.choice(_FUNCTION_WORDS) if position % 3 == 0 else pseudoword]
        parts += [".\n" if position % 44 == 0 else ". " if position % 11 == 0 else " "]
    return "".join(parts).strip()


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"]).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def run_on_duckdb(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
