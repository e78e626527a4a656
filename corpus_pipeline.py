"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result
is checkpointed as Parquet in the shared directory, so a lost executor recomputes at most one stage.
The first three stages preserve all input columns, whatever their names. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.llm.byte_pairs import resolve_tokenizer_path
from ledgertide.llm.jaccard import find_near_duplicate_groups, deduplicate_by_component
from ledgertide.llm.mixing import cyclic_weights, mix_sources, resample_documents
from ledgertide.llm.packing import tokenize_and_split_documents, pack_pieces
from ledgertide.llm.quality import drop_rejected, evaluate_quality
from ledgertide.llm.queries import BPE_TOKENIZER_FILE
from ledgertide.llm.tables import CheckpointStore, read_table
from ledgertide.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return drop_rejected(docs, evaluate_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each cluster linked by a Jaccard threshold of 0.8 on five-word shingles.

    Rows are also deduplicated by id, and null ids are dropped. Texts without words never match.
    """
    return deduplicate_by_component(
        docs, find_near_duplicate_groups(docs, ngram=5, percent=80)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match cyclic source weights (5, 2, 1, 5, ...), null source last.

    The output has 1.5 times the input's word count. Copies keep their doc_id, rows with the same id and
    source are sampled together, and texts without words are never sampled.
    """
    return resample_documents(
        docs, mix_sources(docs, cyclic_weights(docs), budget_share=1.5, max_epochs=2)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token `ids` and its position in a sequence of at most 1,024 tokens.

    Every row is packed, so a document that was sampled twice appears twice. Null text is treated as empty.
    """
    pieces = tokenize_and_split_documents(
        docs, resolve_tokenizer_path(BPE_TOKENIZER_FILE)
    )
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final result is kept in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with CheckpointStore(spark) as checkpoints:
        for stage in intermediate_stages:
            docs = checkpoints.store(stage(spark, docs, sf_dir))
        return checkpoints.keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
