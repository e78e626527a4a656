"""Predefined queries, each running one operator over a full table of the corpus in `data_dir`."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.llm.byte_pairs import resolve_tokenizer_path
from ledgertide.llm.chat import (
    digest_conversations,
    format_conversations,
    read_conversations,
)
from ledgertide.llm.html_examples import generate_example_pages
from ledgertide.llm.html_text import extract_main_text, train_block_tree
from ledgertide.llm.jaccard import find_near_duplicate_groups
from ledgertide.llm.licenses import scan_licenses
from ledgertide.llm.mixing import cyclic_weights, mix_sources
from ledgertide.llm.packing import tokenize_and_split_documents, pack_pieces
from ledgertide.llm.quality import evaluate_quality
from ledgertide.llm.tables import read_table
from ledgertide.llm.token_counts import count_tokens, read_pieces
from ledgertide.llm.top_k import quantize, top_k
from ledgertide.llm.warc import read_warc, write_warc
from ledgertide.sources.folders import Workspace

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL used to validate a query on small datasets."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return a summary of each record."""
    archive = Workspace(spark) / "archive"
    write_warc(read_table(spark, data_dir, "pages"), archive)
    return read_warc(archive).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), ngram=3, percent=90
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format the conversations in `turns` as tokens, decode them, and return digests of the result."""
    tokenizer_path = resolve_tokenizer_path(BPE_TOKENIZER_FILE)
    return digest_conversations(
        read_conversations(format_conversations(turns, tokenizer_path), tokenizer_path)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product for every 100th vec_id, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BPE_TOKENIZER_FILE),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the most likely segmentation of each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        read_pieces(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, filter decision, and probability of being good quality."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_tree(generate_example_pages(spark)),
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, cyclic_weights(docs), budget_share=1.5, max_epochs=2)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).documents
