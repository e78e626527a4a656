from collections import Counter

import pytest

import corpus_pipeline
from ledgertide.llm.tables import CheckpointStore
from tests.llm.support import (
    documents,
    generate_prose,
    split_words,
    with_clashing_columns,
)

CLEAN_DOCS = [
    (doc_id, generate_prose(doc_id, 200), "abc"[doc_id % 3]) for doc_id in range(90)
]
DUPLICATE_DOCS = [
    (100, CLEAN_DOCS[1][1], "a"),
    (101, CLEAN_DOCS[2][1] + " And one more sentence.", None),
    CLEAN_DOCS[3],
]
# Documents that fail the quality filter: intentionally corrupted or too short.
REJECTED_DOCS = [
    (200, generate_prose(200).replace(" ", "### "), "a"),
    (201, None, "b"),
    (202, "", None),
    (None, "too short", "c"),
]


def count_ids(rows):
    return Counter(row[0] for row in rows)


def test_each_stage_consumes_previous_stage_output(either_spark):
    docs = with_clashing_columns(
        documents(either_spark, CLEAN_DOCS + DUPLICATE_DOCS + REJECTED_DOCS)
    )
    results = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = CheckpointStore(either_spark).keep(stage(either_spark, docs, "unused"))
        results.append(docs.collect())
    filtered, deduplicated, mixed, packed = results

    assert count_ids(filtered) == count_ids(CLEAN_DOCS + DUPLICATE_DOCS)
    assert count_ids(deduplicated) == count_ids(CLEAN_DOCS)
    assert set(mixed) <= set(deduplicated)
    words_per_source = Counter(
        row.source for row in mixed for _ in split_words(row.text)
    )
    assert words_per_source == {"a": 12_000, "b": 10_000, "c": 5_000}
    assert count_ids(piece for piece in packed if piece.piece == 0) == count_ids(mixed)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_by_quality, {1, None, 5}),
        (corpus_pipeline.drop_near_duplicates, {1, 2, 3, 5}),
        (corpus_pipeline.mix_to_weights, {1, None, 5}),
        (corpus_pipeline.pack_sequences, {1, 2, 3, None, 5}),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input_in_isolation(spark, stage, kept):
    rows = [
        (1, generate_prose(1), "a"),
        (1, generate_prose(1), "a"),
        (2, None, "a"),
        (3, "", None),
        (None, generate_prose(4), "a"),
    ]
    result = stage(
        spark, documents(spark, [*rows, (5, generate_prose(5, 30_000), None)]), "unused"
    )
    assert set(count_ids(result.collect())) == kept
    assert stage(spark, documents(spark, []), "unused").collect() == []


def test_end_to_end_run_packs_sequences_with_high_utilization(spark, sample_dir):
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    lengths = Counter()
    for piece in pieces:
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) == 1024 and lengths.total() > 0.98 * 1024 * len(
        lengths
    )
    assert set(count_ids(piece for piece in pieces if piece.piece == 0).values()) == {
        1,
        2,
    }
