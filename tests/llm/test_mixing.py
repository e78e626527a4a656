import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgertide.llm.mixing import cyclic_weights, golden_ratio_step, mix_sources
from ledgertide.llm.queries import source_mix
from ledgertide.llm.tables import read_table
from tests.llm.support import documents, split_words, with_clashing_columns
from tests.support.runs import FORCE_PARTITIONING_SETTINGS, create_session


def corpus():
    rng = random.Random(0)
    sources = rng.choices(
        ["a", "B", "é", "😀", "\uffff", None], [30, 3, 20, 10, 1, 5], k=700
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (-1, None, "a"),
        (-2, "w " * 5000, "é"),
        (-3, "", "hollow"),
        (None, "no id", None),
    ]


def assert_targets_met(input_rows, mixed_rows):
    sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 2 * sizes[source]
            )

    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (n, len(split_words(t))) for n, t, _ in input_rows
    )
    sampled_tokens = Counter()
    partial_docs = Counter()
    for row in mixed_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
        partial_docs[row.source] += row.taken not in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5 and partial_docs[source] <= 1
        for source, target in targets.items()
    )


def test_sample_mix_meets_source_targets(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_targets_met(rows, source_mix(spark, sample_dir).collect())


def test_edge_case_sources_meet_targets_regardless_of_partitioning_and_row_order(spark):
    partitioned_spark = create_session(
        spark, FORCE_PARTITIONING_SETTINGS | {"spark.sql.shuffle.partitions": "7"}
    )
    tables = (
        documents(spark, corpus()),
        with_clashing_columns(documents(partitioned_spark, corpus()[::-1])),
    )
    baseline_mix, partitioned_mix = (
        mix_sources(docs, cyclic_weights(docs), block_tokens=64) for docs in tables
    )
    assert_targets_met(corpus(), baseline_mix.documents.collect())
    assert Counter(baseline_mix.spans.collect()) == Counter(
        partitioned_mix.spans.collect()
    )


def test_blocks_have_fixed_size_and_interleave_in_target_proportions(spark):
    docs = documents(spark, corpus())
    slots = defaultdict(list)
    for span in (
        mix_sources(docs, cyclic_weights(docs), block_tokens=32)
        .spans.orderBy("slot", "offset")
        .collect()
    ):
        assert span.offset == sum(previous.length for previous in slots[span.slot])
        slots[span.slot].append(span)
    assert list(slots) == list(range(len(slots)))
    partial_blocks = Counter(
        spans[0].source
        for spans in slots.values()
        if sum(span.length for span in spans) != 32
    )
    assert max(partial_blocks.values()) == 1

    totals = Counter(spans[0].source for spans in slots.values())
    running_counts = Counter()
    for slot, spans in slots.items():
        (source,) = {span.source for span in spans}
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - total * (slot + 1) / len(slots)) < 4
            for name, total in totals.items()
        )
    epochs = [spans[0].epoch for spans in slots.values() if spans[0].source == "é"]
    assert epochs != sorted(epochs)


def test_handles_custom_weights_and_sizes_with_duplicate_rows(spark):
    rows = [
        (1, "abcd", "a"),
        (1, "abcd", "a"),
        (2, "ab", "b"),
        (3, "ab", "c"),
        (4, "ab", "d"),
        (5, None, "a"),
    ]
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("c", None), ("z", 9.0)],
        "source string, weight double",
    )
    mix = mix_sources(
        documents(spark, rows),
        weights,
        budget_share=10,
        max_epochs=2.5,
        size=F.length("text"),
    )
    actual = {row.doc_id: (row.size, row.taken) for row in mix.documents.collect()}
    assert actual == {1: (8, 20), 2: (2, 0), 3: (2, 0), 4: (2, 0), 5: (0, 0)}


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030, 10**12])
def test_golden_ratio_step_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_step(slots), slots) == 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    mix = mix_sources(documents(spark, rows), cyclic_weights(documents(spark, rows)))
    assert [row.taken for row in mix.documents.collect()] == [0] * len(
        rows
    ) and mix.spans.isEmpty()
