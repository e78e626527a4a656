import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgertide.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from ledgertide.llm.quality import evaluate_quality, compute_quality_metrics
from ledgertide.llm.queries import quality_verdicts
from ledgertide.llm.tables import read_table
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_prose,
    split_words,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_sample_metrics_match_brute_force_and_verdicts_match_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    expected = [
        brute_force(*row)
        for row in read_table(spark, sample_dir, "documents").collect()
    ]
    assert sorted(map(tuple, verdicts.select(*BASE_COLUMNS).collect())) == sorted(
        expected
    )
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    labeled_rows = verdicts.where("NOT base_failed").join(labels, "doc_id").collect()
    for is_good in (True, False):
        correct = [
            row.kept == is_good for row in labeled_rows if row.is_good == is_good
        ]
        assert sum(correct) >= 0.99 * len(correct) > 0


def test_edge_case_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n \n ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "😀<é>\u00a0|",
    ]
    texts += ["x\nx\r\nx\n\n \n \nx"]
    texts += [
        generate_prose(1, 49),
        generate_prose(1, 50),
        f"{generate_prose(1, 50)} {generate_prose(2, 25)} {generate_prose(2, 25)}",
        generate_prose(3, 100_000),
    ]
    texts += [
        "".join(rng.choices("ab# \n\v", k=rng.randrange(200))) for _ in range(100)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a")]
    verdicts = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    assert Counter(map(tuple, verdicts.select(*BASE_COLUMNS).collect())) == Counter(
        brute_force(*row) for row in rows
    )
    assert verdicts.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    word = F.md5(F.col("id").cast("string"))
    by_hash = spark.range(300_000).groupBy(F.hash(word, F.lit("b"), F.lit("c")))
    first_word, second_word = (
        by_hash.agg(F.collect_list(word).alias("words"))
        .where("size(words) = 2")
        .first()
        .words
    )
    assert (
        compute_quality_metrics(
            documents(spark, [(1, f"{first_word} b c {second_word} b c")])
        )
        .first()
        .n_repeat_words
        == 0
    )


@pytest.mark.parametrize("n_junk", [0, 20, 150])
def test_tolerates_single_bad_vote_but_rejects_low_quality_documents(spark, n_junk):
    clean = [generate_prose(seed) for seed in range(100)]
    with_prices = [
        generate_prose("prices")
        .replace(" of ", " of $")
        .replace(" the ", " the $")
        .replace("a", "$a", 20)
    ] * 80
    # Intentionally corrupted text.
    corrupted = [
        generate_prose(seed).replace(" ", (" | ", "### ")[seed % 2]).replace(" the", "")
        for seed in range(n_junk)
    ]
    corrupted += [
        generate_prose(seed).upper().replace(" ", "!! ") for seed in range(n_junk // 2)
    ]
    verdicts = (
        evaluate_quality(documents(spark, enumerate(clean + with_prices + corrupted)))
        .orderBy("doc_id")
        .collect()
    )
    assert verdicts[100].votes.count(BAD) == 1
    assert [row.kept for row in verdicts] == [True] * 180 + [False] * len(corrupted)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(0)
    true_accuracies = {
        GOOD: [0.98, 0.9, 0.8, 0.95, 0.7],
        BAD: [0.6, 0.9, 0.75, 0.8, 0.85],
    }
    vote_patterns = Counter(
        tuple(
            ABSTAIN if rng.random() < 0.2 else label if rng.random() < p else -label
            for p in true_accuracies[label]
        )
        for label in rng.choices([GOOD, BAD], [0.6, 0.4], k=50_000)
    )
    model = LabelModel.fit(vote_patterns, 5)
    assert model.good_share == pytest.approx(0.6, abs=0.03)
    for label, accuracies in true_accuracies.items():
        assert model.accuracies[label] == pytest.approx(accuracies, abs=0.05)


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        compute_quality_metrics(read_table(spark, sample_dir, "documents"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
