"""Document quality scoring with weak supervision, using only built-in Spark functions.

Each rule votes on a document or abstains. A label model estimates rule accuracies from their agreement
across the corpus, so a single negative vote does not reject a document that the other rules accept.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.groups import join_with_auto_broadcast
from ledgertide.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from ledgertide.llm.tables import CheckpointStore
from ledgertide.llm.words import WHITE_SPACE, text_or_empty, words

# The most frequent function words of each supported language.
_STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "fr": "de la le et les des en un du une que pour est dans qui par au sur pas avec",
    "es": "de la que el en y los se las del un por con no una su para al es",
}


class QualityRule(NamedTuple):
    """Labeling function on the ratio of two metrics: GOOD within `usual`, BAD outside `tolerated`, else ABSTAIN."""

    part: str
    whole: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.try_divide(self.part, self.whole)
        return (
            F.when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "word_length": QualityRule("word_chars", "n_words", (3.5, 7), (3, 10)),
    "symbols": QualityRule("n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    "letters": QualityRule("n_letters", "word_chars", (0.9, 1), (0.75, 1)),
    "capitals": QualityRule("n_capitals", "n_letters", (0, 0.15), (0, 0.4)),
    "stray_marks": QualityRule("n_stray_marks", "n_words", (0, 0.05), (0, 0.2)),
    "stop_words": QualityRule("n_stop_words", "n_words", (0.12, 0.7), (0.05, 0.85)),
    "sentences": QualityRule("n_sentence_ends", "n_words", (0.015, 0.3), (0.003, 0.5)),
    "variety": QualityRule("n_distinct_words", "n_words", (0.25, 1), (0.08, 1)),
    "repeated_lines": QualityRule("n_dup_lines", "n_lines", (0, 0.1), (0, 0.4)),
    "repeated_phrases": QualityRule("n_repeat_words", "n_words", (0, 0.2), (0, 0.45)),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the `compute_quality_metrics` columns and a filter decision for each row of `docs` (doc_id, text).

    `votes` follows the order of `rules`, and `quality` is the posterior probability that the document is good.
    `base_failed` flags texts that are too short or too repetitive, regardless of the votes. `kept` is true
    for the remaining texts whose `quality` is at least `min_probability`.

    Null text is treated as empty and fails. Long texts are not truncated. Null ids and duplicate rows are
    scored normally, but texts are deduplicated when fitting the model so that heavy duplication cannot
    bias it. Other columns are ignored, and empty input returns no rows.
    """
    votes = F.array(*(rule.vote() for rule in rules.values()))
    with_votes = (
        CheckpointStore(docs.sparkSession)
        .keep(compute_quality_metrics(docs))
        .withColumn("votes", votes)
    )
    # Safe to collect: there are at most 3 ** len(rules) vote patterns, regardless of corpus size.
    patterns = with_votes.groupBy("votes").agg(F.count_distinct("text_hash")).collect()
    model = LabelModel.fit(
        {tuple(pattern): count for pattern, count in patterns},
        len(rules),
        least_on_good=0.95,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = with_votes.withColumns(
        {"quality": model.probability(F.col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def drop_rejected(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Drop the rows of `docs` rejected in `quality_results` (from `evaluate_quality`), preserving all columns."""
    rejected = quality_results.where(~F.col("kept")).select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    keyed = docs.select(
        F.struct("doc_id", _text_hash()).alias("key"), F.struct("*").alias("row")
    )
    return join_with_auto_broadcast(keyed, rejected, ["key"], "left_anti").select(
        "row.*"
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the metrics used by the quality rules. All are computed per row, so no shuffle is needed."""
    text, all_words, lines, letters = map(F.col, ("text", "words", "lines", "letters"))
    joined_words = F.concat_ws("", all_words)
    # Each column is referenced more than once, which stops Catalyst from inlining it into the lambdas that read it.
    features = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", words(text))
        .withColumn(
            "lines",
            F.filter(
                F.split(text, "\n"),
                lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "",
            ),
        )
        .withColumn("letters", F.regexp_replace(joined_words, r"\P{L}", ""))
        .withColumn("window_keys", _trigram_keys(all_words))
        .withColumn(
            "suspects", _candidate_duplicate_trigrams(all_words, F.col("window_keys"))
        )
        .withColumn("starts", _repeated_trigram_starts(F.col("suspects")))
    )
    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(joined_words),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("starts")),
        "n_lines": F.size(lines),
        "n_letters": F.length(letters),
        "n_capitals": F.regexp_count(letters, F.lit(r"\p{Lu}")),
        # Punctuation that is repeated or surrounded by whitespace.
        "n_stray_marks": F.regexp_count(
            text, F.lit(r"(\p{Punct})(?:\1++|(?<=\s.)(?=\s))")
        ),
        "n_sentence_ends": F.regexp_count(text, F.lit(r"[.!?](?!\w)")),
        "n_stop_words": F.size(
            F.filter(
                all_words,
                lambda word: word.isin(" ".join(_STOP_WORDS.values()).split()),
            )
        ),
        "n_distinct_words": F.size(F.array_distinct(all_words)),
    }
    return features.select(
        "doc_id",
        _text_hash(),
        *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _trigram_keys(all_words: Column) -> Column:
    """Return sorted word trigram keys (high bits: hash, low bits: start). Integers sort much faster than strings."""

    def build_key(start: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(*(all_words[start + offset] for offset in range(3))).cast(
                    "bigint"
                ),
                32,
            )
            + start
        )

    starts = F.when(
        F.size(all_words) >= 3, F.sequence(F.lit(0), F.size(all_words) - 3)
    ).otherwise(F.array())
    # Spark only uses its primitive sort when the array elements are non-nullable.
    return F.sort_array(
        F.transform(starts, lambda start: F.coalesce(build_key(start), F.lit(0)))
    )


def _candidate_duplicate_trigrams(all_words: Column, keys: Column) -> Column:
    """Return trigrams with a duplicate hash as sorted (phrase, start) structs for exact comparison."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.shiftright(F.get(keys, index + offset), 32) for offset in (-1, 1)
        )
        return F.shiftright(key, 32).isin(prev_hash, next_hash)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(all_words, start + 1, 3)).alias("phrase"),
            start.alias("start"),
        )

    return F.sort_array(F.transform(F.filter(keys, has_duplicate_hash), decode_key))


def _repeated_trigram_starts(candidates: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        return trigram["phrase"].isin(
            *(F.get(candidates, index + offset)["phrase"] for offset in (-1, 1))
        )

    return F.sort_array(F.filter(candidates, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at the sorted `starts`, without double-counting overlaps."""
    increments = F.transform(
        starts, lambda start, index: F.least(F.lit(3), start - F.get(starts, index - 1))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
