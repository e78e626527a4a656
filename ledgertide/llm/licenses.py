"""License notice detection using an exact set containment join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. The join uses prefix
filtering: with words sorted by ascending corpus frequency, a match must contain a word from the template's prefix.
Blocks are joined to templates on prefix tokens, pruned by length and position filters, and verified once per template.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain, repeat
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.evaluation import with_pushdown_barrier
from ledgertide.llm.batches import split_batches, list_array
from ledgertide.llm.license_notices import PHRASES, TEMPLATES
from ledgertide.llm.tables import CheckpointStore
from ledgertide.llm.words import text_or_empty
from ledgertide.operators.skew import join_lookup

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_SENTENCE_END = re.compile(rb"[.!?]\s")
# Templates up to this length are prone to false positives, as their words can co-occur in a block by chance.
_SHORT_TEMPLATE_WORDS = 8
_ENCODED_SCHEMA = "doc_id bigint, tokens array<int>, sentences array<int>"
_PREFIX_SCHEMA = "stride int, token int, rarer array<int>, wanted array<int>, needed int, label string, template string"


class LicenseScan(NamedTuple):
    """Result of `scan_licenses`.

    `documents` has doc_id, n_words, the phrase match count (`n_base`), the first and last phrase start positions
    (`first_word`, `last_word`), the phrase labels (`base_labels`), the combined phrase and template `labels`, and
    `score`: 1 for a phrase match, else the highest template containment, else 0. Labels are sorted and comma-joined.
    `matches` has doc_id, the block's `start` and `length` in words, template, label and containment.
    """

    documents: DataFrame
    matches: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 90,
) -> LicenseScan:
    """Scan `docs` (doc_id, text) for exact `phrases` and for blocks with at least `percent` of a template's words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Blocks overlap by 50%
    and the stride is at least the template length, so every notice is fully contained in some block.
    Line breaks are treated as spaces. For templates of up to eight words, the matched words must appear in
    template order or within a single sentence, which avoids false positives across adjacent sentences.

    Null text is treated as empty and gets no label. Long texts are not truncated, and tied templates all contribute
    labels. Null ids and duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    if (
        not 1 <= percent <= 100
        or not templates
        or not phrases
        or not all(map(_split_words, [*templates, *phrases]))
    ):
        raise ValueError(
            "percent must be from 1 to 100, and there must be templates and phrases, each with a word"
        )
    vocab_words = sorted(
        {word for wording in [*templates, *phrases] for word in _split_words(wording)}
    )
    vocabulary = {word: token for token, word in enumerate(vocab_words, 1)}
    token_ids = {
        wording: [vocabulary[word] for word in _split_words(wording)]
        for wording in [*templates, *phrases]
    }

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    encoded = texts.mapInArrow(partial(_encode, vocabulary=vocabulary), _ENCODED_SCHEMA)
    encoded = CheckpointStore(docs.sparkSession).keep(
        encoded.withColumn("serial", F.monotonically_increasing_id())
    )
    matches = _find_template_matches(
        encoded, templates, token_ids, _ranks(encoded, len(vocabulary)), percent
    )

    match_summary = matches.groupBy("serial").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("best")
    )
    labels = F.array_union("base_labels", F.coalesce("found", F.array()))
    documents = _find_phrase_matches(encoded, phrases, token_ids).join(
        match_summary, "serial", "left"
    )
    documents = documents.select(
        *("doc_id", "n_words", "n_base", "first_word", "last_word"),
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )
    return LicenseScan(documents, matches.drop("serial"))


def block_stride(template_words: int) -> int:
    """Return the block stride, in words, for a template of the given length. Blocks are two strides long."""
    return max(_SHORT_TEMPLATE_WORDS, 1 << (template_words - 1).bit_length())


def _split_words(wording: str) -> list[bytes]:
    return wording.encode().translate(_NORMALIZATION_TABLE).split()


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each word as a token id (0 if out of vocabulary) and a sentence index."""
    for batch in split_batches(batches):
        tokens, sentences = [], []
        for text in batch["text"].to_pylist():
            words = [
                sentence.translate(_NORMALIZATION_TABLE).split()
                for sentence in _SENTENCE_END.split(text)
            ]
            tokens.append(
                np.fromiter(
                    map(vocabulary.get, chain.from_iterable(words), repeat(0)), np.int32
                )
            )
            sentences.append(
                np.arange(len(words), dtype=np.int32).repeat(list(map(len, words)))
            )
        columns = {
            "doc_id": batch["doc_id"],
            "tokens": list_array(tokens),
            "sentences": list_array(sentences),
        }
        yield pa.record_batch(columns)


def _find_phrase_matches(
    encoded: DataFrame, phrases: Mapping[str, str], token_ids: Mapping[str, list[int]]
) -> DataFrame:
    tokens = F.col("tokens")

    def find_starts(phrase: Sequence[int]) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                (
                    F.get(tokens, start + offset) == token
                    for offset, token in enumerate(phrase)
                ),
            )

        has_all_tokens = reduce(
            and_, (F.array_contains(tokens, token) for token in phrase)
        )
        return F.when(
            has_all_tokens,
            F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), matches_at),
        ).otherwise(F.array())

    phrase_structs = (
        F.struct(F.lit(label).alias("label"), find_starts(token_ids[p]).alias("starts"))
        for p, label in phrases.items()
    )
    matches = encoded.select(
        "serial",
        "doc_id",
        F.size(tokens).alias("n_words"),
        F.array(*phrase_structs).alias("places"),
    )
    all_starts = F.flatten("places.starts")
    metrics = {
        "n_words": F.col("n_words"),
        "n_base": F.size(all_starts),
        "first_word": F.array_min(all_starts),
        "last_word": F.array_max(all_starts),
    }
    labels = F.array_distinct(
        F.filter("places", lambda phrase: F.size(phrase["starts"]) > 0)["label"]
    )
    metric_columns = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    return matches.select(
        "serial", "doc_id", *metric_columns, labels.alias("base_labels")
    )


def _ranks(encoded: DataFrame, n_tokens: int) -> list[int]:
    """Return each token's 1-based rank by ascending corpus frequency. Token 0 keeps rank 0."""
    counts = dict(
        encoded.select(F.explode(F.array_remove("tokens", 0)))
        .groupBy("col")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        range(1, n_tokens + 1), key=lambda token: counts.get(token, 0)
    )
    return np.argsort([0, *tokens_by_frequency]).tolist()


def _find_template_matches(
    encoded: DataFrame,
    templates: Mapping[str, str],
    token_ids: Mapping[str, list[int]],
    ranks: list[int],
    percent: int,
) -> DataFrame:
    prefix_rows = []
    for template, label in templates.items():
        template_tokens = list(
            dict.fromkeys(ranks[token] for token in token_ids[template])
        )
        stride = block_stride(len(token_ids[template]))
        min_overlap = -(-percent * len(template_tokens) // 100)
        prefix = sorted(template_tokens)[: len(template_tokens) - min_overlap + 1]
        for position, token in enumerate(prefix):
            prefix_rows.append(
                (
                    stride,
                    token,
                    prefix[:position],
                    template_tokens,
                    min_overlap,
                    label,
                    template,
                )
            )
    prefixes = encoded.sparkSession.createDataFrame(prefix_rows, _PREFIX_SCHEMA)

    candidate_docs = encoded.where(
        F.arrays_overlap("tokens", F.lit([ranks.index(row[1]) for row in prefix_rows]))
    )
    ranked_tokens = F.transform("tokens", lambda token: F.lit(ranks)[token]).alias(
        "tokens"
    )
    candidate_docs = candidate_docs.select(
        "serial", "doc_id", "sentences", with_pushdown_barrier(ranked_tokens)
    )
    block_array = F.concat(
        *map(_sliding_blocks, sorted({row[0] for row in prefix_rows}))
    )
    blocks = candidate_docs.select("serial", "doc_id", F.inline(block_array))
    probes = blocks.select("*", F.posexplode("held").alias("place", "token"))

    n_distinct = F.size("held")
    min_overlap = F.col("needed")
    # Deduplicate candidate pairs by keeping only the rarest shared token. All other shared tokens sort after it.
    is_candidate = (
        (n_distinct >= min_overlap)
        & (n_distinct - F.col("place") >= min_overlap)
        & ~F.arrays_overlap("held", "rarer")
    )
    candidates = join_lookup(
        probes, prefixes, ["stride", "token"], at_most=len(prefix_rows)
    ).where(is_candidate)
    overlap = F.size(F.array_intersect("held", "wanted"))
    containment = (overlap / F.size("wanted")).alias("containment")
    is_coherent = (
        (F.col("stride") > _SHORT_TEMPLATE_WORDS)
        | (_lcs_length() >= min_overlap)
        | (_max_sentence_overlap() >= min_overlap)
    )
    verified = candidates.where((overlap >= min_overlap) & is_coherent)
    return verified.select(
        "serial", "doc_id", "start", "length", "template", "label", containment
    )


def _sliding_blocks(stride: int) -> Column:
    """Split a document into overlapping blocks at the given stride, each with its sorted distinct tokens.

    Blocks for short templates also include their slices of `tokens` and `sentences`.
    """
    n_tokens = F.size("tokens")

    def build_block(start: Column) -> Column:
        length = F.least(F.lit(2 * stride), n_tokens - start)
        slices = {
            name: F.slice(name, start + 1, length) for name in ("tokens", "sentences")
        }
        distinct_tokens = F.sort_array(
            F.array_distinct(F.array_remove(slices["tokens"], 0))
        )
        fields = {
            "stride": F.lit(stride),
            "start": start,
            "length": length,
            "held": distinct_tokens,
        }
        fields |= (
            slices
            if stride == _SHORT_TEMPLATE_WORDS
            else dict.fromkeys(slices, F.lit(None).cast("array<int>"))
        )
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    return F.transform(
        F.sequence(
            F.lit(0), F.greatest(F.lit(0), n_tokens - stride - 1), F.lit(stride)
        ),
        build_block,
    )


def _lcs_length() -> Column:
    """Return the longest common subsequence length of a block's `tokens` and the distinct template tokens (`wanted`)."""

    def update_lengths(lengths: Column, position: Column) -> Column:
        """Update `lengths`, the LCS length for each prefix of `wanted`, with a match at `position`."""
        return F.transform(
            lengths,
            lambda length, end: F.greatest(
                length, F.when(end >= position, lengths[position - 1] + 1)
            ),
        )

    positions = F.transform(
        "tokens", lambda token: F.array_position("wanted", token).cast("int")
    )
    return F.aggregate(
        F.array_remove(positions, 0),
        F.array_repeat(F.lit(0), F.size("wanted") + 1),
        update_lengths,
        F.array_max,
    )


def _max_sentence_overlap() -> Column:
    """Return the maximum number of template tokens (`wanted`) in any single sentence of a block."""

    def count_overlap(sentence: Column) -> Column:
        sentence_tokens = F.filter(
            "tokens", lambda _, index: F.col("sentences")[index] == sentence
        )
        return F.size(F.array_intersect(sentence_tokens, "wanted"))

    return F.array_max(F.transform(F.array_distinct("sentences"), count_overlap))
