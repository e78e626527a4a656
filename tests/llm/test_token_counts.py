import math
from collections import Counter
from functools import cache

import pytest

from ledgertide.llm.byte_pairs import resolve_tokenizer_path
from ledgertide.llm.queries import SENTENCEPIECE_MODEL_FILE, document_token_counts
from ledgertide.llm.tables import read_table
from ledgertide.llm.token_counts import (
    MAX_WORD_CHARACTERS,
    WORD_START,
    count_tokens,
    read_pieces,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_prose,
    split_words,
    with_clashing_columns,
)


def brute_force(rows, pieces):
    """Compute expected token counts by running Viterbi on each word, with costs in millionths of a nat."""
    byte_cost = round((10 - min(pieces.values())) * 1e6)
    max_piece_length = max(map(len, pieces))

    @cache
    def score_word(word):
        scores = [(0, 0)]
        for end in range(1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            candidates = [
                (scores[-1][0] + n_bytes * byte_cost, scores[-1][1] + n_bytes)
            ]
            for start in range(max(0, end - max_piece_length), end):
                if word[start:end] in pieces:
                    candidates.append(
                        (
                            scores[start][0] + round(-pieces[word[start:end]] * 1e6),
                            scores[start][1] + 1,
                        )
                    )
            scores.append(min(candidates))
        return scores[-1]

    for doc_id, text, *_ in rows:
        scores = [score_word(WORD_START + word) for word in split_words(text)]
        yield doc_id, len(scores), sum(count for _, count in scores), -sum(
            cost for cost, _ in scores
        ) / 1e6


def test_sample_counts_match_brute_force_without_shuffle(spark, sample_dir):
    counts = document_token_counts(spark, sample_dir)
    rows = read_table(spark, sample_dir, "documents").collect()
    expected = brute_force(
        rows, read_pieces(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    assert sorted(map(tuple, counts.collect())) == sorted(expected)
    assert "Exchange" not in get_executed_plan(counts)


def test_edge_case_counts_match_brute_force(spark):
    pieces = read_pieces(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, "the then there"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [
        (5, "\x00 😀𐍈 \uffff ▁a\u00a0b"),
        (6, "ab" * 1700),
        (7, generate_prose(1, 50_000)),
    ]
    counts = count_tokens(
        with_clashing_columns(documents(spark, rows)), pieces
    ).collect()
    assert Counter(map(tuple, counts)) == Counter(brute_force(rows, pieces))


def test_long_text_without_whitespace_is_tokenized_as_one_word(spark):
    pieces = read_pieces(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    long_words = [
        "ab" * 1700,
        "information" * 5000,
        "𐍈語" * 9000,
        "".join(generate_prose(2, 8000).split()),
    ]
    long_words += [
        long_words[-1][: MAX_WORD_CHARACTERS + delta] for delta in (-1, 0, 1)
    ]
    rows = list(
        enumerate(
            [*long_words, f"before {long_words[0]} between {long_words[0]} after"]
        )
    )
    counts = count_tokens(documents(spark, rows), pieces).collect()
    assert sorted(map(tuple, counts)) == sorted(brute_force(rows, pieces))


def test_selects_most_likely_segmentation_and_breaks_ties_by_fewest_tokens(spark):
    pieces = {"▁": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "▁ab": -3.0, "▁ac": -3.5}
    counts = count_tokens(documents(spark, [(1, "ab"), (2, "ac"), (3, "aé")]), pieces)
    assert dict(counts.select("doc_id", "n_tokens").collect()) == {1: 1, 2: 3, 3: 4}


def test_read_pieces_converts_ranks_to_normalized_log_probabilities():
    assert sum(
        map(
            math.exp,
            read_pieces(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).values(),
        )
    ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert count_tokens(documents(spark, rows), {"a": -1.0}).collect() == [
        (1, 0, 0, 0.0)
    ] * len(rows)
