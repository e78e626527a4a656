"""Count document tokens under a unigram model without materializing the tokens.

The best segmentation of a prefix does not depend on what follows it, so each task builds a trie of its distinct
words and runs the Viterbi forward pass once per node, vectorized by level. A word's terminal node holds its
token count, and a document's count is the sum over its words. No shuffle is needed.
A very long word would be the only entry on most levels, so it is scored separately, in chunks.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgertide.llm.batches import split_batches
from ledgertide.llm.words import text_or_empty

WORD_START = "▁"
# Maximum word length for the trie, and the chunk size for longer words. Neither affects token counts.
MAX_WORD_CHARACTERS = 1000
_CHUNK_CHARACTERS = 1 << 14

# A score packs the cost (in millionths of a nat) into the high bits and the token count into the low bits.
# The minimum score is therefore the most likely segmentation, with ties broken by fewest tokens.
_COST_UNITS_PER_NAT = 1_000_000
_COUNT_BITS = 12
_LONG_COUNT_BITS = 32
_NO_PIECE_SCORE = 1 << 60
_CODE_POINT_BITS = 21
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)
# A byte-fallback token costs this much more than the least likely piece.
_BYTE_PENALTY = 10


def read_pieces(model_path: Path) -> dict[str, float]:
    """Return the log probability of each piece in a SentencePiece model.

    BPE models only store ranks as scores, so their probabilities are derived from Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic) for rank in ranks]
    return dict(zip(model.id_to_piece(ids), scores, strict=True))


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return doc_id, n_words, n_tokens and the tokens' total `log_probability` for each row of `docs` (doc_id, text).

    `pieces` maps each piece to its log probability. Words are split on ASCII whitespace and prefixed with
    `WORD_START`. Each word, regardless of length, uses its most likely segmentation, with ties broken by fewest
    tokens. A character that no piece covers falls back to one token per UTF-8 byte.

    Null or blank texts have no tokens, and long texts are not truncated. Rows with null ids and duplicate rows
    are counted as usual. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    count_fn = partial(_count, vocabulary=_Vocabulary(pieces))
    return texts.mapInArrow(
        count_fn,
        "doc_id bigint, n_words bigint, n_tokens bigint, log_probability double",
    )


class _Vocabulary:
    """An array-backed automaton over the pieces. State 0 is the empty string, and -1 is the dead state."""

    def __init__(self, pieces: Mapping[str, float]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)},
            key=_level_order_key,
        )
        states = {prefix: state for state, prefix in enumerate(["", *prefixes])}
        # Level order keeps the edges sorted, and edge i leads to state i + 1.
        edges = [
            states[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in prefixes
        ]
        self._edges = np.array([*edges, _NO_PIECE_SCORE])
        self.scores = np.array(
            [
                _encode_score(pieces[p]) if p in pieces else _NO_PIECE_SCORE
                for p in [*states, None]
            ]
        )
        self.byte_score = _encode_score(min(pieces.values(), default=0) - _BYTE_PENALTY)
        self.longest = max(map(len, pieces), default=0)

    def as_bytes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the byte-fallback score of each code point."""
        return self.byte_score * (
            1 + np.searchsorted(_UTF8_WIDTH_THRESHOLDS, code_points, "right")
        )

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        active = np.flatnonzero(states >= 0)
        next_states = np.full(len(states), -1)
        edge_keys = states[active] << _CODE_POINT_BITS | code_points[active]
        edge_indices = np.searchsorted(self._edges, edge_keys)
        next_states[active] = np.where(
            self._edges[edge_indices] == edge_keys, edge_indices + 1, -1
        )
        return next_states


def _level_order_key(prefix: str) -> tuple[int, str]:
    return len(prefix), prefix


def _encode_score(log_probability: float) -> int:
    return round(-log_probability * _COST_UNITS_PER_NAT) << _COUNT_BITS | 1


def _count(
    batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 8 << 20):
        words, row_indices = _split_words(batch["text"])
        encoded = words.dictionary_encode()
        costs, counts = _costs_and_counts(encoded.dictionary, vocabulary)[
            :, encoded.indices.to_numpy()
        ]
        sum_by_doc = partial(np.bincount, row_indices, minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": sum_by_doc(),
                "n_tokens": sum_by_doc(counts).astype(np.int64),
                "log_probability": 0.0 - sum_by_doc(costs) / _COST_UNITS_PER_NAT,
            }
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and the source row index of each."""
    word_lists = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(word_lists.flatten()).to_numpy()
    return (
        word_lists.flatten().filter(lengths > 0),
        word_lists.value_parent_indices().to_numpy()[lengths > 0],
    )


def _costs_and_counts(words: pa.Array, vocabulary: _Vocabulary) -> np.ndarray:
    """Return a (2, n) array with the cost and token count of the best segmentation of each distinct word."""
    order = pc.sort_indices(words).to_numpy()
    best = np.empty((2, len(words)), np.int64)
    is_long = pc.utf8_length(words).to_numpy()[order] > MAX_WORD_CHARACTERS
    best[:, order[~is_long]] = divmod(
        _terminal_scores(words.take(order[~is_long]), vocabulary), 1 << _COUNT_BITS
    )
    for index in order[is_long].tolist():
        best[:, index] = divmod(
            _score_long_word(words[index].as_py(), vocabulary), 1 << _LONG_COUNT_BITS
        )
    return best


def _score_long_word(word: str, vocabulary: _Vocabulary) -> int:
    """Return the best score of one word, using `_LONG_COUNT_BITS` for the count. The result may exceed 64 bits."""
    prefixed_word, forward = WORD_START + word, [0]
    for offset in range(0, len(prefixed_word), _CHUNK_CHARACTERS):
        size = min(_CHUNK_CHARACTERS, len(prefixed_word) - offset)
        # Pieces can cross the chunk boundary, so forward scores beyond it carry over to the next chunk.
        code_points = np.frombuffer(
            prefixed_word[offset : offset + size + vocabulary.longest].encode(
                "utf-32-le"
            ),
            "<i4",
        )
        forward += [math.inf] * (len(code_points) + 1 - len(forward))
        starts, ends, scores = _build_lattice_edges(code_points, size, vocabulary)
        columns = (
            column.tolist()
            for column in (starts, ends, *divmod(scores, 1 << _COUNT_BITS))
        )
        for start, end, cost, count in zip(*columns, strict=True):
            forward[end] = min(
                forward[end], forward[start] + (cost << _LONG_COUNT_BITS | count)
            )
        del forward[:size]
    return forward[0]


def _build_lattice_edges(
    code_points: np.ndarray, size: int, vocabulary: _Vocabulary
) -> np.ndarray:
    """Return start, end and score rows for the piece and byte-fallback edges starting before `size`, sorted by start."""
    starts = ends = np.arange(size)
    states = np.zeros(size, np.int64)
    edge_groups = [(starts, starts + 1, vocabulary.as_bytes(code_points[:size]))]
    while starts.size:
        states = vocabulary.step(states, code_points[ends])
        ends = ends + 1
        scores = vocabulary.scores[states]
        edge_groups.append(
            np.stack([starts, ends, scores])[:, scores != _NO_PIECE_SCORE]
        )
        can_extend = (states >= 0) & (ends < len(code_points))
        starts = starts[can_extend]
        ends = ends[can_extend]
        states = states[can_extend]
    edges = np.concatenate(edge_groups, axis=1)
    return edges[:, edges[0].argsort(kind="stable")]


def _terminal_scores(words: pa.Array, vocabulary: _Vocabulary) -> np.ndarray:
    """Return each word's best score. `words` must be sorted and distinct, so those sharing a trie node are adjacent."""
    joined_words = WORD_START + WORD_START.join(words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<i4")
    ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1)
    word_scores = np.empty(len(words), np.int64)

    # Unfinished words, with the position of their next character and their node on the current level.
    active = np.arange(len(words))
    cursors = np.append(0, ends)[:-1]
    nodes = np.zeros(len(words), np.int64)
    # Per node: the forward score and, for each level where a piece may have started, the match state and starting score.
    forward, matches = np.zeros(1, np.int64), []
    while active.size:
        is_new = (
            np.diff(nodes << _CODE_POINT_BITS | code_points[cursors], prepend=-1) != 0
        )
        parents, labels, nodes = (
            nodes[is_new],
            code_points[cursors[is_new]],
            np.cumsum(is_new) - 1,
        )
        matches.append((np.zeros_like(forward), forward))
        advanced = (
            (vocabulary.step(states[parents], labels), start_scores[parents])
            for states, start_scores in matches
        )
        matches = [
            (states, start_scores)
            for states, start_scores in advanced
            if states.max() >= 0
        ]
        forward = forward[parents] + vocabulary.as_bytes(labels)
        for states, start_scores in matches:
            forward = np.minimum(forward, start_scores + vocabulary.scores[states])
        has_next = cursors + 1 < ends[active]
        word_scores[active[~has_next]] = forward[nodes[~has_next]]
        active = active[has_next]
        cursors = cursors[has_next] + 1
        nodes = nodes[has_next]
    return word_scores
