import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgertide.llm.byte_pairs import broadcast_tokenizer, resolve_tokenizer_path
from ledgertide.llm.packing import (
    assemble_sequences,
    tokenize_and_split_documents,
    pack_pieces,
    plan_sequences,
)
from ledgertide.llm.queries import BPE_TOKENIZER_FILE, packed_pieces
from ledgertide.llm.tables import read_table
from tests.llm.support import documents, generate_prose, with_clashing_columns


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BPE_TOKENIZER_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(spark):
    return broadcast_tokenizer(spark, resolve_tokenizer_path(BPE_TOKENIZER_FILE))()


def expected_pieces(rows, encode, capacity):
    for doc_id, text, *_ in rows:
        token_ids = [*encode(text), 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(0, end - capacity) : end]
            yield doc_id, piece_index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def filled_lengths(pieces):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


def test_packs_sample_losslessly_with_high_utilization(spark, sample_dir, plain_ids):
    packed_rows = packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(
        read_table(spark, sample_dir, "documents").collect(), plain_ids, 1024
    )
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    lengths = filled_lengths(packed_rows)
    assert max(lengths) <= 1024 and len(lengths) <= 1.005 * sum(lengths) / 1024


def test_packs_edge_case_documents_losslessly(spark, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a <|endoftext|> 😀"),
    ]
    rows += [
        (5, generate_prose(1, 90_000)),
        *((10 + count, " a" * count) for count in (14, 15, 16, 31, 32)),
    ]
    rows += [(100 + index, "one two") for index in range(200)]
    pieces_df = tokenize_and_split_documents(
        with_clashing_columns(documents(spark, rows)),
        resolve_tokenizer_path(BPE_TOKENIZER_FILE),
        16,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 16)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in packed_rows) == Counter(
        expected_pieces(rows, plain_ids, 16)
    )
    assert max(filled_lengths(packed_rows)) == 16
    for piece in packed_rows:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.serial == "extra"
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@given(st.lists(st.integers(1, 20), max_size=30))
def test_plan_maximizes_fill_of_each_sequence_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for combination, n_sequences in plan_sequences(Counter(lengths), 20):
        for _ in range(n_sequences):
            subset_sums = {0}
            for length in remaining.elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 20
                }
            assert (
                sum(Counter(combination).elements()) == max(subset_sums)
                and Counter(combination) <= remaining
            )
            remaining -= combination
    assert not remaining


def test_plan_size_is_bounded_for_billions_of_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**9) // length for length in range(1, 257)}
    assert len(list(plan_sequences(counts, 256))) < 3 * 256


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from([*" \n\x85\x1c\u00a0", "  ", "'s", "'LL", "<|endoftext|>"])
    ).map("".join)
)
def test_fast_tokenizer_matches_reference_tokenizer(tokenizer, plain_ids, text):
    assert tokenizer.encode(text).tolist() == plain_ids(text)
    assert tokenizer.decode(plain_ids(text)) == text


def test_tokenizer_round_trips_long_whitespace_run(tokenizer):
    text = " " * 1_100_000 + "a"
    assert tokenizer.decode(tokenizer.encode(text).tolist()) == text


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(spark, resolve_tokenizer_path("word_bpe_49k.json"))


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (5,), (17,), (None,)], "length bigint"), 16
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split_documents(
                documents(spark, []), resolve_tokenizer_path(BPE_TOKENIZER_FILE)
            )
        ).collect()
        == []
    )
