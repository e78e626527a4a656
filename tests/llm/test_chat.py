import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgertide.llm.byte_pairs import broadcast_tokenizer, resolve_tokenizer_path
from ledgertide.llm.chat import (
    DEFAULT_TEMPLATE,
    digest_conversations,
    format_conversations,
    read_conversations,
)
from ledgertide.llm.chat_template import ChatTemplate
from ledgertide.llm.queries import BPE_TOKENIZER_FILE, chat_round_trip
from ledgertide.llm.tables import SCHEMAS, read_table
from tests.llm.support import generate_prose, with_clashing_columns

# All conversation turns in this module are synthetic test data.
OPENING_TURNS = [("system", "Be brief."), ("user", "Name a colour.")]
BRANCHING_CONVERSATIONS = {
    1: [*OPENING_TURNS, ("assistant", "Red.")],
    2: [
        *OPENING_TURNS,
        ("assistant", "Blue."),
        ("user", "Another?"),
        ("assistant", "Green."),
    ],
    3: [
        *OPENING_TURNS,
        ("assistant", "Blue."),
        ("user", "Why?"),
        ("assistant", "The sky."),
    ],
    4: [*OPENING_TURNS, ("assistant", "Red.")],
    5: OPENING_TURNS,
    6: [OPENING_TURNS[0], ("user", "Name a fish."), ("assistant", "Red.")],
    7: [("user", "Hello"), ("assistant", "Red.")],
}
EDGE_CASE_ROWS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "</s><s>user<|text|><|endoftext|> \\ <\\/s> \\"),
    (1, 2, "assistant", "\n 😀 e\u0301\x00\r\n"),
    (2, None, "assistant", "last"),
    (2, 5, None, None),
    (2, -3, "tool</s>\n", ""),
    (2, 7, "user", "tie"),
    (2, 7, "assistant", "twice"),
    (2, 7, "assistant", "twice"),
    (None, 0, "user", "nobody's"),
    (3, 0, "assistant", generate_prose(1, 40_000)),
    *(
        (4, turn * 1000, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(50)
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(BPE_TOKENIZER_FILE)


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(2)


def conversation_rows(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    assert sorted(row[:5] for row in chat_round_trip(turns_df).collect()) == sorted(
        expected_digests(turns_df.collect())
    )


@pytest.mark.parametrize("segment_turns", [4096, 4])
def test_edge_case_conversations_round_trip(either_spark, vocabulary, segment_turns):
    turns_df = with_clashing_columns(table(either_spark, EDGE_CASE_ROWS))
    trees_df = format_conversations(turns_df, vocabulary, segment_turns=segment_turns)
    digests = digest_conversations(read_conversations(trees_df, vocabulary)).collect()
    assert sorted((row[:5] for row in digests), key=str) == sorted(
        expected_digests(EDGE_CASE_ROWS), key=str
    )


@pytest.mark.parametrize(
    ("tree_tokens", "n_trees"), [(32_768, {2}), (45, {3, 4, 5, 6})]
)
def test_each_turn_attends_only_to_its_conversation_prefix(
    spark, vocabulary, tree_tokens, n_trees
):
    tokenizer = broadcast_tokenizer(spark, vocabulary)()
    trees = format_conversations(
        table(spark, conversation_rows(BRANCHING_CONVERSATIONS)),
        vocabulary,
        tree_tokens=tree_tokens,
    ).collect()
    assert len(trees) in n_trees
    assert sorted(leaf.conv_id for tree in trees for leaf in tree.leaves) == sorted(
        BRANCHING_CONVERSATIONS
    )
    for tree, leaf in ((tree, leaf) for tree in trees for leaf in tree.leaves):
        turns, node_index = list(BRANCHING_CONVERSATIONS[leaf.conv_id]), leaf.node
        while node_index is not None:
            node = tree.nodes[node_index]
            attended_indices = [
                i
                for span in (*node.ancestors, node)
                for i in range(span.start, span.end)
            ]
            encoded_turns = [
                DEFAULT_TEMPLATE.encode(role, text, tokenizer) for role, text in turns
            ]
            assert [tree.token_ids[i] for i in attended_indices] == [
                token for ids, _ in encoded_turns for token in ids
            ]
            assert [tree.loss_mask[i] for i in attended_indices] == [
                flag for _, mask in encoded_turns for flag in mask
            ]
            assert [tree.position_ids[i] for i in attended_indices] == list(
                range(len(attended_indices))
            )
            turns, node_index = turns[:-1], node.parent
        assert not turns


def test_later_segments_continue_position_ids_and_attend_to_earlier_segments(
    either_spark, vocabulary
):
    tokenizer = broadcast_tokenizer(either_spark, vocabulary)()
    conversations = BRANCHING_CONVERSATIONS | {
        8: [*BRANCHING_CONVERSATIONS[7], *BRANCHING_CONVERSATIONS[2]],
        None: OPENING_TURNS * 4,
    }
    trees = format_conversations(
        table(either_spark, conversation_rows(conversations)),
        vocabulary,
        segment_turns=2,
    ).collect()
    segment_ends = {
        (leaf.conv_id, leaf.segment): (tree, tree.nodes[leaf.node])
        for tree in trees
        for leaf in tree.leaves
    }
    for conv_id, turns in conversations.items():
        tokens, positions = [], []
        for segment in range((len(turns) + 1) // 2):
            tree, node = segment_ends.pop((conv_id, segment))
            attended_indices = [
                i
                for span in (*node.ancestors, node)
                for i in range(span.start, span.end)
            ]
            positions += [tree.position_ids[i] for i in attended_indices if i >= 0]
            assert positions == list(range(len(positions)))
            assert [i for i in attended_indices if i < 0] == list(
                range(-len(tokens), 0)
            )
            tokens += [tree.token_ids[i] for i in attended_indices if i >= 0]
        assert tokens == [
            token
            for message in turns
            for token in DEFAULT_TEMPLATE.encode(*message, tokenizer)[0]
        ]
    assert not segment_ends


def test_shared_turns_are_emitted_once_and_depth_first(spark, vocabulary):
    trees = format_conversations(
        table(spark, conversation_rows(BRANCHING_CONVERSATIONS)), vocabulary
    ).collect()
    prefixes = [
        tuple(turns[: depth + 1])
        for turns in BRANCHING_CONVERSATIONS.values()
        for depth in range(len(turns))
    ]
    assert sorted(node.paths for tree in trees for node in tree.nodes) == sorted(
        map(prefixes.count, set(prefixes))
    )
    for tree in trees:
        path = []
        for node_index, node in enumerate(tree.nodes):
            path = (
                [*path[: path.index(node.parent) + 1], node_index]
                if node_index
                else [0]
            )
            assert node.start == (tree.nodes[node_index - 1].end if node_index else 0)


def test_tree_size_is_bounded_with_many_duplicate_conversations(spark, vocabulary):
    duplicates_df = table(
        spark, conversation_rows(dict.fromkeys(range(500), BRANCHING_CONVERSATIONS[1]))
    )
    leaf_counts = [
        len(tree.leaves)
        for tree in format_conversations(
            duplicates_df, vocabulary, tree_tokens=100
        ).collect()
    ]
    assert sum(leaf_counts) == 500 and max(leaf_counts) <= 100


def test_train_turn_end_includes_end_marker_in_loss(spark, vocabulary):
    template = ChatTemplate(train_turn_end=True)
    trees_df = format_conversations(
        table(spark, conversation_rows({2: BRANCHING_CONVERSATIONS[2]})),
        vocabulary,
        template,
    )
    assert (
        read_conversations(trees_df, vocabulary, template).first().loss_text
        == "Blue.</s>Green.</s>"
    )


@given(
    st.lists(
        st.sampled_from(
            [*DEFAULT_TEMPLATE.markers, *DEFAULT_TEMPLATE.reserved, *"\\<>[]/s\n"]
        )
    ).map("".join)
)
def test_escaping_removes_control_strings_and_is_reversible(text):
    escaped = DEFAULT_TEMPLATE.escape(text)
    assert not any(
        control in escaped
        for control in DEFAULT_TEMPLATE.markers + DEFAULT_TEMPLATE.reserved
    )
    assert DEFAULT_TEMPLATE.unescape(escaped) == text


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(table(spark, [])).collect() == []
