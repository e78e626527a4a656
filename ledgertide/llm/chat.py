"""Format conversations as prefix trees, so that shared turns are trained on only once.

Sorting conversations by their turns puts them in depth-first order, so each adds only the turns after
its common prefix with the previous one. Conversations are assigned to tasks using hashes of their turns,
so that the text itself is shuffled only once.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgertide.llm.batches import split_batches
from ledgertide.llm.byte_pairs import BytePairTokenizer, broadcast_tokenizer
from ledgertide.llm.chat_template import ChatTemplate
from ledgertide.llm.groups import (
    join_with_auto_broadcast,
    get_shuffle_partitions,
    with_group_aggregates,
)
from ledgertide.llm.tables import CheckpointStore
from ledgertide.llm.words import text_or_empty
from ledgertide.operators.skew import Running, with_preceding

DEFAULT_TEMPLATE = ChatTemplate()

_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<bigint>, loss_mask array<boolean>,
    nodes array<struct<start int, end int, parent int, paths int, ancestors array<struct<start bigint, end int>>>>,
    leaves array<struct<conv_id bigint, segment bigint, is_whole boolean, node int>>
"""
_SEGMENT_SCHEMA = (
    "conv_id bigint, segment bigint, is_whole boolean, turns array<struct<role string, text string>>, "
    "formatted string, loss_text string"
)
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_TURN_SIZE_SCHEMA = "conv_id bigint, segment bigint, size bigint"
_ROWS_PER_BATCH = 64
# Groups of up to this many conversations with the same first turn are never split across tasks.
_SMALL_PREFIX_GROUP_SIZE = 256


def format_conversations(
    turns: DataFrame,
    tokenizer_path: Path,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    tree_tokens: int = 32_768,
    segment_turns: int = 4096,
) -> DataFrame:
    """Convert `turns` (conv_id, turn, role, text) into one training sequence per prefix tree.

    `token_ids`, `position_ids` and `loss_mask` are parallel arrays; a position id counts the preceding tokens on
    its own path. Each entry in `nodes` is one turn: its tokens in [`start`, `end`) attend causally to each
    other and to the intervals in `ancestors`, and `paths` counts the conversations that share it. `leaves`
    holds the last node of each conversation.

    A new tree starts when adding a conversation would exceed `tree_tokens`, and a hot prefix is split across tasks.
    Nothing is truncated: a longer conversation gets its own tree, and every `segment_turns` turns it continues as
    a new `segment` in a separate tree. Position ids there continue from the earlier segments, whose tokens appear
    in `ancestors` as negative indices: the concatenated paths to the conversation's earlier leaves, with
    the last token at -1. Shorter conversations are marked `is_whole`.

    A null role or text is treated as empty, null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept. Rows with a null conv_id form one conversation. Other columns are ignored, and empty
    input produces no trees.
    """
    load = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    df = _assign_segments(
        turns, segment_turns, partial(_count_turn_tokens, load=load, template=template)
    )
    routed = join_with_auto_broadcast(
        df, _route_shared_prefixes(df.where("key.segment = 0")), ["key"], "left"
    )
    routed = routed.withColumn(
        "route", F.coalesce("route", F.xxhash64("key"))
    ).repartition("route")
    grouped = routed.groupBy("route", "key", "offset").agg(
        F.sort_array(F.collect_list("said")).alias("said")
    )
    paths = grouped.withColumn(
        "path", F.transform("said", _turn_hash)
    ).sortWithinPartitions("offset", "path", "key")
    is_whole = ((F.col("key.segment") == 0) & (F.size("said") < segment_turns)).alias(
        "is_whole"
    )
    turn_columns = F.col("said.role").alias("roles"), F.col("said.text").alias("texts")
    ordered = paths.select("key.*", is_whole, "offset", *turn_columns)
    return _map_rows(
        ordered,
        partial(
            _build_prefix_trees, load=load, template=template, tree_tokens=tree_tokens
        ),
        _TREE_SCHEMA,
    )


def read_conversations(
    trees: DataFrame, tokenizer_path: Path, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Decode each root-to-leaf path into a row with `turns`, `formatted`, and the unescaped `loss_text`."""
    decode = partial(
        _decode_tree_paths,
        load=broadcast_tokenizer(trees.sparkSession, tokenizer_path),
        template=template,
    )
    return _map_rows(
        trees.select("token_ids", "loss_mask", "nodes", "leaves"),
        decode,
        _SEGMENT_SCHEMA,
    )


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests to audit `read_conversations` output against its source.

    `turns_sha256` covers each role and text followed by a newline. Whole conversations are hashed before the
    shuffle. Only the segments of longer ones have their text shuffled, and they are streamed rather than collected.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = {"turns": F.concat_ws("", lines), "loss": F.col("loss_text")}
    is_whole = F.col("is_whole")
    digest_inputs = segments.select(
        "conv_id",
        "segment",
        F.size("turns").alias("n_turns"),
        *(
            F.when(is_whole, F.sha2(text, 256)).alias(f"{name}_sha256")
            for name, text in texts.items()
        ),
        *(
            F.when(~is_whole, text).alias(f"{name}_text")
            for name, text in texts.items()
        ),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
    )
    return _map_rows(
        digest_inputs.repartition("conv_id").sortWithinPartitions("conv_id", "segment"),
        _compute_digests,
        _DIGEST_SCHEMA,
    )


class _PrefixTree:
    """A prefix tree built in depth-first order. `offset` is the number of tokens in earlier segments."""

    def __init__(self, offset: int = 0):
        self.size, self.offset = 0, offset
        self.leaves: list[dict] = []
        self._nodes: list[dict] = []
        self._tokens: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._last_path: list[int] = []

    def add(
        self,
        leaf: dict,
        prefix_length: int,
        encoded_turns: list[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        """Add a conversation that shares its first `prefix_length` turns with the previously added one."""
        path = self._last_path[:prefix_length]
        prior_spans = [{"start": -self.offset, "end": 0}] if self.offset else []
        for ids, mask in encoded_turns[prefix_length:]:
            parent = path[-1] if path else None
            ancestors = prior_spans if parent is None else _visible(self._nodes[parent])
            position = sum(span["end"] - span["start"] for span in ancestors)
            path.append(len(self._nodes))
            span = {"start": self.size, "end": self.size + len(ids)}
            self._nodes.append(
                span | {"parent": parent, "paths": 0, "ancestors": ancestors}
            )
            self._tokens.append(
                (ids, np.arange(position, position + len(ids), dtype=np.int64), mask)
            )
            self.size += len(ids)
        for node_index in path:
            self._nodes[node_index]["paths"] += 1
        self.leaves.append(leaf | {"node": path[-1]})
        self._last_path = path

    def as_row(self) -> dict:
        token_ids, position_ids, loss_mask = map(
            np.concatenate, zip(*self._tokens, strict=True)
        )
        tokens = {
            "token_ids": token_ids,
            "position_ids": position_ids,
            "loss_mask": loss_mask,
        }
        return tokens | {"nodes": self._nodes, "leaves": self.leaves}


def _visible(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *prior_spans, last_span = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last_span["end"] == node["start"]:
        return [*prior_spans, {"start": last_span["start"], "end": node["end"]}]
    return [*prior_spans, last_span, {"start": node["start"], "end": node["end"]}]


def _assign_segments(
    turns: DataFrame, segment_turns: int, count_tokens: Callable
) -> DataFrame:
    """Return each turn as a `said` struct, with its segment's `key` and token `offset`.

    Turns are ranked and their tokens counted only if some conversation spans multiple segments.
    """
    sort_keys = F.col("turn").isNull().alias("is_last"), F.coalesce(
        "turn", F.lit(0)
    ).alias("turn")
    turn_struct = F.struct(
        *sort_keys, text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    df = turns.select(F.col("conv_id").cast("bigint"), turn_struct.alias("said"))
    long_conversations = (
        df.groupBy("conv_id").count().where(F.col("count") > segment_turns)
    )
    if long_conversations.isEmpty():
        return df.select(_segment_key(F.lit(0)), "said", F.lit(0).alias("offset"))
    df = with_preceding(df, ["conv_id"], ["said"], {"before": Running.sum(F.lit(1))})
    df = df.select(
        _segment_key(F.expr(f"coalesce(before, 0) div {segment_turns}")), "said"
    )
    non_final_segments = F.explode(
        F.expr(f"sequence(0, (count - 1) div {segment_turns} - 1)")
    )
    non_final_keys = long_conversations.withColumn(
        "segment", non_final_segments
    ).select(_segment_key(F.col("segment")))
    return join_with_auto_broadcast(
        df, _compute_segment_offsets(df, non_final_keys, count_tokens), ["key"], "left"
    ).fillna(0, "offset")


def _segment_key(segment: Column) -> Column:
    return F.struct("conv_id", segment.cast("bigint").alias("segment")).alias("key")


def _compute_segment_offsets(
    df: DataFrame, non_final_keys: DataFrame, count_tokens: Callable
) -> DataFrame:
    """Compute the token offset, within its conversation, of the segment following each key in `non_final_keys`."""
    with CheckpointStore(df.sparkSession) as checkpoints:
        turns = join_with_auto_broadcast(
            df, checkpoints.store(non_final_keys), ["key"]
        ).select("key.*", "said.role", "said.text")
        totals = (
            _map_rows(turns, count_tokens, _TURN_SIZE_SCHEMA)
            .groupBy("conv_id", "segment")
            .agg(F.sum("size").alias("size"))
        )
        offset = F.sum("size").over(Window.partitionBy("conv_id").orderBy("segment"))
        return checkpoints.keep(
            totals.select(_segment_key(F.col("segment") + 1), offset.alias("offset"))
        )


def _route_shared_prefixes(df: DataFrame) -> DataFrame:
    """Assign a `route` (partition key) to each `key` with a shared first turn, range-partitioning large groups by path."""
    hashed_turns = F.sort_array(
        F.collect_list(
            F.struct(
                "said.is_last", "said.turn", _turn_hash(F.col("said")).alias("hash")
            )
        )
    )
    with CheckpointStore(df.sparkSession) as checkpoints:
        paths = checkpoints.store(
            df.groupBy("key").agg(hashed_turns["hash"].alias("path"))
        )
        prefix_groups = with_group_aggregates(
            paths.withColumn("root", F.col("path")[0]),
            ["root"],
            "key",
            size=F.count("*"),
        )
        partitioned = prefix_groups.where("size > 1").repartitionByRange(
            get_shuffle_partitions(df.sparkSession), "path", "key"
        )
        partition_id = F.when(
            F.col("size") > _SMALL_PREFIX_GROUP_SIZE, F.spark_partition_id()
        )
        return checkpoints.keep(
            partitioned.select("key", F.xxhash64("root", partition_id).alias("route"))
        )


def _turn_hash(said: Column) -> Column:
    return F.xxhash64(said["role"], said["text"])


def _map_rows(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields individual rows instead of batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, indexed_rows in groupby(
            enumerate(map_fn(split_batches(batches))),
            lambda pair: pair[0] // _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(
                [row for _, row in indexed_rows], arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _count_turn_tokens(
    batches: Iterator[pa.RecordBatch],
    load: Callable[[], BytePairTokenizer],
    template: ChatTemplate,
) -> Iterator[dict]:
    tokenizer = load()
    for turn in _rows(batches):
        ids, _ = template.encode(turn.pop("role"), turn.pop("text"), tokenizer)
        yield turn | {"size": len(ids)}


def _build_prefix_trees(
    batches: Iterator[pa.RecordBatch],
    load: Callable[[], BytePairTokenizer],
    template: ChatTemplate,
    tree_tokens: int,
) -> Iterator[dict]:
    tokenizer = load()
    tree = _PrefixTree()
    prev_turns = []
    encoded_turns = []
    for leaf in _rows(batches):
        turns, prefix_length = (
            list(zip(leaf.pop("roles"), leaf.pop("texts"), strict=True)),
            0,
        )
        while (
            prefix_length < min(len(turns), len(prev_turns))
            and turns[prefix_length] == prev_turns[prefix_length]
        ):
            prefix_length += 1
        encoded_turns[prefix_length:] = [
            template.encode(role, text, tokenizer)
            for role, text in turns[prefix_length:]
        ]
        num_new_tokens = sum(len(ids) for ids, _ in encoded_turns[prefix_length:])
        # Duplicate conversations add no tokens, so the leaf count needs its own limit.
        is_full = (
            num_new_tokens > 0 and tree.size + num_new_tokens > tree_tokens
        ) or len(tree.leaves) >= tree_tokens
        # Identical turns with different preceding context must not share a node.
        if (
            (offset := leaf.pop("offset"))
            or tree.offset
            or is_full
            or not prefix_length
        ):
            if tree.leaves:
                yield tree.as_row()
            tree, prefix_length = _PrefixTree(offset), 0
        tree.add(leaf, prefix_length, encoded_turns)
        prev_turns = turns
    if tree.leaves:
        yield tree.as_row()


def _decode_tree_paths(
    batches: Iterator[pa.RecordBatch],
    load: Callable[[], BytePairTokenizer],
    template: ChatTemplate,
) -> Iterator[dict]:
    tokenizer = load()
    for token_ids, loss_mask, nodes, leaves in (
        tree for batch in batches for tree in zip(*batch.columns, strict=True)
    ):
        ids = token_ids.values.to_numpy()
        mask = loss_mask.values.to_numpy(zero_copy_only=False)
        for leaf in leaves.as_py():
            spans = _visible(nodes[leaf["node"]].as_py())
            path_indices = np.concatenate(
                [np.arange(max(0, span["start"]), span["end"]) for span in spans]
            )
            formatted = template.decode(ids[path_indices], tokenizer)
            loss_text = template.unescape(
                template.decode(ids[path_indices[mask[path_indices]]], tokenizer)
            )
            yield leaf | {
                "turns": list(template.parse(formatted)),
                "formatted": formatted,
                "loss_text": loss_text,
            }


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, segments in groupby(_rows(batches), lambda row: row["conv_id"]):
        sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for segment in segments:
            sizes = {name: size + segment[name] for name, size in sizes.items()}
            for name, hasher in hashers.items():
                hasher.update((segment[f"{name}_text"] or "").encode())
        digests = {
            f"{name}_sha256": segment[f"{name}_sha256"] or hashers[name].hexdigest()
            for name in hashers
        }
        yield {"conv_id": conv_id} | sizes | digests
