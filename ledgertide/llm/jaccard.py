"""Exact Jaccard similarity self-join of documents on their word n-grams, using prefix filtering.

With shingles sorted rarest first, two similar sets must share one of their first few shingles,
called the prefix. The join prunes the corpus in stages, none of which drops a matching pair (a link):

1. Group documents with identical sets into equivalence classes, and keep one representative of each.
2. Prune sets whose entire prefix consists of shingles unique to them. This removes most of a corpus.
3. Sort the remaining sets' shingles by frequency, and group similar sets into blocks.
4. Where near-duplicates exceed one block, group those that are provably pairwise similar into a clique.
5. Join on prefix shingles to find the blocks outside each set's clique that contain candidates. The set is
   sent to each block once, regardless of the candidate count, so no group is ever expanded into pairs.
6. For each pair of blocks (a tile), apply the length, positional and suffix filters and verify the remainder.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.batches import release_memory
from ledgertide.llm.components import find_connected_components
from ledgertide.llm.groups import (
    join_with_auto_broadcast,
    deduplicate_by_id,
    with_group_aggregates,
)
from ledgertide.llm.jaccard_cliques import clique_links, find_cliques
from ledgertide.llm.jaccard_tiles import LINK_SCHEMA, link_tile
from ledgertide.llm.shingles import (
    SimilarityRule,
    profile_documents,
    find_repeated_witnesses,
    build_shingle_sets,
)
from ledgertide.llm.tables import CheckpointStore

# Fixed overhead added to each set's shingle count, so the block weight also bounds the number of sets per block.
_SET_WEIGHT = 1500
_LARGE_TILE_BYTES = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame, ngram: int = 5, percent: int = 80, block_weight: int = 1_000_000
) -> DataFrame:
    """Link the `docs` (doc_id, text) whose shingle sets have a Jaccard similarity of at least `percent`.

    Returns one row per document: doc_id, n_shingles, `component_id` (minimum doc_id in its connected component),
    `class_id` (minimum doc_id with an identical set) and `n_links` (number of other documents it matches).

    Text is split on ASCII whitespace, with A-Z lowercased; fewer than `ngram` words produce one shingle.
    Null or blank text has no shingles or links. Long texts are not truncated, and the threshold is
    inclusive. Rows with a null id are dropped, and duplicate ids keep the greatest text. Other columns
    are ignored, and empty input gives empty output. `block_weight` only affects task size.
    """
    rule = SimilarityRule(ngram, percent)
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    with CheckpointStore(docs.sparkSession) as checkpoints:
        members, candidates = _build_equivalence_classes(texts, rule, checkpoints)
        sets = checkpoints.store(
            build_shingle_sets(
                join_with_auto_broadcast(texts, candidates, ["doc_id"], "left_semi"),
                rule,
            )
        )
        ordered = checkpoints.store(
            _sort_shingles_by_frequency(sets, candidates, rule, checkpoints)
        )
        cliques = find_cliques(
            ordered,
            checkpoints.store(_find_large_anchor_groups(ordered, block_weight)),
            rule,
            checkpoints,
        )
        blocks = checkpoints.store(_assign_blocks(ordered, cliques, block_weight))
        links = checkpoints.store(
            _find_links_by_tile(ordered, blocks, rule).unionByName(
                clique_links(cliques)
            )
        )
        roots = find_connected_components(links.select("doc_id", "root"), checkpoints)

        match_counts = links.groupBy(F.col("doc_id").alias("class_id")).agg(
            F.sum("partners").alias("partners")
        )
        linked_classes = checkpoints.store(
            match_counts.join(
                roots.withColumnRenamed("node", "class_id"), "class_id", "left"
            )
        )
        groups = join_with_auto_broadcast(
            members, linked_classes, ["class_id"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "class_id").alias("component_id"),
            "class_id",
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
        return checkpoints.keep(groups)


def deduplicate_by_component(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row of `docs` with the minimum doc_id for each component in `groups`, preserving all columns."""
    duplicate_ids = groups.where("doc_id <> component_id").select("doc_id")
    rows = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    return join_with_auto_broadcast(
        rows, duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def _build_equivalence_classes(
    texts: DataFrame, rule: SimilarityRule, checkpoints: CheckpointStore
) -> tuple[DataFrame, DataFrame]:
    """Return every document with its class, and the representatives of classes that may match another class."""
    with CheckpointStore(texts.sparkSession) as temp_checkpoints:
        profiles = temp_checkpoints.store(profile_documents(texts, rule))
        size = F.col("n_shingles")
        # Each text without words gets its own class.
        class_key = F.struct(
            "fingerprint", F.when(size == 0, F.col("doc_id")).alias("alone")
        ).alias("identity")
        keyed_docs = profiles.select(
            "doc_id", size, class_key, F.size("witnesses").alias("n_witnesses")
        )
        members = with_group_aggregates(
            keyed_docs,
            ["identity"],
            "doc_id",
            class_id=F.min("doc_id"),
            copies=F.count("*"),
        )
        members = checkpoints.store(members.drop("identity"))

        repeated_witnesses = (
            find_repeated_witnesses(texts, profiles, rule)
            .groupBy("doc_id", "frequency")
            .count()
        )
        n_shared = F.sum(
            F.when(F.col("frequency") > F.col("copies"), F.col("count")).otherwise(0)
        )
        representatives = members.where("doc_id = class_id").join(
            repeated_witnesses, "doc_id", "left"
        )
        unique_counts = representatives.groupBy("doc_id", size, "copies").agg(
            (F.max("n_witnesses") - n_shared).alias("own")
        )
        is_candidate = (size > 0) & (size - F.col("own") >= rule.least_overlap(size))
        return members, checkpoints.store(unique_counts.where(is_candidate).drop("own"))


def _sort_shingles_by_frequency(
    sets: DataFrame,
    sizes: DataFrame,
    rule: SimilarityRule,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Sort each set's shared `shingles` by ascending `frequencies`, and compute its prefix length.

    Shingles unique to a set are omitted. They would sort first, so each one shortens the prefix by one.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared_shingles = checkpoints.store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    entries = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))
    # Adaptive query execution splits the partitions skewed by frequent shingles.
    ordered = (
        postings.join(shared_shingles, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(entries.alias("entries"))
    )
    prefix_length = F.size("entries") - rule.least_overlap(F.col("n_shingles")) + 1
    candidates = ordered.join(sizes, "doc_id").where(prefix_length > 0)
    return candidates.select(
        *sizes.columns,
        prefix_length.alias("prefix_length"),
        _anchor_shingle(F.col("entries")).alias("anchor"),
        F.col("entries.shingle").alias("shingles"),
        F.col("entries.frequency").alias("frequencies"),
    )


def _anchor_shingle(entries: Column) -> Column:
    """Return the minimum shingle of near-median frequency. Near-duplicates usually share this key; others rarely do."""
    median = F.get(entries, F.shiftright(F.size(entries), 1))["frequency"]
    near_median = F.filter(
        entries,
        lambda entry: (2 * entry["frequency"] > median)
        & (entry["frequency"] < 2 * median),
    )
    return F.array_min(near_median["shingle"])


def _total_set_weight() -> Column:
    return F.sum(F.col("n_shingles") + _SET_WEIGHT)


def _find_large_anchor_groups(ordered: DataFrame, block_weight: int) -> DataFrame:
    """Return the anchors whose sets exceed one block, with the set count as `members`."""
    anchor_groups = ordered.groupBy("anchor").agg(
        F.count("*").alias("members"), _total_set_weight().alias("weight")
    )
    return anchor_groups.where(F.col("weight") > block_weight).drop("weight")


def _assign_blocks(
    ordered: DataFrame, cliques: DataFrame, block_weight: int
) -> DataFrame:
    """Hash-partition each clique, and each anchor's remaining sets, into blocks of about `block_weight`.

    Any partitioning that separates each clique from all other sets produces the same links.
    """
    group_key = F.struct(
        "clique", F.when(F.isnull("clique"), F.col("anchor")).alias("anchor")
    ).alias("family")
    keyed_sets = ordered.join(cliques, "doc_id", "left").select(
        "doc_id", "n_shingles", "clique", group_key
    )
    weighted_sets = with_group_aggregates(
        keyed_sets, ["family"], "doc_id", weight=_total_set_weight()
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("weight") / block_weight))
    # xxhash64 skips nulls and clique ids are anchor values, so hash a null flag to avoid collisions.
    return weighted_sets.select(
        "doc_id",
        "clique",
        F.xxhash64(F.isnull("clique"), "family", bucket).alias("block"),
    )


def _find_links_by_tile(
    ordered: DataFrame, blocks: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find links per tile. Two sets are compared only in the tile of their two blocks, so no pair is verified twice."""
    sets = join_with_auto_broadcast(ordered.drop("anchor"), blocks, ["doc_id"])
    tile_keys = {"low": F.least("block", "host"), "high": F.greatest("block", "host")}
    tiles = (
        sets.join(_find_candidate_blocks(sets, rule), "doc_id")
        .withColumns(tile_keys)
        .drop("host", "clique")
        .groupBy("low", "high")
    )
    return tiles.applyInArrow(
        lambda key, tile: _verify_tile(tile, key[0] == key[1], rule.percent),
        LINK_SCHEMA,
    )


def _verify_tile(tile: pa.Table, is_self_join: bool, percent: int) -> pa.Table:
    links = link_tile(tile, is_self_join, percent)
    if tile.get_total_buffer_size() > _LARGE_TILE_BYTES:
        release_memory()
    return links


def _find_candidate_blocks(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Pair each doc_id with every `host` block outside its clique that contains a candidate match.

    The length and positional filters are applied early here, using each block's most permissive bounds.
    """
    size = F.col("n_shingles")
    prefix = F.slice("shingles", 1, F.col("prefix_length").cast("int"))
    # Wrap the clique in a struct to make the join key null-safe.
    clique_key = F.struct("clique").alias("party")
    n_shared = F.size("shingles").cast("bigint").alias("held")
    entries = F.posexplode(prefix).alias("place", "shingle")
    prefixes = sets.select("*", n_shared).select(
        "doc_id", "block", "clique", clique_key, size, "held", entries
    )
    n_remaining = F.col("held") - F.col("place")
    block_stats = prefixes.groupBy(
        "shingle", F.col("block").alias("host"), F.col("clique").alias("host_clique")
    )
    block_stats = block_stats.agg(
        F.min(size).alias("shortest"),
        F.max(size).alias("longest"),
        F.max(n_remaining).alias("most_left"),
    )
    candidates = block_stats.join(
        prefixes.select("shingle", "party").distinct(), "shingle"
    )
    candidates = candidates.where("coalesce(party.clique <> host_clique, true)")
    length_filter = (F.col("longest") >= rule.least_overlap(size)) & (
        size >= rule.least_overlap(F.col("shortest"))
    )
    # Two sets can only overlap from their rarest common shingle onwards.
    position_filter = (
        F.least(n_remaining, "most_left") * (100 + rule.percent)
        >= (size + F.col("shortest")) * rule.percent
    )
    return (
        prefixes.join(candidates, ["shingle", "party"])
        .where(length_filter & position_filter)
        .select("doc_id", "host")
        .distinct()
    )
