"""Prove that all members of a large near-duplicate group match each other, without pairwise comparisons.

The *core* of a group of sets is the shingles present in most of them. If two sets are missing m and m' of its
c shingles and have e and e' extra, their intersection is at least c - m - m' and their union at most c + e + e'.
All sets for which (c - 2m) / (c + 2e) meets the threshold are therefore pairwise linked and form a *clique*.
This holds for any core, so a poor choice affects performance but not correctness.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.groups import with_group_aggregates
from ledgertide.llm.shingles import SimilarityRule
from ledgertide.llm.tables import CheckpointStore
from ledgertide.operators.skew import join_lookup


def find_cliques(
    sets: DataFrame,
    anchor_groups: DataFrame,
    rule: SimilarityRule,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Return doc_id, copies and `clique` for the `sets` close to the core of one of `anchor_groups` (anchor, members).

    Each set is compared with one core: that of the largest group whose core contains its anchor. A
    near-duplicate that is missing the group's anchor shingle can therefore still join its clique.
    """
    postings = join_lookup(
        sets.select("anchor", "shingles"),
        anchor_groups,
        ["anchor"],
        at_most=anchor_groups.count(),
    )
    postings = postings.select(
        F.col("anchor").alias("clique"),
        "members",
        F.explode("shingles").alias("shingle"),
    )
    core_shingles = checkpoints.store(
        postings.groupBy("clique", "members", "shingle")
        .count()
        .where("2 * count > members")
    )
    largest_clique = F.max_by("clique", F.struct("members", "clique")).alias("clique")
    clique_by_anchor = core_shingles.groupBy(F.col("shingle").alias("anchor")).agg(
        largest_clique
    )
    cores = core_shingles.groupBy("clique").agg(F.collect_list("shingle").alias("core"))

    n_core_shingles = core_shingles.count()
    assigned_sets = join_lookup(
        sets, clique_by_anchor, ["anchor"], at_most=n_core_shingles
    )
    sets_with_core = join_lookup(
        assigned_sets, cores, ["clique"], at_most=n_core_shingles
    )
    core_size = F.size("core").cast("bigint")
    overlap = F.size(F.array_intersect("shingles", "core"))
    n_missing = core_size - overlap
    n_extra = F.col("n_shingles") - overlap
    meets_threshold = 100 * (core_size - 2 * n_missing) >= rule.percent * (
        core_size + 2 * n_extra
    )
    return checkpoints.store(
        sets_with_core.where(meets_threshold).select("doc_id", "copies", "clique")
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return each member's `partners` (in-clique match count, including copies) and `root` (the clique's minimum id)."""
    totals = with_group_aggregates(
        cliques, ["clique"], "doc_id", everyone=F.sum("copies"), root=F.min("doc_id")
    )
    return totals.select(
        "doc_id", (F.col("everyone") - F.col("copies")).alias("partners"), "root"
    )
