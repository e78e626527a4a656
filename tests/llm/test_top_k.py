import numpy as np
import pytest

from ledgertide.llm.tables import SCHEMAS
from ledgertide.llm.top_k import SortedLists, quantize, top_k
from tests.llm.support import with_clashing_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").coalesce(
        2
    )


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        dot_products = (
            (vec_id, sum(map(int.__mul__, query, vector)))
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-score, vec_id) for vec_id, score in dot_products if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(("spread", "block_rows"), [(2, 8192), (2, 25), (500, 100)])
def test_top_k_matches_brute_force_including_ties(spark, spread, block_rows):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (600, 6))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -300))
    vectors_df = with_clashing_columns(make_vectors_df(spark, rows))
    actual = top_k(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, block_rows
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force(rows[::20], rows, 10))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, []),
        (3, [1, 1, 7]),
        (4, [2**31, 1]),
        (5, [2**31, 2]),
        (6, [0, 0]),
        (7, [5]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            (1, [3, -4]),
            (7, [4]),
            (8, None),
            (9, [1, None]),
            (None, [9, 9]),
        ],
    )
    assert sorted(map(tuple, top_k(vectors_df, vectors_df).collect())) == sorted(
        brute_force(valid_rows, valid_rows, 10)
    )


def test_score_saturates_on_int64_overflow(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)]), (4, [1])]
    )
    scores = top_k(vectors_df.where("vec_id = 1"), vectors_df).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in scores] == [
        (2, 2**63 - 1),
        (4, 2**62),
        (3, 1 - 2**63),
    ]


def test_only_finite_embeddings_are_quantized(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [float("-inf"), None],
    ]
    rows = list(enumerate([[0.5, -0.0001, 0.0], [], [3e38], *invalid_embeddings]))
    quantized = quantize(spark.createDataFrame(rows, SCHEMAS["embeddings"]))
    assert dict(quantized.collect()) == {0: [512, -1, 0], 1: [], 2: [2**63 - 1]}


def test_scan_stops_early_when_unseen_vectors_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-10, 10, (3000, 4))
    vectors[[5, 77]] = [[900, -900, 900, 900], [800, -800, 800, 800]]
    ((_, candidates, n_unread),) = SortedLists(vectors).contenders(
        np.array([[1, -2, 3, 4]]), 2
    )
    assert candidates.tolist() == [5, 77] and n_unread > 900


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )
