import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgertide.llm import jaccard
from ledgertide.llm.components import find_connected_components
from ledgertide.llm.jaccard import find_near_duplicate_groups
from ledgertide.llm.jaccard_tiles import link_tile
from ledgertide.llm.tables import CheckpointStore
from tests.llm.support import (
    documents,
    generate_prose,
    split_words,
    with_clashing_columns,
)
from tests.support.runs import FORCE_PARTITIONING_SETTINGS, create_session

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingles(text, ngram):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + ngram])
        for start in range(max(1, len(words) - ngram + 1))
        if words
    }


def build_similarity_graph(shingle_sets, percent):
    return {
        doc_id: {
            other_id
            for other_id, b in shingle_sets.items()
            if other_id != doc_id and a and 100 * len(a & b) >= percent * len(a | b)
        }
        for doc_id, a in shingle_sets.items()
    }


def min_reachable_id(start, graph):
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {neighbor for node in frontier for neighbor in graph[node]} - visited
    return min(visited)


def brute_force(texts, ngram, percent):
    shingle_sets = {
        doc_id: build_shingles(text, ngram) for doc_id, text in texts.items()
    }
    graph = build_similarity_graph(shingle_sets, percent)
    exact_graph = build_similarity_graph(shingle_sets, 100)
    return sorted(
        (
            n,
            len(shingle_sets[n]),
            min_reachable_id(n, graph),
            min({n} | exact_graph[n]),
            len(graph[n]),
        )
        for n in shingle_sets
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            "xyz", k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_edge_case_corpus():
    texts = [
        None,
        "",
        " \n\t",
        "",
        "one",
        "ONE ",
        "one two",
        "One\vTwo",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a a a a a a a",
    ]
    numbers = list(map(str, range(40)))
    texts += [" ".join(numbers[:length]) for length in (10, 11, 12, 14, 20, 22, 24)]
    texts += [
        apply_random_edits(generate_prose("family"), seed, seed % 5)
        for seed in range(90)
    ]
    texts += [
        f"{generate_prose('passage', 70)} {generate_prose(seed, seed)}"
        for seed in range(30)
    ]
    texts += [generate_prose("copy")] * 40 + [
        generate_prose("long", 30_000),
        apply_random_edits(generate_prose("long", 30_000), 1, 200),
        generate_prose("drift"),
    ]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 1))
    return dict(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize(
    ("ngram", "percent", "block_weight"),
    [(3, 90, 20_000), (5, 80, 10**6), (1, 50, 50_000)],
)
def test_groups_match_brute_force(spark, ngram, percent, block_weight):
    texts = make_edge_case_corpus()
    groups = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, texts.items())),
        ngram,
        percent,
        block_weight,
    )
    assert sorted(map(tuple, groups.collect())) == brute_force(texts, ngram, percent)


@pytest.mark.parametrize(("ngram", "percent"), [(3, 90), (5, 80)])
def test_cliques_preserve_links_to_other_cliques_and_near_duplicates(
    spark, ngram, percent
):
    base_text = generate_prose("flood", 150)
    bases = [
        base_text,
        f"{base_text} {generate_prose('appendix', 12)}",
        generate_prose("another flood", 150),
    ]
    variants = [
        apply_random_edits(base, f"{n} {seed}", seed % 5)
        for n, base in enumerate(bases)
        for seed in range(70)
    ]
    texts = dict(enumerate(variants + variants[::7]))
    session = (
        spark if ngram == 3 else create_session(spark, FORCE_PARTITIONING_SETTINGS)
    )
    groups = find_near_duplicate_groups(
        documents(session, texts.items()), ngram, percent, block_weight=15_000
    )
    assert sorted(map(tuple, groups.collect())) == brute_force(texts, ngram, percent)


@pytest.mark.parametrize(
    ("n_words", "components", "links"),
    [(200, 1, 999), (45, 1000, 0)],
    ids=["close", "loose"],
)
def test_templated_documents_skip_pairwise_comparison(
    spark, monkeypatch, n_words, components, links
):
    compared_rows = spark.sparkContext.accumulator(0)

    def link_tile_spy(tile, *args):
        compared_rows.add(len(tile))
        return link_tile(tile, *args)

    monkeypatch.setattr(jaccard, "link_tile", link_tile_spy)
    words = generate_prose("form letter", n_words).split()
    positions = (2 + n % (n_words - 4) for n in range(1000))
    texts = [
        (n, " ".join([*words[:position], f"name{n}", *words[position + 1 :]]))
        for n, position in enumerate(positions)
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), 3, 90).collect()
    assert len({row.component_id for row in groups}) == components
    assert [row.n_links for row in groups] == [links] * 1000
    assert compared_rows.value == 0


def test_deduplicates_ids_and_drops_null_ids(either_spark):
    rows = [(1, "b c d"), (1, "b c d"), (2, "a a a"), (2, "b c d"), (None, "b c d")]
    groups = find_near_duplicate_groups(documents(either_spark, rows), 3, 90)
    assert sorted(map(tuple, groups.collect())) == [(1, 1, 1, 1, 1), (2, 1, 1, 1, 1)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 15), min_size=1), min_size=1, max_size=12),
    st.integers(1, 100),
)
def test_tile_filters_have_no_false_negatives(shingle_sets, percent):
    doc_frequency = Counter(
        shingle for shingles in shingle_sets for shingle in shingles
    )
    rows = [
        {
            "doc_id": doc_id,
            "block": 0,
            "copies": 1,
            "n_shingles": len(shingles),
            "prefix_length": len(shingles) + 1 + -percent * len(shingles) // 100,
            "shingles": sorted(
                shingles, key=lambda shingle: (doc_frequency[shingle], shingle)
            ),
            "frequencies": sorted(map(doc_frequency.get, shingles)),
        }
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    graph = build_similarity_graph(dict(enumerate(shingle_sets)), percent)
    expected = [
        {"doc_id": n, "partners": len(graph[n]), "root": min_reachable_id(n, graph)}
        for n in graph
        if graph[n]
    ]
    assert link_tile(pa.Table.from_pylist(rows), True, percent).to_pylist() == expected


def test_chain_and_star_components_resolve_to_min_node_id(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
        (300, 300),
    ]
    with CheckpointStore(spark) as checkpoints:
        roots = dict(
            find_connected_components(
                spark.createDataFrame(edges), checkpoints
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )
