from itertools import combinations
from random import Random

import numpy as np
import pytest

from rowmint.llm.components import connected_components
from rowmint.llm.count_tree import PackedRTree, Points
from rowmint.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
    split_words,
)


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    )


def find_similar_pairs(shingle_sets):
    pairs = combinations(sorted(shingle_sets.items()), 2)
    return {
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    }


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def rows():
    """Near-duplicate clusters above and below the threshold, a similarity chain, duplicates and a common footer."""
    rng = Random(1)
    footer, texts = generate_prose(rng, 12), []
    for num_words, cluster_size in [(150, 120), (20, 15), (60, 25), (900, 8)]:
        base_words = split_words(generate_prose(rng, num_words))
        for _ in range(cluster_size):
            words = base_words[: num_words - rng.randrange(num_words // 8)]
            for _ in range(rng.randrange(2 + num_words // 50)):
                words[rng.randrange(len(words))] = rng.choice(["x", f"y{rng.random()}"])
            texts.append(" ".join(words) + rng.choice(["", f"\n{footer}"]))
    chain_words = [f"c{i}" for i in range(400)]
    texts += [" ".join(chain_words[start : start + 49]) for start in range(0, 300, 5)]
    texts += [f"{generate_prose(rng, rng.randrange(4))} {footer}" for _ in range(40)]
    texts += ["ONE", "one", "É", "é", "two words", None, "", *[texts[3]] * 30]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.fixture(scope="module")
def join(spark, rows):
    return JaccardJoin(create_documents_df(spark, rows), tile=16)


def test_components_match_brute_force(rows, join):
    sets = {doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None}
    labels = label_connected_components(sets, find_similar_pairs(sets))
    expected = [
        (doc_id, len(get_shingles(text)), labels.get(doc_id)) for doc_id, text in rows
    ]
    assert sort_rows(join.components().collect()) == sort_rows(expected)


def test_pairs_and_members_preserve_all_edges(rows, join):
    sets = {doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None}
    representatives = {
        shingles: doc_id
        for doc_id, shingles in sorted(sets.items(), reverse=True)
        if shingles
    }
    actual = {row.doc_id: row.representative_id for row in join.members().collect()}
    assert actual == {None: None} | {
        doc_id: representatives.get(shingles, doc_id)
        for doc_id, shingles in sets.items()
    }
    edges = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in representatives.items()}
    )
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges
    ]
    assert sort_rows(join.pairs().collect()) == sort_rows(expected)
    assert any(similarity == 0.8 for *_, similarity in expected)


def test_rtree_search_returns_exactly_the_pairs_within_bound():
    rng = np.random.default_rng(2)
    counts = rng.poisson(rng.integers(1, 9, (700, 1)), (700, 6)) + 1
    sizes = counts.sum(axis=1) + rng.integers(0, 3, 700)
    points = Points(
        counts, sizes, sizes - rng.integers(0, 4, 700), rng.integers(0, 50, 700)
    )
    overlap = np.minimum(
        np.minimum(counts[:, None], counts).sum(axis=2),
        np.minimum.outer(points.reach, points.reach),
    )
    is_candidate = (
        180 * overlap >= 80 * np.add.outer(sizes, sizes)
    ) & np.greater.outer(points.rank, points.rank)
    actual = [
        pair
        for probes, matches, _ in PackedRTree(points).search(points, 80)
        for pair in zip(probes, matches)
    ]
    assert sorted(actual) == list(zip(*np.nonzero(is_candidate))) and actual


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    nodes = Random(3).sample(range(-500, 500), 100)
    edges = [
        *zip(nodes[:19], nodes[1:20]),
        *((999, node) for node in nodes[20:]),
        (7000, 7000),
        (None, 1),
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "left_id long, right_id long")
    ).collect()
    labels = label_connected_components([*nodes, 999], edges[:-2])
    assert sorted(map(tuple, actual)) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_large_near_duplicate_cluster_verifies_about_one_pair_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    rng, rows = Random(4), []
    base_words = split_words(generate_prose(rng, 150))
    for doc_id in range(6000):
        pos = rng.randrange(len(base_words))
        rows.append(
            (
                doc_id,
                " ".join([*base_words[:pos], f"own{doc_id}", *base_words[pos + 1 :]]),
            )
        )
    rows += [rows[7]] * 2000 + [
        (7, "another text under one id"),
        (9000, "Another text under one id"),
    ]
    components_df = JaccardJoin(create_documents_df(spark, rows)).components()
    assert [
        tuple(row) for row in components_df.groupBy("component_id").count().collect()
    ] == [(0, len(rows))]
    assert sum(candidate_counts) < 6100
