import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendlake.llm.jaccard import JaccardJoin
from spendlake.llm.tiles import overlap_counts, spanning_forest_edges
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower,
    make_random_words,
    split,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split(lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    shingle_sets: dict[int, set], threshold: Fraction
) -> set[tuple[int, int]]:
    pairs = combinations(
        sorted(
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets.items()
            if shingle_set
        ),
        2,
    )
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if (overlap := len(x & y)) >= threshold * (len(x) + len(y) - overlap)
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        min_root, max_root = sorted((roots[a], roots[b]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(4)}"
    return words


def build_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus of near-duplicate test cases, keyed by document ID.

    Includes a large cluster with outliers, a chain of overlapping documents, shared
    boilerplate, and pairs at the similarity threshold.
    """
    rng = random.Random(3)
    cluster_base, chain, footer, borderline, long_doc = (
        make_random_words(rng, n) for n in (120, 260, 40, 104, 30_000)
    )
    texts = [
        apply_random_edits(rng, cluster_base, rng.choice([0, 1, 1, 1, 2, 3, 6]))
        for _ in range(90)
    ]
    texts += [chain[i : i + 100] for i in range(0, 160, 8)]
    texts += [
        make_random_words(rng, rng.choice([1, 4, 5, 6, 50])) + footer for _ in range(30)
    ]
    texts += [
        borderline,
        borderline[:84],
        borderline[21:],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    texts = [
        *map(" ".join, texts),
        "Two Words",
        "two\twords",
        "TWO É",
        "two é",
        *EDGE_CASE_TEXTS * 2,
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def test_groups_match_brute_force_when_clusters_span_multiple_blocks(spark):
    texts = build_near_duplicate_corpus()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    roots = find_connected_components(
        texts, find_similar_pairs(shingle_sets, Fraction(4, 5))
    )
    actual = (
        JaccardJoin(block_rows=8)
        .groups(create_documents_df(spark, texts.items()))
        .collect()
    )
    assert sorted(actual) == sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in texts
    )


def test_expanded_class_pairs_match_brute_force_document_pairs(spark):
    texts = build_near_duplicate_corpus()
    threshold = Fraction(2, 3)
    pairs = JaccardJoin(3, threshold, block_rows=16).pairs(
        create_documents_df(spark, texts.items())
    )
    class_members = defaultdict(list)
    for row in sorted(pairs.members.collect()):
        class_members[row.class_id].append(row)
    actual = [
        pair
        for rows in class_members.values()
        if rows[0].twins_link
        for pair in combinations(rows, 2)
    ]
    actual += [
        pair
        for edge in pairs.links.collect()
        for pair in product(class_members[edge.a], class_members[edge.b])
    ]
    expected = find_similar_pairs(
        {doc_id: shingles(text, 3) for doc_id, text in texts.items()}, threshold
    )
    assert sorted(tuple(sorted((a.doc_id, b.doc_id))) for a, b in actual) == sorted(
        expected
    )

    expected_counts = Counter(doc_id for edge in expected for doc_id in edge)
    actual_counts = pairs.link_counts().select("doc_id", "n_links").collect()
    assert sorted(actual_counts) == sorted(
        (doc_id, expected_counts[doc_id]) for doc_id in texts
    )


def test_deduplicate_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, "same text"),
        (1, "Same  text"),
        (1, "Same  text"),
        (None, "x"),
        (4, ""),
        (5, ""),
    ]
    corpus_df = samples.with_clashing_columns(create_documents_df(spark, rows))
    actual = sorted(JaccardJoin().deduplicate(corpus_df).collect())
    assert [row[:2] for row in actual] == [(1, "Same  text"), (4, ""), (5, "")]
    assert all(map(samples.kept_clashing_columns, actual))


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)


def test_overlap_counts_sum_across_dense_and_sparse_columns_and_panels():
    rng = random.Random(4)
    left, right = (
        [{*rng.sample(range(20), 9), *rng.sample(range(9000), 200)} for _ in range(n)]
        for n in (60, 50)
    )
    actual = overlap_counts(*(pa.array(map(list, sets)) for sets in (left, right)))
    assert actual.tolist() == [[len(a & b) for b in right] for a in left]


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(21, 40))))
def test_spanning_forest_preserves_connected_components(edges):
    edge_table = pa.table(
        [pa.array([edge[i] for edge in edges], pa.int64()) for i in (0, 1)], ["a", "b"]
    )
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    forest = spanning_forest_edges(edge_table).to_pydict()
    assert dict(zip(forest["b"], forest["a"])) == {
        node: root for node, root in roots.items() if node != root
    }
