from math import floor, inf, nan

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlake.llm.mtree import BestFirstSearch, MTree
from spendlake.llm.search import build_index, quantize, search_index
from spendlake.sources.scratch import materialize_to_parquet


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    def rank_neighbors(query_id: int) -> list[tuple]:
        candidates = (item for item in vectors.items() if item[0] != query_id)
        return sorted(
            (-sum(map(int.__mul__, vectors[query_id], v)), vec_id)
            for vec_id, v in candidates
        )[:k]

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id in sorted(query_ids)
        for rank, (neg_score, vec_id) in enumerate(rank_neighbors(query_id), 1)
    ]


def create_integer_vectors_df(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    return vectors_df.selectExpr("*", "0 shard", "0 block")


def search(spark, rows, block_rows=100, **index_options):
    vectors_df = create_integer_vectors_df(spark, rows)
    index_df = materialize_to_parquet(build_index(vectors_df, **index_options), "index")
    return sorted(
        search_index(
            index_df, vectors_df.filter("vec_id % 5 = 0"), 5, block_rows
        ).collect()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.sampled_from([1, 600_000_001]),
    st.integers(2, 5),
)
def test_mtree_search_is_exact_with_ties_and_large_dot_products(
    points, scale, page_size
):
    ids = np.arange(len(points))
    vectors = np.array(points) * scale + (scale > 1)
    actual = BestFirstSearch(
        MTree.build(ids, vectors, page_size), ids, vectors, 3
    ).run()
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), ids, 3)
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=8000)]
    points += rng.normal(0, 0.05, (8000, 16))
    vectors = (256 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    ids = np.arange(8000)
    searcher = BestFirstSearch(MTree.build(ids, vectors, 64), ids[:50], vectors[:50], 5)
    _, neighbor_ids, _ = searcher.run()
    scores = vectors[:50] @ vectors.T - 10**9 * np.eye(50, 8000, dtype=np.int64)
    assert (
        neighbor_ids.tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert searcher.n_products < 0.25 * scores.size


def test_search_matches_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(9)
    valid_vectors = dict(
        enumerate((rng.normal(size=(150, 6)) * rng.random((150, 1))).tolist(), -20)
    )
    valid_vectors |= {vec_id: [0.5] * 6 for vec_id in range(200, 270)} | {
        300: [],
        305: [9.0],
        310: [0.0] * 7,
    }
    invalid_vectors = [None, [1.0, None], [nan], [inf, 1.0], [-inf], [1e30]]
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, [9.0]),
        *zip(range(400, 500, 5), invalid_vectors),
    ]
    quantized = {
        vec_id: [floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    expected = brute_force_top_k(
        quantized, [vec_id for vec_id in valid_vectors if vec_id % 5 == 0], 5
    )
    assert search(spark, rows, shard_rows=60, block_rows=20, page_size=4) == expected


def test_search_handles_fewer_than_k_candidates_and_empty_input(spark):
    assert search(spark, [(0, [1.0]), (1, [-1.0])]) == [(0, 1, 1, -65536)]
    assert search(spark, []) == []


def test_mtree_build_is_independent_of_input_order():
    rng = np.random.default_rng(10)
    ids = np.arange(300)
    vectors = rng.integers(-9, 9, (300, 4))
    permutation = rng.permutation(300)
    tree = MTree.build(ids, vectors, 8)
    permuted_tree = MTree.build(ids[permutation], vectors[permutation], 8)
    np.testing.assert_equal(tree, permuted_tree)


def test_persisted_index_stores_each_vector_once_and_accepts_any_query_dimension(spark):
    rows = [(vec_id, [vec_id / 256, 1.0]) for vec_id in range(40)]
    index_df = materialize_to_parquet(
        build_index(create_integer_vectors_df(spark, rows), 20, 4), "index"
    )
    assert sorted(
        row.vec_id for row in index_df.collect() if row.child is None
    ) == list(range(40))
    queries_df = create_integer_vectors_df(
        spark, [(100, [1.0, 0.0, 7.0]), (101, [-1.0]), (102, [])]
    )
    assert sorted(search_index(index_df, queries_df, k=1).collect()) == [
        (100, 1, 39, 39 * 256),
        (101, 1, 0, 0),
        (102, 1, 0, 0),
    ]


def test_empty_vectors_tie_with_zero_score(spark):
    assert search(spark, [(0, []), (2, []), (1, [])]) == [(0, 1, 1, 0), (0, 2, 2, 0)]
