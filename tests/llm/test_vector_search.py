from unittest import mock

import numpy as np
import pytest

from loadwright.llm import queries
from loadwright.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from loadwright.llm.vector_search import top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal


def make_vectors_df(spark, rows, element_type="BIGINT"):
    return spark.createDataFrame(
        rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


def find_neighbors_brute_force(query_rows, rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def generate_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (30, dimensions))
    return centres[rng.integers(0, 30, count)] + rng.normal(0, 4, (count, dimensions))


def test_query_matches_reference_sql(spark, corpus):
    actual_df = queries.nearest_embeddings(spark, corpus.dir)
    corpus.assert_matches(actual_df, queries.NEAREST_EMBEDDINGS_SQL)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(3000), generate_clustered_vectors(3000, 5))
    for node in np.flatnonzero(tree.child_count)[:, None]:
        children = tree.children(node)
        scale = tree.radius[node] / BASE
        assert tree.rows(children).tolist() == tree.rows(node).tolist()
        assert (tree.radius[children] <= scale * (1 + 1e-9)).all()
        centres = tree.points[tree.start[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        assert (distances[np.triu_indices(len(centres), 1)] > scale).all()


def test_small_integer_tree_serializes_compactly():
    points = np.random.default_rng(1).integers(-256, 256, (500, 64))
    assert len(CoverTree.build(np.arange(500), points).to_bytes()) < points.nbytes / 2


@pytest.mark.parametrize(
    "vector",
    [[], [-128, 127], [128], [-129], [2**15], [2**31], [-(2**63), 2**63 - 1], [0.1]],
)
def test_tree_serialization_round_trip(vector):
    points = np.array([vector, vector], None if vector else np.int64)
    tree = CoverTree.build(np.array([-1, 2**40]), points)
    for name, values in vars(CoverTree.from_bytes(tree.to_bytes())).items():
        np.testing.assert_array_equal(values, getattr(tree, name), strict=True)


def test_search_prunes_most_pairs_on_clustered_data():
    points = generate_clustered_vectors(8000, 5)
    data_tree, query_tree = (
        CoverTree.build(np.arange(n), points[:n]) for n in (8000, 2000)
    )
    search = DualTreeSearch(query_tree, data_tree, 3, False, np.full(2000, -np.inf))
    query_ids, _, scores = map(np.concatenate, zip(*search.run()))
    expected_scores = -np.sort(-points[:2000] @ points.T, axis=1)[:, :3]
    assert np.allclose(
        scores[np.argsort(query_ids, kind="stable")], expected_scores.ravel()
    )
    assert search.scored_pairs < 0.15 * 8000 * 2000


def test_single_query_leaves_are_scored_in_batches():
    points = np.random.default_rng(1).integers(-100, 100, (640, 256))
    tree = CoverTree.build(np.arange(640), points)
    assert np.count_nonzero(tree.child_count == 0) > 600
    search = DualTreeSearch(tree, tree, 3, True, np.full(640, -np.inf))
    with mock.patch.object(search, "_products", wraps=search._products) as products_spy:
        assert sum(len(query_ids) for query_ids, _, _ in search.run()) == 3 * 640
    assert products_spy.call_count < 64


@pytest.mark.parametrize("dimensions", [2, 40])
@pytest.mark.parametrize("k", [1, 5, 700])
def test_search_with_duplicate_ids_zero_vectors_and_duplicate_vectors(dimensions, k):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 900, 1500)
    points = rng.integers(-9, 9, (1500, dimensions))
    points[::3], points[1::50] = points[0], 0
    query_tree = CoverTree.build(ids[::11], points[::11])
    data_tree = CoverTree.build(ids, points)
    search = DualTreeSearch(
        query_tree, data_tree, k, True, np.full(len(query_tree.ids), -np.inf)
    )
    actual = zip(*(np.concatenate(column).tolist() for column in zip(*search.run())))
    rows = list(zip(ids.tolist(), points.tolist()))
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in find_neighbors_brute_force(rows[::11], rows, k)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("kind", ["BIGINT", "DOUBLE"])
def test_multi_block_search_with_ties_and_duplicate_vectors(spark, kind):
    points = np.round(generate_clustered_vectors(900, 3) / 10)
    points[::3] = points[0]
    rows = list(
        enumerate((points.astype(int) if kind == "BIGINT" else points / 8).tolist())
    )
    input_dfs = make_vectors_df(spark, rows[::4], kind), make_vectors_df(
        spark, rows, kind
    )
    actual_df = top_inner_products(*input_dfs, k=4, block_rows=100)
    assert_rows_equal(actual_df, find_neighbors_brute_force(rows[::4], rows, 4))


def test_handles_edge_case_rows(spark):
    large = 2**30 + 1
    rows = [
        (1, [large, 1]),
        (2, [large, 2]),
        (3, [large, 3, 9]),
        (4, []),
        (5, [-1]),
        (5, [-1]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None])]
    query_df, data_df = (
        with_conflicting_columns(make_vectors_df(spark, r + invalid_rows))
        for r in (rows[:4], rows)
    )
    assert_rows_equal(
        top_inner_products(query_df, data_df, 9),
        find_neighbors_brute_force(rows[:4], rows, 9),
    )


def test_scores_are_clamped_on_bigint_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**62]), (2, [2**62]), (3, [1])])
    actual_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 1)
    assert_rows_equal(actual_df, [(1, 1, 2, 2**63 - 1)])


def test_returns_empty_when_either_input_has_no_valid_vectors(spark):
    valid_df = make_vectors_df(spark, [(1, [1.0])], "FLOAT")
    invalid_df = make_vectors_df(
        spark, [(2, [float("nan")]), (3, [float("-inf")])], "FLOAT"
    )
    assert top_inner_products(valid_df, invalid_df, 2).collect() == []
    assert top_inner_products(valid_df.limit(0), valid_df, 2).collect() == []
