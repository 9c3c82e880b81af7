"""Tests for random projection forest nearest-neighbour search against brute force."""

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kickcast.llm import buckets, neighbours, queries
from kickcast.llm.forest import RandomProjectionForest, paired_products
from kickcast.llm.neighbours import ForestSettings, nearest_neighbours
from tests.llm import brute_force
from tests.llm.texts import table
from tests.support import data_dir

SCHEMA = "vec_id long, embedding array<float>"


def group_by_query(result):
    by_query = {}
    for row in sorted(result.collect()):
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(by_query[row.query_id])
    return by_query


def recall(actual, expected):
    return np.mean(
        [
            vec_id in dict(actual[query_id])
            for query_id, top_k in expected.items()
            for vec_id, _ in top_k
        ]
    )


def normalise_rows(matrix):
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def evaluate_search(spark, matrix, step, settings):
    """Return recall@10 and the mean number of rows scored per query, using every ``step``-th row as a query."""
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    )
    n_scored = spark.sparkContext.accumulator(0)
    actual = group_by_query(
        nearest_neighbours(df, df.where(df.vec_id % step == 0), 10, settings, n_scored)
    )
    expected = brute_force.find_nearest_neighbours(
        dict(enumerate(matrix)), range(0, len(matrix), step), 10
    )
    return recall(actual, expected), n_scored.value / len(expected)


def heap_search(forest, query, max_cost):
    """Return the cost of each leaf within ``max_cost``, using a reference priority queue search."""
    queue = [(0.0, root) for root in range(forest.n_trees, 2 * forest.n_trees)]
    leaf_costs = {}
    while queue and queue[0][0] <= max_cost:
        cost, node = heapq.heappop(queue)
        while node < forest.n_leaves:
            margin = float(forest.normals[node] @ query - forest.thresholds[node])
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin**2, node ^ 1))
        leaf_costs[node - forest.n_leaves] = cost
    return leaf_costs


def test_batched_search_matches_priority_queue_search():
    points = normalise_rows(np.random.default_rng(0).normal(size=(1001, 9)))
    forest = RandomProjectionForest(points, 3, 6, 0)
    query_vectors = points[:20]
    max_costs = np.linspace(0, 0.3, 20)
    query_ids, leaves, costs = map(
        np.concatenate, zip(*forest.search(query_vectors, np.zeros(20), max_costs))
    )
    assert len(set(zip(query_ids, leaves))) == len(leaves)
    assert forest.costs(query_vectors[query_ids], leaves) == pytest.approx(costs)
    for query_id, (query, max_cost) in enumerate(zip(query_vectors, max_costs)):
        mask = query_ids == query_id
        assert dict(zip(leaves[mask].tolist(), costs[mask])) == pytest.approx(
            heap_search(forest, query, max_cost), abs=1e-6
        )


def test_each_tree_indexes_all_points_in_balanced_leaves_despite_duplicates():
    points = normalise_rows(np.random.default_rng(0).normal(size=(1001, 9)))
    points[::2] = points[0]
    forest = RandomProjectionForest(points, 3, 6, 0)
    members, sizes = forest.members(np.arange(forest.n_leaves))
    assert (np.sort(members.reshape(3, -1)) == np.arange(1001)).all() and set(
        sizes
    ) == {15, 16}
    assert all(
        7 in forest.members(leaf)[0] for leaf in forest.member_leaves()[7, :, None]
    )


def test_rows_scored_per_query_scale_sublinearly_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    settings = ForestSettings(cell_rows=4000, sample_rows=1000)
    scored_counts = []
    for size in (4000, 40_000):
        centres = rng.normal(size=(size // 100, 32))
        matrix = normalise_rows(
            centres[rng.integers(len(centres), size=size)]
            + 0.3 * rng.normal(size=(size, 32))
        )
        recall_at_10, n_scored = evaluate_search(spark, matrix, size // 400, settings)
        assert recall_at_10 >= 0.9
        scored_counts.append(n_scored)
    assert scored_counts[0] < 4000 / 5 and scored_counts[1] < 3 * scored_counts[0]


def test_exhaustive_search_scores_each_pair_once(spark):
    matrix = normalise_rows(np.random.default_rng(0).normal(size=(300, 8)))
    assert evaluate_search(
        spark, matrix, 10, ForestSettings(leaf_rows=300, cell_rows=70, sample_rows=8)
    ) == (1, 300)


def test_large_duplicate_group_is_not_scored_pairwise(spark):
    matrix = normalise_rows(np.random.default_rng(0).normal(size=(6000, 8)))
    matrix[100:] = matrix[100]
    recall_at_10, n_scored = evaluate_search(spark, matrix, 20, ForestSettings())
    assert recall_at_10 > 0.99 and n_scored < 3


@pytest.mark.parametrize(
    ("noise", "most_exact_share"),
    [(1, 0.5), (1e-7, 1)],
    ids=["far apart", "nearly tied"],
)
def test_estimates_reduce_exact_scoring_without_changing_results(
    spark, monkeypatch, noise, most_exact_share
):
    rng = np.random.default_rng(0)
    n_exact_scores = spark.sparkContext.accumulator(0)
    matrix = normalise_rows(
        rng.normal(size=(10, 32)).repeat(200, axis=0)
        + 3 * noise * rng.normal(size=(2000, 32))
    )
    df = table(spark, enumerate(matrix.tolist()), SCHEMA)

    def spy_paired_products(left, left_rows, right, right_rows):
        n_exact_scores.add(len(left_rows))
        return paired_products(left, left_rows, right, right_rows)

    monkeypatch.setattr(neighbours, "paired_products", spy_paired_products)
    n_candidates = spark.sparkContext.accumulator(0)
    actual = group_by_query(
        nearest_neighbours(
            df, df.where("vec_id % 20 = 0"), 10, scored_pairs=n_candidates
        )
    )
    assert 0 < n_exact_scores.value <= most_exact_share * n_candidates.value
    monkeypatch.setattr(neighbours, "_ESTIMATES_PER_SCORE", 0)
    assert actual == group_by_query(
        nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10)
    )


def test_queries_probing_many_cells_are_shuffled_in_bounded_batches(spark, monkeypatch):
    matrix = normalise_rows(np.random.default_rng(0).normal(size=(600, 32)))
    batch_sizes = []
    df = table(spark, enumerate(matrix.tolist()), SCHEMA)
    settings = ForestSettings(cell_rows=100, tuning_queries=50)
    expected = group_by_query(
        nearest_neighbours(df, df.where("vec_id % 4 = 0"), 10, settings)
    )

    def spy_visit(indexed, probes, *args):
        batch_sizes.append(probes.count())
        return buckets.visit(indexed, probes, *args)

    monkeypatch.setattr(neighbours, "visit", spy_visit)
    monkeypatch.setattr(neighbours, "_LEAST_COPIES", 0, raising=False)
    assert (
        group_by_query(nearest_neighbours(df, df.where("vec_id % 4 = 0"), 10, settings))
        == expected
    )
    assert max(batch_sizes) < 2 * len(matrix)


def test_recall_on_embeddings_table(spark):
    columns = pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    actual = group_by_query(queries.nearest_embeddings(spark, data_dir("sf0.1")))
    assert (
        recall(
            actual,
            brute_force.find_nearest_neighbours(
                vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
            ),
        )
        >= 0.9
    )
    for query_id, top_k in actual.items():
        assert len(top_k) == 20 and top_k == sorted(
            top_k, key=lambda pair: (-pair[1], pair[0])
        )
        exact_scores = [
            np.dot(vectors[query_id], vectors[vec_id]) for vec_id, _ in top_k
        ]
        assert [score for _, score in top_k] == pytest.approx(exact_scores, 1e-12)


def test_handles_unequal_norms_and_hot_vector_with_small_sample_and_cells(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.5, (3000, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = table(spark, vectors.items(), SCHEMA)
    settings = ForestSettings(leaf_rows=32, cell_rows=200, sample_rows=900)
    actual = group_by_query(
        nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, settings)
    )
    expected = brute_force.find_nearest_neighbours(vectors, range(0, 3000, 20), 10)
    assert recall(actual, expected) >= 0.9
    assert [vec_id for vec_id, _ in actual[60]] == [
        vec_id for vec_id, _ in expected[60]
    ]


def test_handles_invalid_short_tied_and_duplicate_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [0.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    df = table(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    expected = {
        1: [(2, 3.0), (3, 3.0)],
        2: [(1, 3.0), (3, 3.0)],
        3: [(1, 3.0), (2, 3.0)],
    }
    assert group_by_query(nearest_neighbours(df, df, 20)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(
            table(spark, rows, SCHEMA), table(spark, rows, SCHEMA), 3
        ).collect()
        == []
    )
