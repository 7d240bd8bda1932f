import math

import numpy as np
import pytest

from tarebook.llm import queries
from tarebook.llm.neighbours import find_nearest_neighbours, compute_recall
from tarebook.llm.vantage_tree import KnnSearch, VantageTree
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"
NEIGHBOURS_SCHEMA = "query_id LONG, rank INT, vec_id LONG, score DOUBLE"


def brute_force_knn(ids, vectors, query_indices, k: int = 5) -> list[tuple]:
    vectors, rows = np.array(vectors, float), []
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_idx in query_indices:
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        nearest = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        rows += [
            (ids[query_idx], rank, ids[n], scores[n])
            for rank, n in enumerate(nearest, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("dimensions", [2, 6, 40])
def test_relaxation_of_one_is_exact_and_higher_values_reduce_comparisons(dimensions):
    vectors = np.random.default_rng(dimensions).normal(size=(4000, dimensions))
    ids = np.arange(4000)
    tree = VantageTree(ids, vectors, leaf_size=16)
    exact, relaxed = (
        KnnSearch(tree, ids[:100], vectors[:100], 5, relaxation)
        for relaxation in (1, 3)
    )
    assert exact.ids.ravel().tolist() == [
        row[2] for row in brute_force_knn(ids, vectors, range(100))
    ]
    assert relaxed.comparisons < exact.comparisons
    # In low dimensions, even the exact search prunes most points.
    assert dimensions > 10 or exact.comparisons < 4000 * 100 / 2


def test_sharded_search_with_ties_matches_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    ids = list(range(900))
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, zip(ids, vectors.tolist())),
        "id",
        "shard",
        "score",
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 2 = 0"), relaxation=1, shard_values=2000
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        ids, vectors, range(0, 900, 2)
    )


def test_multi_round_search_over_small_shards_matches_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 4))
    vectors[::3] = vectors[0]
    ids = list(range(-200, 200))
    vectors_df = make_df(spark, VECTORS_SCHEMA, zip(ids, vectors.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df, relaxation=1, shard_values=47
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(ids, vectors, range(400))


def test_search_applies_score_threshold_and_breaks_ties_by_id():
    vectors = np.array([[1.0, 0.0], [1.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    tree = VantageTree(np.array([0, 4, 8, 9]), vectors)
    search = KnnSearch(
        tree, np.array([20, 21, 22]), vectors[:3], 4, 1, ([5, -1, 5], [1.0, 1.0, 0.0])
    )
    neighbour_ids = [ids[mask].tolist() for ids, mask in zip(search.ids, search.found)]
    assert neighbour_ids == [[0, 4], [], [0, 4, 8]]


def test_skips_invalid_vectors_and_compares_only_matching_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [-1e-320, 0.0]),
    ]
    unmatched_rows = [
        (None, [1.0, 0.0]),
        (4, [1.0, 2.0, 3.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, valid_rows + unmatched_rows)
    assert collect_sorted_rows(find_nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, -1.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -1.0),
    ]
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    empty_df = find_nearest_neighbours(vectors_df.limit(0), vectors_df)
    assert empty_df.collect() == [] and compute_recall(empty_df, empty_df) == 1


def test_recall_on_sample_data(spark, data_dir):
    rows = read_sample_rows(data_dir, "embeddings")
    ids, vectors = ([row[column] for row in rows] for column in ("vec_id", "embedding"))
    query_indices = [idx for idx, vec_id in enumerate(ids) if vec_id % 50 == 0]
    exact_df = make_df(
        spark, NEIGHBOURS_SCHEMA, brute_force_knn(ids, vectors, query_indices)
    )
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert result_df.dtypes == exact_df.dtypes and result_df.count() == exact_df.count()
    assert compute_recall(result_df, exact_df) >= 0.9
    assert compute_recall(exact_df.where("rank <= 2"), exact_df) == pytest.approx(0.4)
