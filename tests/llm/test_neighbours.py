from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from feedlens.lineage import get_shared_dir
from feedlens.llm.kd_trees import KdPartitioner, KdTree
from feedlens.llm.neighbours import chi_square_quantile, nearest_neighbours
from feedlens.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import add_conflicting_columns
from tests.support import list_data_files, collect_sorted_rows, session_with


def table(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize(
    "freedom, tabulated", [(1, 3.841), (6, 12.592), (100, 124.342)]
)
def test_chi_square_quantiles(freedom, tabulated):
    assert chi_square_quantile(0.95, freedom) == pytest.approx(tabulated, abs=1e-3)


@pytest.mark.parametrize("size", [1, 9, 1000])
def test_kd_tree_yields_all_points_in_distance_order(size):
    points = np.random.default_rng(1).integers(0, 6, (size, 4)).astype(float)
    query = np.array([2.5, 0, 9, 3])
    batches = KdTree(points, leaf_size=4).nearest_first(query)
    indices, distances = map(np.concatenate, zip(*batches))
    assert sorted(indices) == list(range(size)) and (np.diff(distances) >= 0).all()
    assert np.allclose(distances, ((points[indices] - query) ** 2).sum(axis=1))


def test_radius_search_prunes_cells_without_missing_neighbours():
    points = np.random.default_rng(1).standard_normal((2000, 3))
    partitioner = KdPartitioner(points[:500], depth=5)
    probed_cells = set(zip(*partitioner.within(points[:50], np.full(50, 0.1))))
    query_ids, neighbour_ids = np.nonzero(
        ((points[:50, None] - points) ** 2).sum(axis=2) <= 0.1
    )
    assert (
        set(zip(query_ids, partitioner.home(points)[neighbour_ids])) <= probed_cells
        and len(probed_cells) < 50 * 6
    )


@pytest.mark.parametrize("clusters, values_per_block", [(1, 1 << 20), (40, 8000)])
def test_recall_against_brute_force(spark, clusters, values_per_block):
    rng = np.random.default_rng(2)
    centres = 4 * rng.standard_normal((clusters, 32))
    points = centres[np.arange(5000) % clusters] + rng.standard_normal((5000, 32))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 97 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, values_per_block=values_per_block
    )
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_rows(result_df)
    }
    expected = {
        (query_id, vec_id): distance
        for query_id in range(0, 5000, 97)
        for distance, vec_id in brute_force.find_nearest_neighbors(vectors, query_id)
    }
    common_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(common_pairs) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-14)
        for pair in common_pairs
    )


def test_duplicate_vectors_break_ties_by_id(spark):
    points = np.random.default_rng(3).standard_normal((3000, 8))
    points[::3] = points[0]
    vectors_df = table(spark, enumerate(points.tolist()))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (3, 2997)"), k=3, values_per_block=2000
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (vec_id, 0) for vec_id in (0, 6, 9, 0, 3, 6)
    ]


def test_small_search_writes_few_files_despite_many_shuffle_partitions(spark):
    spark_conf = {
        "spark.sql.shuffle.partitions": "211",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    points = list(
        enumerate(np.random.default_rng(4).standard_normal((300, 8)).tolist())
    )
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    files_before = list_data_files(shared_dir)
    vectors_df = table(session_with(spark, spark_conf), points)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 7"), values_per_block=800
    )
    new_files_per_dir = Counter(
        Path(name).parent for name in list_data_files(shared_dir) - files_before
    )
    assert max(new_files_per_dir.values()) <= max(
        spark.sparkContext.defaultParallelism, 3
    )
    expected = [
        vec_id for _, vec_id in brute_force.find_nearest_neighbors(dict(points), 7)
    ]
    assert [row[2] for row in collect_sorted_rows(result_df)] == expected


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [3, 0]),
        (2, [0, 4]),
        (2, [0, 4]),
        (2, [-9, 4]),
        (3, [6, 4]),
        (4, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [3, None],
        [3, float("nan")],
        [3, -np.inf],
        [np.inf, None],
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [3, 0]), *enumerate(invalid_vectors, 10)]
    )
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, 5),
        (1, 2, 3, 5),
        (2, 1, 1, 5),
        (2, 2, 3, 6),
        (3, 1, 1, 5),
        (3, 2, 2, 6),
    ]


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1])])
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )
