"""Approximate nearest neighbour search using stable random projections (Sun et al., 2014).

Under a Gaussian projection to ``m`` dimensions, a squared distance is scaled by a chi-square
variable with ``m`` degrees of freedom. A kd-tree over the projections yields candidates nearest
first, and each is verified against its original vector. The search stops once any vector as close
as the k-th best would already have been visited with the requested probability.

The top levels of the tree partition the vectors across tasks. A query searches its own cell first,
and then only the cells that the same stopping criterion can't prune.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, exp, lgamma, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_remove,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
    nvl,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feedlens.llm.arrays import to_list_array, from_lists, concat_ranges
from feedlens.llm.corpus import annotate, checkpoint_and_release_shuffles
from feedlens.llm.kd_trees import KdPartitioner, KdTree, squared_norms
from feedlens.operators.frames import create_literal_df

# Projections of equal vectors may differ by a rounding error, relative to their norm.
_ROUNDING_TOLERANCE = 1e-12
_MIN_SAMPLES_PER_CELL = 16
# A query may fan out to every cell, so only a few dozen are routed per batch.
_ROUTED_BYTES = 16 << 10

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the quantile by bisection on the power series of the incomplete gamma function."""
    shape, low, high = dof / 2, 0.0, 2.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        x, powers = middle / 2, (shape + n for n in range(2 * dof + 300))
        cdf = sum(exp(power * log(x) - x - lgamma(power + 1)) for power in powers)
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values, _ = from_lists(table["embedding"].combine_chunks())
    return values.reshape(len(table), -1).astype(np.float64)


@dataclass(frozen=True)
class _NeighbourSearch:
    """Search parameters and the projection, routing and search steps that run on executors.

    ``stretch`` is the chi-square quantile: the factor by which projection may inflate a squared
    distance.
    """

    k: int
    stretch: float
    projections: int
    seed: int

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        shape = vectors.shape[1], self.projections
        return vectors @ np.random.default_rng(self.seed).standard_normal(shape)

    def _reach(self, max_distance: np.ndarray, squared_norm: np.ndarray) -> np.ndarray:
        """Return the squared search radius in the projected space."""
        return self.stretch * (max_distance**2 + _ROUNDING_TOLERANCE**2 * squared_norm)

    def points(self, embeddings: pa.ListArray) -> np.ndarray:
        """Project the embeddings, which may differ in dimension."""
        values, offsets = from_lists(embeddings)
        dims = np.diff(offsets)
        points = np.empty((len(embeddings), self.projections))
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            vectors = values[concat_ranges(offsets[rows], dims[rows])].reshape(-1, dim)
            points[rows] = self._projected(vectors)
        return points

    def point_lists(self, embeddings: pa.ListArray) -> list[pa.Array]:
        offsets = self.projections * np.arange(len(embeddings) + 1)
        return [to_list_array(self.points(embeddings).ravel(), offsets)]

    def cells_in_reach(
        self,
        partitioner: KdPartitioner,
        embeddings: pa.ListArray,
        max_distances: pa.Array,
    ) -> list:
        values, offsets = from_lists(embeddings)
        sq_norms = np.add.reduceat(values.astype(np.float64) ** 2, offsets[:-1])
        rows, cells = partitioner.within(
            self.points(embeddings), self._reach(max_distances.to_numpy(), sq_norms)
        )
        return [to_list_array(cells, np.searchsorted(rows, np.arange(len(offsets))))]

    def in_tile(self, asked: pa.Table, indexed: pa.Table) -> pa.Table:
        """Return each query's top ``k`` vectors in this tile, within its distance bound ``worst``."""
        if not len(asked) or not len(indexed):
            return _RESULT_SCHEMA.empty_table()
        indexed = indexed.sort_by("vec_id")
        ids = indexed["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(indexed)
        queries = _to_embedding_matrix(asked)
        tree = KdTree(self._projected(vectors))

        def find_nearest(
            query_id: int, query: np.ndarray, point: np.ndarray, max_distance: float
        ) -> tuple:
            best_ids = np.empty(0, np.int64)
            scores = np.empty(0)
            sq_norm = query @ query
            for batch, projected_distances in tree.nearest_first(point):
                if projected_distances[0] > self._reach(max_distance, sq_norm):
                    break
                distances = np.sqrt(squared_norms(vectors[batch] - query))
                matches = np.flatnonzero(distances <= max_distance)
                matches = matches[ids[batch[matches]] != query_id]
                if len(matches):
                    best_ids = np.append(best_ids, ids[batch[matches]])
                    scores = np.append(scores, distances[matches])
                    order = np.lexsort([best_ids, scores])[: self.k]
                    best_ids, scores = best_ids[order], scores[order]
                    max_distance = scores[-1] if len(order) == self.k else max_distance
            return best_ids, scores

        query_ids = asked["vec_id"].to_numpy()
        max_distances = asked["worst"].to_numpy()
        neighbour_ids, scores = zip(
            *map(
                find_nearest,
                query_ids,
                queries,
                self._projected(queries),
                max_distances,
            )
        )
        query_ids = np.repeat(
            query_ids, [len(neighbours) for neighbours in neighbour_ids]
        )
        return pa.table(
            [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
            schema=_RESULT_SCHEMA,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, and array_min and array_max skip nulls.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    infinity = float("inf")
    has_null = array_contains("embedding", infinity).isNull()
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & ~has_null
        & (min_value > -infinity)
        & (max_value < infinity)
        & ((min_value < 0) | (max_value > 0))
    ).select(col("vec_id").cast("long"), "embedding")
    if vectors.agg(count("vec_id") > count_distinct("vec_id")).first()[0]:
        valid_df = valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return valid_df.withColumn("dimensions", size("embedding"))


def _fit_partitioner(
    vectors: DataFrame, search: _NeighbourSearch, block_values: int, sample_size: int
) -> KdPartitioner:
    num_rows, num_values = vectors.agg(count("*"), F.sum("dimensions")).first()
    sample_df = vectors.filter(pmod(xxhash64("vec_id"), max(num_rows, 1)) < sample_size)
    points = annotate(
        sample_df, ["embedding"], search.point_lists, "point array<double>", []
    ).toArrow()
    sample = from_lists(points["point"].combine_chunks())[0].reshape(
        -1, search.projections
    )
    num_cells = min(
        ceil((num_values or 0) / block_values), len(sample) // _MIN_SAMPLES_PER_CELL
    )
    return KdPartitioner(sample, depth=ceil(log2(max(num_cells, 1))))


def _count_blocks_per_cell(df: DataFrame, block_values: int) -> dict[int, int]:
    """Collect the block count of each cell. The sample size bounds the number of cells."""
    return dict(
        df.groupBy("cell").agg(F.ceil(F.sum("dimensions") / block_values)).collect()
    )


def _search_cells(
    indexed: DataFrame,
    blocks: dict[int, int],
    search: _NeighbourSearch,
    block_values: int,
    asked: DataFrame,
) -> DataFrame:
    """Search every combination of query block and vector block within each cell."""

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(
        df: DataFrame, query_block: Column, vector_block: Column
    ) -> GroupedData:
        tile_cols = ["query_block", "vector_block"]
        tiled_df = df.join(broadcast(block_counts_df), "cell")
        tiled_df = tiled_df.select(*df.columns, query_block, vector_block).toDF(
            *df.columns, *tile_cols
        )
        return tiled_df.groupBy("cell", "dimensions", *tile_cols)

    query_blocks = _count_blocks_per_cell(asked, block_values)
    block_counts_df = create_literal_df(
        asked.sparkSession,
        [
            (cell, query_blocks[cell], blocks[cell])
            for cell in query_blocks.keys() & blocks.keys()
        ],
        "cell long, query_blocks long, vector_blocks long",
    )
    queries = group_by_tile(
        asked, assign_block("query_blocks"), explode_blocks("vector_blocks")
    )
    vectors = group_by_tile(
        indexed, explode_blocks("query_blocks"), assign_block("vector_blocks")
    )
    return queries.cogroup(vectors).applyInArrow(
        lambda left, right: search.in_tile(left, right),
        "query_id long, vec_id long, score double",
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.98,
    projections: int = 12,
    seed: int = 0,
    values_per_block: int = 1 << 20,
    sample_size: int = 200_000,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact Euclidean
    distance, and each true neighbour is found with probability at least ``confidence``. Every
    vector is indexed; only the cell boundaries are fitted on a sample of about ``sample_size``
    projections. A cell with more than ``values_per_block`` values, for example because of duplicate
    vectors, is split into blocks by id.

    A query never matches its own id, and returns fewer than ``k`` rows if there are too few
    candidates. Ties are broken by the smaller id. Rows with a null id are dropped, as are vectors
    that are null, empty or all zero, or contain a null or non-finite value. Only vectors of the
    same dimension are compared. Rows are deduplicated by id, keeping the greatest embedding. Empty
    inputs produce an empty result, and other columns are ignored.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and confidence between 0 and 1"
        )
    search = _NeighbourSearch(
        k, chi_square_quantile(confidence, projections), projections, seed
    )
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    partitioner = _fit_partitioner(vectors, search, values_per_block, sample_size)

    def assign_cells(df: DataFrame) -> DataFrame:
        def get_cell_ids(embeddings: pa.ListArray) -> list:
            return [partitioner.home(search.points(embeddings))]

        return checkpoint_and_release_shuffles(
            annotate(df, ["embedding"], get_cell_ids, "cell long", df.columns)
        )

    index_df = assign_cells(vectors)
    query_df = assign_cells(queries).withColumn("worst", lit(float("inf")))
    blocks = _count_blocks_per_cell(index_df, values_per_block)
    search_index = partial(_search_cells, index_df, blocks, search, values_per_block)
    # DataFrames with only a few rows per query use as many tasks and files as the queries do.
    num_partitions = max(
        query_df.rdd.getNumPartitions(),
        query_df.sparkSession.sparkContext.defaultParallelism,
    )
    local_top_k_df = checkpoint_and_release_shuffles(
        _select_top_k(search_index(query_df), k).coalesce(num_partitions)
    )

    kth_score_df = local_top_k_df.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    scored_df = query_df.join(kth_score_df, "vec_id", "left").coalesce(num_partitions)
    bounded_df = scored_df.withColumn("worst", nvl("score", "worst"))
    find_candidate_cells = partial(search.cells_in_reach, partitioner)
    routed_df = annotate(
        bounded_df,
        ["embedding", "worst"],
        find_candidate_cells,
        "cells array<long>",
        query_df.columns,
        _ROUTED_BYTES,
    )
    other_cell = explode(array_remove("cells", col("cell")))
    fanout_df = (
        checkpoint_and_release_shuffles(routed_df)
        .withColumn("cell", other_cell)
        .drop("cells")
    )
    return _select_top_k(
        local_top_k_df.drop("rank").union(search_index(fanout_df)), k
    ).coalesce(num_partitions)
