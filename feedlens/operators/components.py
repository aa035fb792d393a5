"""Connected components for graphs of any size and topology."""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    nvl,
    xxhash64,
)

from feedlens.lineage import materialize, materialize_and_measure
from feedlens.operators.joins import salted_join

# With Arrow batches of the default size, a task holds half a million edges at a time.
_BATCHES_PER_CHUNK = 50
_EDGES_PER_TASK = 500_000


def undirected_edge(src_col: str, dst_col: str) -> list[Column]:
    """Return an edge's endpoints in canonical order, as ``low`` and ``high``."""
    return [
        least(src_col, dst_col).alias("low"),
        greatest(src_col, dst_col).alias("high"),
    ]


def _assign_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with the lowest-ranked node it is connected to within any single edge chunk.

    A rank is a salted hash. XXH64 is a bijection on 64-bit integers, so ranks never tie.
    """

    def find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        """Run union-find: link each edge's larger root to the smaller, compress paths and repeat."""
        roots = np.arange(num_nodes)
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        return roots

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            low, high, *endpoint_ranks = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            ranks, first_indices, endpoints = np.unique(
                endpoint_ranks, return_index=True, return_inverse=True
            )
            nodes = np.concatenate([low, high])[first_indices]
            roots = find_roots(endpoints.reshape(2, -1), len(nodes))
            yield pa.record_batch(
                [nodes, nodes[roots], ranks[roots]], ["node", "label", "rank"]
            )

    rank_exprs = [
        xxhash64(lit(salt), name).alias(f"{name}_rank") for name in ("low", "high")
    ]
    return (
        edges.select("low", "high", *rank_exprs)
        .mapInArrow(label_chunks, "node long, label long, rank long")
        .groupBy("node")
        .agg(min_by("label", "rank").alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = salted_join(df, labels.toDF(column, "new_label"), [column], "left")
    return joined_df.withColumn(column, nvl("new_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node``. Expects materialized edges.

    Uses randomized contraction (Bögeholz et al., 2020): nodes repeatedly merge into a nearby
    pseudo-random leader. Each iteration shrinks the graph by at least a constant factor, so even a
    long chain takes only O(log n) iterations, and no node's neighbours need to be collected in one
    task. A label is the ID of one of the component's nodes.
    """
    leader_stack, num_edges = [], edges.count()
    while num_edges or not leader_stack:
        coalesced_edges = edges.coalesce(max(1, ceil(num_edges / _EDGES_PER_TASK)))
        leaders = materialize(_assign_leaders(coalesced_edges, salt=len(leader_stack)))
        leader_stack.append(leaders)
        contracted_df = _relabel(
            materialize(_relabel(edges, "low", leaders)), "high", leaders
        )
        remaining_edges = contracted_df.filter(col("low") != col("high")).select(
            *undirected_edge("low", "high")
        )
        edges, metrics = materialize_and_measure(
            remaining_edges.distinct(), edges=count("*")
        )
        num_edges = metrics["edges"]
    labels = leader_stack.pop()
    while leader_stack:
        labels = materialize(_relabel(leader_stack.pop(), "label", labels))
    return labels
