"""Resolve candidate groups of similar items into exact clusters without materializing all pairs.

Candidate groups are identified by the ``circle`` column. Clustering depends only on connectivity,
so items that are already connected are never compared. A group of near-duplicates therefore costs
about one comparison per member, regardless of its size. When all links are needed, each group is
compared in tiles of two blocks, and only matching pairs are emitted.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    nvl,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedlens.llm.corpus import checkpoint_and_release_shuffles, slices
from feedlens.operators.components import connected_components
from feedlens.operators.frames import union_by_name
from feedlens.operators.joins import salted_join

BLOCK_ITEMS = 500
_BLOCK_BYTES = 8 << 20
_LINKS_PER_BATCH = 50_000


class Matcher(Protocol):
    """Compares items by their index in the list it was constructed from."""

    def plausible(self, item: int, candidates: np.ndarray) -> np.ndarray:
        """Return a cheap prefilter mask over ``candidates`` with no false negatives."""

    def linked(self, item: int, other: int) -> bool:
        """Return whether two items match, using the exact comparison."""


class Scorer(Matcher, Protocol):
    def similarity(self, item: int, other: int) -> float:
        """Return the similarity score of two linked items."""


MatcherFactory = Callable[[list[bytes]], Matcher]
ScorerFactory = Callable[[list[bytes]], Scorer]


def _find_spanning_links(
    matcher_of: MatcherFactory, rows: list[tuple]
) -> Iterator[list[int]]:
    """Yield a spanning forest of the links that involve a probe item within one tile."""
    *_, nodes, labels, is_probe, payloads = zip(*rows)
    if len(set(labels)) < 2:
        return
    matcher = matcher_of(payloads)
    labels = np.array(labels)
    is_unvisited = np.ones(len(rows), bool)
    for probe in np.flatnonzero(is_probe):
        is_unvisited[probe] = False
        candidates = np.flatnonzero(is_unvisited & (labels != labels[probe]))
        if not len(candidates):
            continue
        for candidate in candidates[matcher.plausible(probe, candidates)]:
            if labels[candidate] != labels[probe] and matcher.linked(probe, candidate):
                labels[labels == labels[candidate]] = labels[probe]
                yield sorted((nodes[probe], nodes[candidate]))


def _find_scored_links(
    scorer_of: ScorerFactory, rows: list[tuple]
) -> Iterator[tuple[int, int, float]]:
    """Yield every link between differently labelled items in one tile, with its similarity."""
    *_, nodes, labels, _, payloads = zip(*rows)
    scorer = scorer_of(payloads)
    labels = np.array(labels)
    for item in range(1, len(rows)):
        candidates = np.flatnonzero(labels[:item] != labels[item])
        for candidate in candidates[scorer.plausible(item, candidates)]:
            if scorer.linked(item, candidate):
                yield nodes[candidate], nodes[item], scorer.similarity(item, candidate)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def _find_tile_links(
    tiles: DataFrame,
    items: DataFrame,
    find_links: Callable[[list[tuple]], Iterator],
    schema_ddl: str = "low long, high long",
) -> DataFrame:
    """Apply ``find_links`` to each tile's rows, sorted by node, and return the resulting links."""
    schema = StructType.fromDDL(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in _iter_rows(batch))
        links = (
            link
            for _, tile_rows in groupby(rows, itemgetter(0, 1, 2))
            for link in find_links(list(tile_rows))
        )
        while chunk := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], schema.names
            )

    tile_keys = ["circle", "block", "probe_block"]
    return checkpoint_and_release_shuffles(
        tiles.join(items, "node")
        .select(*tile_keys, "node", "label", "is_probe", "payload")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "node", "is_probe")
        .mapInArrow(process_partition, schema)
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _prepare_group_members(
    circles: DataFrame, items: DataFrame, block_items: int
) -> DataFrame:
    """Add each member's ``load`` (fraction of a block) and its group's block count and pivot."""
    load = greatest(length("payload") / _BLOCK_BYTES, lit(1 / block_items))
    members = checkpoint_and_release_shuffles(
        circles.distinct().join(items.select("node", load.alias("load")), "node")
    )
    group_stats = members.groupBy("circle").agg(
        ceil(F.sum("load")).alias("blocks"),
        F.min("node").alias("pivot"),
        count("*").alias("n"),
    )
    return checkpoint_and_release_shuffles(
        salted_join(members, group_stats.filter(col("n") > 1).drop("n"), ["circle"])
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot so near-duplicates connect across blocks."""
    assigned_block = array(_assign_block("blocks"))
    block_ids = when(col("node") == col("pivot"), _all_block_ids("blocks")).otherwise(
        assigned_block
    )
    return members.withColumn("block", explode(block_ids)).withColumns(
        {"probe_block": lit(0), "label": col("node"), "is_probe": lit(True)}
    )


def _build_cross_block_tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each block of a group with probe blocks of the members outside its largest cluster."""
    labelled = members.join(labels, "node", "left")
    members = checkpoint_and_release_shuffles(
        labelled.withColumn("label", nvl("label", "node"))
    )
    group_stats = checkpoint_and_release_shuffles(
        members.groupBy("circle", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("circle")
        .agg(
            max_by("label", "load").alias("largest"),
            ceil(F.sum("load") - F.max("load")).alias("probe_blocks"),
        )
        .filter(col("probe_blocks") > 0)
    )
    members = salted_join(members, group_stats, ["circle"])
    targets = members.withColumn("probe_block", explode(_all_block_ids("probe_blocks")))
    probe_members = members.filter(col("label") != col("largest"))
    probes = probe_members.withColumn("block", explode(_all_block_ids("blocks")))
    return union_by_name(
        targets.withColumns({"block": _assign_block("blocks"), "is_probe": lit(False)}),
        probes.withColumns(
            {"probe_block": _assign_block("probe_blocks"), "is_probe": lit(True)}
        ),
    )


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block pair. Same-block items are compared only in the diagonal tile."""
    assigned_block = _assign_block("blocks")
    other_block = col("other")
    return members.withColumn("other", explode(_all_block_ids("blocks"))).withColumns(
        {
            "block": greatest(assigned_block, other_block),
            "probe_block": least(assigned_block, other_block),
            "label": when(assigned_block == other_block, col("node")).otherwise(
                assigned_block
            ),
            "is_probe": lit(True),
        }
    )


def linked_pairs(
    circles: DataFrame,
    items: DataFrame,
    scorer_of: ScorerFactory,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return distinct links as ``low``, ``high`` and ``similarity``; see :func:`linked_groups`."""
    tiles = _build_all_pairs_tiles(_prepare_group_members(circles, items, block_items))
    find_links = partial(_find_scored_links, scorer_of)
    return checkpoint_and_release_shuffles(
        _find_tile_links(
            tiles, items, find_links, "low long, high long, similarity double"
        ).distinct()
    )


def linked_groups(
    circles: DataFrame,
    items: DataFrame,
    matcher_of: MatcherFactory,
    block_items: int = BLOCK_ITEMS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the connected component ``label`` of every ``node`` that has at least one link.

    ``circles`` lists the candidate groups as ``circle`` and ``node`` rows; only nodes in the same
    group are compared. ``items`` must be materialized and holds each node's binary ``payload``.
    The result matches an all-pairs comparison within each group, but a task holds at most two
    blocks of items at a time. ``known`` adds precomputed links as ``low`` and ``high`` columns,
    and must also be materialized.
    """
    members = _prepare_group_members(circles, items, block_items)
    find_links = partial(_find_spanning_links, matcher_of)
    links = _find_tile_links(_build_intra_block_tiles(members), items, find_links)
    links = links if known is None else links.union(known)
    labels = connected_components(links)
    multi_block_members = members.filter(col("blocks") > 1)
    if multi_block_members.isEmpty():
        return labels
    cross_block_links = _find_tile_links(
        _build_cross_block_tiles(multi_block_members, labels), items, find_links
    )
    return (
        labels
        if cross_block_links.isEmpty()
        else connected_components(links.union(cross_block_links))
    )
