"""Pack document pieces into as few training sequences as possible.

Best-fit decreasing builds the initial packing. A local search then moves and swaps pieces between
underfull bins, always increasing the sum of squared bin loads. This shifts load from lighter bins
to fuller ones, until some are empty.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from feedlens.llm.corpus import ScratchTable

Bin = list[int]


class _SizeBuckets:
    """Stacks of items keyed by size, with a bitmask that tracks the non-empty stacks."""

    def __init__(self):
        self._stacks, self._stocked = defaultdict(list), 0

    def put(self, size: int, item: object) -> None:
        self._stacks[size].append(item)
        self._stocked |= 1 << size

    def take(self, size: int) -> object:
        if len(self._stacks[size]) == 1:
            self._stocked ^= 1 << size
        return self._stacks[size].pop()

    def smallest_from(self, size: int) -> int | None:
        mask = self._stocked >> size
        return size + (mask & -mask).bit_length() - 1 if mask else None

    def largest_up_to(self, size: int) -> int:
        """Return the largest available size that is at most ``size``, or -1 if there is none."""
        return (self._stocked & (2 << size) - 1).bit_length() - 1


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the bin where it leaves the least free space."""
    bins, bins_by_free_space = [], _SizeBuckets()
    for length in sorted(lengths, reverse=True):
        free_space = bins_by_free_space.smallest_from(length)
        if free_space is None:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            best_bin = bins_by_free_space.take(free_space)
        best_bin.append(length)
        bins_by_free_space.put(free_space - length, best_bin)
    return bins


def _lots(bin_items: Bin) -> Iterator[tuple[int, ...]]:
    """Yield the subsets a bin can exchange: each distinct length and each distinct pair."""
    distinct = sorted(set(bin_items))
    yield from ((length,) for length in distinct)
    yield from combinations(distinct, 2)
    yield from ((length, length) for length in distinct if bin_items.count(length) > 1)


class _ExchangeIndex:
    """Exchangeable subsets indexed by total length. Ties go to the least loaded bin."""

    def __init__(self, bins: list[Bin]):
        self._bins = bins
        self._lots = _SizeBuckets()
        self._versions = [0] * len(bins)
        for bin_id in range(len(bins)):
            self.offer(bin_id)

    def withdraw(self, bin_id: int) -> None:
        self._versions[bin_id] += 1

    def offer(self, bin_id: int) -> None:
        self.withdraw(bin_id)
        for subset in _lots(self._bins[bin_id]):
            self._lots.put(sum(subset), (bin_id, self._versions[bin_id], subset))

    def largest(self, lower: int, upper: int) -> tuple[int, tuple[int, ...]] | None:
        """Return the bin id and subset with the largest size in ``(lower, upper]``, if any."""
        while (size := self._lots.largest_up_to(upper)) > lower:
            bin_id, version, subset = entry = self._lots.take(size)
            if version == self._versions[bin_id]:
                self._lots.put(size, entry)
                return bin_id, subset
        return None


def _find_best_exchange(
    bin_items: Bin, free_space: int, index: _ExchangeIndex
) -> tuple | None:
    """Return the outgoing subset, partner bin id and incoming subset that best fill a bin."""
    best, best_gain = None, 0
    for outgoing in ((), *_lots(bin_items)):
        size = sum(outgoing)
        if candidate := index.largest(size + best_gain, size + free_space):
            best = (outgoing, *candidate)
            best_gain = sum(candidate[1]) - size
    return best


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by exchanging with lighter bins. Return whether any improved."""
    underfull = sorted((b for b in bins if sum(b) < capacity), key=sum, reverse=True)
    index, improved = _ExchangeIndex(underfull), False
    for bin_id, bin_items in enumerate(underfull):
        index.withdraw(bin_id)
        while bin_items and (
            exchange := _find_best_exchange(bin_items, capacity - sum(bin_items), index)
        ):
            outgoing, partner_id, incoming = exchange
            for subset, source, target in (
                (outgoing, bin_items, underfull[partner_id]),
                (incoming, underfull[partner_id], bin_items),
            ):
                for length in subset:
                    source.remove(length)
                    target.append(length)
            index.offer(partner_id)
            improved = True
    return improved


def pack_lengths(
    lengths: Sequence[int], capacity: int, max_passes: int = 20
) -> list[Bin]:
    """Pack lengths into bins, stopping early if no exchange helps or the lower bound is reached."""
    bins, min_bins = best_fit_decreasing(lengths, capacity), ceil(
        sum(lengths) / capacity
    )
    for _ in range(max_passes):
        if len(bins) <= min_bins or not _run_exchange_pass(bins, capacity):
            break
        bins = [bin_items for bin_items in bins if bin_items]
    return bins


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    max_passes: int = 20,
    pieces_per_shard: int = 50_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces are keyed by ``doc_id`` and ``piece`` and have a ``length`` from 1 to ``capacity``, as
    produced by :func:`~feedlens.llm.tokens.tokenize_documents`. They are hash-partitioned into
    shards that are packed independently. Each shard therefore has the length distribution of the
    whole corpus, and wastes less than one sequence on rounding. Pieces of equal length are placed
    in key order, so the result doesn't depend on row order. Empty input produces an empty result.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved.
    """
    pieces = ScratchTable(pieces.drop("sequence_id", "offset")).rows
    num_shards = max(1, ceil(pieces.count() / pieces_per_shard))

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = table["length"].to_pylist()
        if lengths[-1] > capacity:
            raise ValueError(
                f"a piece of {lengths[-1]} tokens fits no sequence of {capacity}"
            )
        placements = []
        for bin_id, bin_items in enumerate(pack_lengths(lengths, capacity, max_passes)):
            offset = 0
            for length in bin_items:
                placements.append((length, bin_id, offset))
                offset += length
        _, bin_ids, offsets = np.array(sorted(placements)).T
        sequence_ids = bin_ids * num_shards + table["shard"][0].as_py()
        columns = [table["doc_id"], table["piece"], sequence_ids, offsets]
        return pa.table(columns, ["doc_id", "piece", "sequence_id", "offset"])

    shard = pmod(xxhash64("doc_id", "piece"), num_shards).alias("shard")
    placements_df = (
        pieces.select("doc_id", "piece", "length", shard)
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    return pieces.join(placements_df, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids``, ``length`` and ``pieces`` (attention boundaries)."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        )
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )
