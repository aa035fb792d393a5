"""Find the hashed keys that occur in more than one owner, at corpus scale.

Deduplication generates a key for nearly every word of a corpus, and most keys occur once. As Spark
rows they would be several times larger than the text, so they are shuffled as packed binary values,
one per input slice and key shard.
"""

from collections.abc import Callable
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import length

from feedlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    factorize,
    mixed,
    concat_ranges,
    find_run_offsets,
)
from feedlens.llm.corpus import map_slices

Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]

_KEYS_PER_SHARD = 750_000
_MOST_DESTINATIONS = 5000

_RECORD_DTYPE = np.dtype(
    [("key", "<u8"), ("owner", "<i8"), ("place", "<i4"), ("status", "u1")]
)
_ALONE, _SHARED, _LATER = range(3)
_PACKED_SCHEMA = "shard int, records binary"


def _assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def _owner_hashes(records: np.ndarray) -> np.ndarray:
    return mixed(records["owner"].astype(np.uint64))


def _transpose_bytes(
    data: np.ndarray, sizes: np.ndarray, to_planes: bool
) -> np.ndarray:
    """Transpose each segment of records to or from byte planes, which compress better.

    Adjacent segments of equal size are transposed together, so many small ones take few iterations.
    """
    transposed = np.empty_like(data)
    byte_offsets = (sizes_to_offsets(sizes) * _RECORD_DTYPE.itemsize).tolist()
    for start, end in pairwise(find_run_offsets(sizes).tolist()):
        shape = (
            (-1, _RECORD_DTYPE.itemsize) if to_planes else (_RECORD_DTYPE.itemsize, -1)
        )
        span = slice(byte_offsets[start], byte_offsets[end])
        source = data[span].reshape(end - start, *shape).transpose(0, 2, 1)
        transposed[span].reshape(source.shape)[:] = source
    return transposed


def _pack(
    records: np.ndarray, group_ids: np.ndarray, order: np.ndarray | None = None
) -> list:
    """Return the distinct group ids and one binary value of serialized records per group.

    ``order`` must keep each group contiguous.
    """
    order = np.argsort(group_ids, kind="stable") if order is None else order
    offsets = find_run_offsets(group_ids[order])
    size_order = np.argsort(np.diff(offsets))
    starts = offsets[size_order]
    sizes = np.diff(offsets)[size_order]
    data = records.take(order[concat_ranges(starts, sizes)]).view(np.uint8)
    values = to_binary_array(
        _transpose_bytes(data, sizes, True),
        sizes_to_offsets(sizes) * _RECORD_DTYPE.itemsize,
    )
    return [group_ids[order[starts]].astype(np.int64), values]


def _unpack(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, values), np.int64) // _RECORD_DTYPE.itemsize
    data = _transpose_bytes(np.frombuffer(b"".join(values), np.uint8), sizes, False)
    return data.view(_RECORD_DTYPE), sizes


def _unpack_shard(shard: pa.Table) -> np.ndarray:
    return _unpack(sorted(shard["records"].to_pylist(), key=len))[0]


class SharedOccurrences(NamedTuple):
    """Occurrences of shared keys, sorted by row and then by position.

    ``later`` is true where an owner with a smaller id also has the key.
    """

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    later: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Decode the ``shared`` column of :func:`find_shared_keys`, treating nulls as empty."""
        records, sizes = _unpack(column.fill_null(b"").to_pylist())
        rows = np.repeat(np.arange(len(sizes)), sizes)
        return cls(
            records["key"].copy(), rows, records["place"], records["status"] == _LATER
        )


def _order(keys: np.ndarray) -> np.ndarray:
    """Return the indices of possible duplicate keys, sorted by key. Most unique keys are omitted.

    Sorting values is much faster than an argsort, so the indices are packed into the keys' low bits.
    """
    index_bits = len(keys).bit_length()
    tagged = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    same_prefix = np.zeros(len(keys) + 1, bool)
    same_prefix[1:-1] = (tagged[1:] ^ tagged[:-1]) >> index_bits == 0
    candidates = (
        tagged[same_prefix[1:] | same_prefix[:-1]] & (1 << index_bits) - 1
    ).astype(np.int64)
    return candidates[np.argsort(keys[candidates], kind="stable")]


def _update_statuses(records: np.ndarray) -> None:
    """Flag, in place, records whose key has several owners in this batch. Statuses never decrease."""
    order = _order(records["key"])
    candidates = records.take(order)
    owners = candidates["owner"].copy()
    offsets = find_run_offsets(candidates["key"])
    min_owner, max_owner = (
        np.repeat(ufunc.reduceat(owners, offsets[:-1]), np.diff(offsets))
        for ufunc in (np.minimum, np.maximum)
    )
    status = np.select(
        [owners > min_owner, owners < max_owner], [_LATER, _SHARED], _ALONE
    )
    records["status"][order] = np.maximum(candidates["status"], status)


def _route_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Route the records of each key's smallest owner by key, and the rest by owner.

    The rest already have their final status, so they can be spread across shards to avoid skew.
    """
    _update_statuses(records)
    return records, np.where(
        records["status"] == _LATER, _owner_hashes(records), records["key"]
    )


def _route_by_owner(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _update_statuses(records)
    shared = records.compress(records["status"] != _ALONE)
    return shared, _owner_hashes(shared)


class _ShuffleStage(NamedTuple):
    """A shuffle that moves each record into the range of ``span`` shards containing its destination."""

    route: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    shards: int
    span: int

    def send(self, records: np.ndarray, origin: int) -> list:
        records, hashes = self.route(records)
        span_ids, values = _pack(
            records, _assign_shards(hashes, self.shards // self.span)
        )
        return [(span_ids * self.span + origin % self.span).astype(np.int32), values]


def _plan_shuffle_stages(num_shards: int) -> list[_ShuffleStage]:
    """Plan the shuffles by key and then by owner, resolving one digit of the shard id per stage.

    Bounding the fan-out per stage keeps the packed values large regardless of the shard count. One
    stage per route handles about 20 GB of text, and two handle 100 TB.
    """
    num_digits = next(n for n in count(1) if _MOST_DESTINATIONS**n >= num_shards)
    base = ceil(num_shards ** (1 / num_digits))
    spans = [base**digit for digit in reversed(range(num_digits))]
    routes = _route_by_key, _route_by_owner
    return [
        _ShuffleStage(route, base**num_digits, span)
        for route in routes
        for span in spans
    ]


def find_shared_keys(
    df: DataFrame,
    owner_col: str,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    expected_keys: int,
) -> DataFrame:
    """Return one row per owner that shares keys with another, with its occurrences of those keys.

    ``owner_col`` names a unique integer column. For a batch of rows, ``extract_occurrences`` returns
    uniformly distributed 64-bit keys, each key's row index, and its position in that row. The result
    has the occurrence ``count`` and the packed occurrences in ``shared``, which
    :class:`SharedOccurrences` decodes. ``expected_keys`` is only used to size the shards. Hot keys
    are reduced map-side before every shuffle.
    """
    spark = df.sparkSession
    num_shards = max(
        spark.sparkContext.defaultParallelism, ceil(expected_keys / _KEYS_PER_SHARD)
    )
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_shards
    )
    first_stage, *remaining_stages = _plan_shuffle_stages(num_shards)

    def route_batch(batch: pa.RecordBatch) -> list:
        (keys, row_indices, positions), owners = (
            extract_occurrences(batch),
            batch[owner_col].to_numpy(),
        )
        records = np.zeros(len(keys), _RECORD_DTYPE)
        records["key"], records["owner"], records["place"] = (
            keys,
            owners[row_indices],
            positions,
        )
        return first_stage.send(
            records, origin=mixed(owners[:1].astype(np.uint64)).item()
        )

    def make_shard_router(stage: _ShuffleStage) -> Callable[[pa.Table], pa.Table]:
        return lambda shard: pa.table(
            stage.send(_unpack_shard(shard), origin=shard["shard"][0].as_py()),
            ["shard", "records"],
        )

    def pack_by_owner(shard: pa.Table) -> pa.Table:
        records = _unpack_shard(shard)
        _, owner_codes = factorize(records["owner"])
        order = np.argsort(owner_codes.astype(np.int64) << 32 | records["place"])
        return pa.table(_pack(records, records["owner"], order), [owner_col, "shared"])

    def group_by_shard(packed_df: DataFrame) -> GroupedData:
        """Partition the equally sized shards round-robin and group them; hashing would cause skew."""
        return packed_df.repartitionById(num_partitions, "shard").groupBy("shard")

    # Routing depends on the slice, so sort to ensure that a retried task produces the same slices.
    packed_df = map_slices(
        df.sortWithinPartitions(owner_col), route_batch, _PACKED_SCHEMA
    )
    for stage in remaining_stages:
        packed_df = group_by_shard(packed_df).applyInArrow(
            make_shard_router(stage), _PACKED_SCHEMA
        )
    per_owner_df = group_by_shard(packed_df).applyInArrow(
        pack_by_owner, f"{owner_col} long, shared binary"
    )
    return per_owner_df.withColumn(
        "count", (length("shared") / _RECORD_DTYPE.itemsize).cast("long")
    )
