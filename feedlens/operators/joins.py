"""Joins that choose their strategy from the measured size of the data."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    from_json,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from feedlens.functions.hashing import single_bit
from feedlens.lineage import materialize_and_measure
from feedlens.operators.frames import union_by_name

BROADCAST_LIMIT_SETTING = "spark.feedlens.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_MAX_HOT_KEYS = 400
# Salts are hash-partitioned, so balancing a few partitions takes many more salts than partitions.
_MIN_SALT_BUCKETS = 128

_BYTES_PER_WORD = 24


def _estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of flat rows, including strings."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    fixed_bytes = lit(8 * (len(rows.columns) + 1))
    return zeroifnull(
        F.sum(sum((zeroifnull(octet_length(c)) for c in string_cols), fixed_bytes))
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized rows and whether they are small enough to broadcast."""
    rows, metrics = materialize_and_measure(rows, size=_estimate_size_bytes(rows))
    return rows, metrics["size"] <= _get_broadcast_limit(rows.sparkSession)


def lookup(rows: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join, which has few rows per key.

    It is materialized and broadcast if small enough. Otherwise it uses a sort-merge join, and since
    it is then a plain scan, adaptive query execution can split the other side's skewed partitions.
    """
    rows, can_broadcast = _materialize_and_check_size(rows)
    return broadcast(rows) if can_broadcast else rows.hint("merge")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to handle skew in ``rows``.

    A first, bounded-memory pass finds keys with more than one partition's share of the rows. It
    scans ``rows``, or ``census`` if given, a cheaper DataFrame with the same keys. Rows with hot
    keys are salted by a hash of their content. Their matches in ``lookup_df`` are replicated for
    every salt, so there should be few per key. Join keys must have the same types on both sides.
    """
    num_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_HOT_KEYS
    )
    key_hash = xxhash64(*join_keys)
    keys_df = (rows if census is None else census).select(key_hash.alias("key"))
    hot_keys = keys_df.freqItems(["key"], 1 / num_partitions).first()[0]
    hot_key_array = from_json(lit(json.dumps(hot_keys)), "array<long>")
    num_salts = when(
        array_contains(hot_key_array, key_hash), max(num_partitions, _MIN_SALT_BUCKETS)
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join raw events to ``lookup_df`` by broadcast if it is small, else with :func:`salted_join`."""
    lookup_df, can_broadcast = _materialize_and_check_size(lookup_df)
    if can_broadcast:
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, how, census)


def null_safe_filter_join(
    rows: DataFrame, other_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``semi`` or ``anti`` join that treats null keys as equal."""
    keys_df = other_df.select(*(col(name).alias(f"other_{name}") for name in join_keys))
    return rows.join(
        keys_df, [col(name).eqNullSafe(col(f"other_{name}")) for name in join_keys], how
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` with a fixed-size Bloom filter built from ``keys_df``.

    Each key's hash sets two bits in one word. A row cannot match unless both of its bits are set.
    """
    num_words = _get_broadcast_limit(keys_df.sparkSession) // _BYTES_PER_WORD
    if num_words < 1:
        return df
    key_hash = xxhash64(*keys_df.columns)
    word_index = shiftrightunsigned(key_hash, 12) % num_words
    mask = single_bit(key_hash).bitwiseOR(single_bit(shiftright(key_hash, 6)))
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    may_match = (word_index == col("word")) & (col("bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bitmap), may_match, "semi")


def find_new_keys(keys_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``keys_df`` missing from ``existing_df``, treating nulls as equal.

    Uses a single aggregation over both sides, which deduplicates keys before the shuffle. Reads
    ``keys_df`` more than once.
    """
    existing_df = apply_bloom_filter(existing_df.select(*keys_df.columns), keys_df)
    return (
        union_by_name(keys_df, existing_df.withColumn("is_known", lit(True)))
        .groupBy(*keys_df.columns)
        .agg(count("is_known").alias("known_copies"))
        .filter(col("known_copies") == 0)
        .drop("known_copies")
    )


def find_new_rows(
    rows: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Reads ``rows`` more than once."""
    return null_safe_filter_join(
        rows, find_new_keys(rows.select(*join_keys), existing_df), join_keys, "semi"
    )
