"""Hash bucketing that other systems can reproduce, and bit masks for bitsets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from feedlens.functions import ColumnOrName, as_column

BUCKETS = 50

# Spark's xxhash64 starts from seed 42 and seeds each argument with the previous argument's hash.
# This value hashes to 0, so the next argument gets the standard seed-0 hash.
_ZERO_HASH_INPUT = -365884300664092260
_ID_TYPES = {4: "int", 8: "long"}


def hash_bucket(
    user_id: ColumnOrName, buckets: int = BUCKETS, id_bytes: int = 8
) -> Column:
    """Return the unsigned, seed-0 XXH64 hash of an ID's little-endian bytes, modulo ``buckets``.

    The hash depends on the ID's byte width: use ``id_bytes=4`` to match a system with 32-bit IDs.
    """
    if buckets < 1 or id_bytes not in _ID_TYPES:
        raise ValueError("buckets must be positive, and ids 4 or 8 bytes wide")
    unused_bits = 64 - 8 * id_bytes
    low_bytes = shiftright(
        shiftleft(as_column(user_id).cast("long"), unused_bits), unused_bits
    )
    signed_hash = xxhash64(lit(_ZERO_HASH_INPUT), low_bytes.cast(_ID_TYPES[id_bytes]))
    unsigned_offset = when(signed_hash < 0, 2**64 % buckets).otherwise(0)
    return pmod(pmod(signed_hash, buckets) + unsigned_offset, buckets).cast("int")


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
