"""Running aggregates, quantiles and row indexes over groups of any size.

A regular window sorts an entire group in one task. These operators split each group into ordered
blocks, sort each block independently, and combine only one summary row per block. Group keys must
not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    nvl,
    pmod,
    when,
    xxhash64,
)

from feedlens.functions import ColumnOrName, as_column
from feedlens.lineage import materialize

_BLOCKS_PER_DOUBLING = 1024
_SMALLEST_EXPONENT = -1075
_HASH_BLOCKS = 16384

_COMBINE = {
    F.sum: lambda left, right: nvl(left, lit(0)) + nvl(right, lit(0)),
    F.min: least,
    F.max: greatest,
}


def magnitude_block(value: ColumnOrName) -> Column:
    """Map a finite value to a non-decreasing log-scale block ID; a block spans 0.07% of its value."""
    value = as_column(value)
    block = ceil((log2(F.abs(value)) - _SMALLEST_EXPONENT) * _BLOCKS_PER_DOUBLING)
    return when(value > 0, block).when(value < 0, -block).otherwise(0)


def with_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[ColumnOrName], Column],
    columns: Mapping[str, ColumnOrName],
    *,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    blocks_per_tier: int | None = None,
) -> DataFrame:
    """Add aggregates over a group's preceding rows (``<name>_before``) and all rows (``<name>_overall``).

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``. Rows are ordered by ``block`` and then by
    ``order``. ``df`` is read twice, so it should be materialized. If a group can have very many
    numbered blocks, set ``blocks_per_tier`` to process the block summaries in blocks as well.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*by)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(*preceding_frame)
    preceding_in_block = (
        Window.partitionBy("_block", *by).orderBy(*order).rowsBetween(*preceding_frame)
    )

    blocked_df = df.withColumn("_block", block)
    summaries = blocked_df.groupBy(*by, "_block").agg(
        *(agg_func(column).alias(name) for name, column in columns.items())
    )
    if blocks_per_tier:
        summaries = materialize(summaries.withColumnRenamed("_block", "_member"))
        tier = floor(col("_member") / blocks_per_tier)
        summary_cols = {name: name for name in columns}
        prefix_aggs = with_running_aggregate(
            summaries, agg_func, summary_cols, by=by, order=["_member"], block=tier
        )
        prefix_aggs = prefix_aggs.drop(*columns).withColumnRenamed("_member", "_block")
    else:
        prefix_aggs = summaries.select(
            *by,
            "_block",
            *(
                agg_func(name).over(preceding_blocks).alias(f"{name}_before")
                for name in columns
            ),
            *(
                agg_func(name).over(group_window).alias(f"{name}_overall")
                for name in columns
            ),
        )
    combine = _COMBINE[agg_func]
    running_exprs = {
        f"{name}_before": combine(
            f"{name}_before", agg_func(column).over(preceding_in_block)
        )
        for name, column in columns.items()
    }
    return (
        blocked_df.join(prefix_aggs, ["_block", *by])
        .withColumns(running_exprs)
        .drop("_block")
    )


def cumulative_counts(
    values: DataFrame, by: Sequence[str], **counts: Column
) -> DataFrame:
    """Compute ``counts`` per distinct non-null ``value``, with cumulative sums over smaller values.

    Ties are aggregated first, so frequently repeated values don't cause skew.
    """
    value_counts = materialize(
        values.filter(col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    columns = {name: name for name in counts}
    return with_running_aggregate(
        value_counts,
        F.sum,
        columns,
        by=by,
        order=["value"],
        block=magnitude_block("value"),
    )


def exact_quantiles(
    values: DataFrame, by: Sequence[str], **quantiles: float
) -> DataFrame:
    """Compute the count ``n`` and the named, linearly interpolated quantiles of ``value`` per group."""
    first_rank = col("rows_before")
    n = col("rows_overall")

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (first_rank <= rank) & (rank < first_rank + col("rows"))
        return F.max(when(contains_rank, col("value")))

    def interpolate_quantile(probability: float) -> Column:
        rank = (n - 1) * float(probability)
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return (
        cumulative_counts(values, by, rows=F.count("*"))
        .groupBy(*by)
        .agg(
            F.max(n).alias("n"),
            *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
        )
    )


def with_row_index(df: DataFrame, by: Sequence[str], key_col: str) -> DataFrame:
    """Add a contiguous, zero-based ``index`` within each group, independent of input order."""
    block = pmod(xxhash64(key_col), _HASH_BLOCKS)
    indexed_df = with_running_aggregate(
        df, F.sum, {"rows": lit(1)}, by=by, order=[key_col], block=block
    )
    return indexed_df.select(*df.columns, col("rows_before").alias("index"))
