"""Exact distinct user counts across multiple grouping sets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, count, grouping, when

from feedlens.functions.metrics import totals


def count_users_by_grouping_set(
    df: DataFrame,
    key_cols: Sequence[str],
    grouping_sets: Iterable[Sequence[str]],
    measures: Sequence[str],
) -> DataFrame:
    """Count distinct users as ``people`` and sum ``measures`` by ``key_cols`` and each grouping set.

    ``df`` has one row per key, ``user_id`` and combination of attribute values. ``subset`` lists the
    attributes that a result row is grouped by; the others are null.

    Only users with multiple rows per key can be double-counted. All other user IDs are set to null
    so their rows aggregate before the shuffle, which would otherwise carry every user once per
    grouping set.
    """
    grouping_sets = list(grouping_sets)
    attributes = list(dict.fromkeys(name for cols in grouping_sets for name in cols))
    user_key = [*key_cols, "user_id"]
    has_multiple_rows = count("*").over(Window.partitionBy("user_id", *key_cols)) > 1
    grouping_label = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in attributes)
    )
    return (
        df.withColumn("user_id", when(has_multiple_rows, col("user_id")))
        .groupingSets(
            [[*user_key, *cols] for cols in grouping_sets], *user_key, *attributes
        )
        .agg(
            grouping_label.alias("subset"),
            when(col("user_id").isNull(), count("*")).otherwise(1).alias("people"),
            *totals(*measures),
        )
        .groupBy(*key_cols, "subset", *attributes)
        .agg(*totals("people", *measures))
    )
