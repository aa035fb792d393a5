"""User profile attributes, which are logged on every event and can vary for the same user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, grouping, struct, when

from feedlens.functions.metrics import totals
from feedlens.functions.times import event_date
from feedlens.lineage import materialize
from feedlens.operators.frames import unpivot_dimensions, union_by_name
from feedlens.operators.joins import lookup
from feedlens.sources.schemas import ATTRIBUTES

PROFILE_COLUMNS = ("os", "gender", "age")


def sender_profiles(messages: DataFrame) -> DataFrame:
    """Return the distinct attribute combinations for each message sender."""
    return messages.select("user_id", *PROFILE_COLUMNS).distinct()


def aggregate_max_attributes(
    df: DataFrame,
    key_cols: Sequence[str],
    attributes: Sequence[str],
    count_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the maximum non-null value of each attribute per key, plus any ``count_aggs``.

    Spark uses sort aggregation for the max of a string, so rows with equal strings are first
    combined with a hash aggregation.
    """
    string_cols = [
        name for name, dtype in df.select(*attributes).dtypes if dtype == "string"
    ]
    max_aggs = {name: F.max(name).alias(name) for name in attributes}
    non_string_aggs = [agg for name, agg in max_aggs.items() if name not in string_cols]
    partial_df = df.groupBy(*key_cols, *string_cols).agg(*non_string_aggs, *count_aggs)
    count_cols = partial_df.drop(*key_cols, *attributes).columns
    return partial_df.groupBy(*key_cols).agg(*max_aggs.values(), *totals(*count_cols))


def get_latest_profiles(events: DataFrame) -> DataFrame:
    """Return each user's latest attributes, with first-seen and last-seen timestamps."""
    seen_cols = col("time").alias("first_seen"), col("time").alias("last_seen")
    return merged_profiles(
        events.select("user_id", *seen_cols, "ingested_at", *ATTRIBUTES)
    )


def merged_profiles(*profiles: DataFrame) -> DataFrame:
    """Keep each user's latest profile, breaking ties by latest ingestion, then greatest attributes.

    This is a total ordering, so the merge is commutative and idempotent.
    """
    latest = F.max(struct("last_seen", "ingested_at", *ATTRIBUTES))
    return (
        union_by_name(*profiles)
        .groupBy("user_id")
        .agg(F.min("first_seen").alias("first_seen"), latest.alias("latest"))
        .select("user_id", "first_seen", "latest.*")
    )


def find_attribute_conflicts(events: DataFrame) -> DataFrame:
    """Return one row per user and attribute with multiple values, counting null as a value."""
    daily_counts = materialize(
        events.groupBy("user_id", event_date(), *ATTRIBUTES).agg(
            count("*").alias("rows")
        )
    )
    profile_counts = (
        daily_counts.select("user_id", *ATTRIBUTES)
        .distinct()
        .groupBy("user_id")
        .count()
    )
    conflicting_users = lookup(profile_counts.filter(col("count") > 1))

    key_cols = ["user_id", "dimension"]
    is_value_group = ~col("is_day")
    rows_per_value = when(is_value_group, col("rows"))
    # A cell is a (value, day) pair. Grouping sets sum cells per value and count them per day in one pass.
    return (
        unpivot_dimensions(
            daily_counts.join(conflicting_users, "user_id", "semi"), ATTRIBUTES
        )
        .groupBy(*key_cols, "dimension_value", "event_date")
        .agg(F.sum("rows").alias("rows"))
        .groupingSets(
            [[*key_cols, "dimension_value"], [*key_cols, "event_date"]],
            *key_cols,
            "dimension_value",
            "event_date"
        )
        .agg(
            (grouping("event_date") == 0).alias("is_day"),
            F.sum("rows").alias("rows"),
            count("*").alias("cells"),
        )
        .groupBy("user_id", col("dimension").alias("attribute"))
        .agg(
            count_if(is_value_group).alias("value_count"),
            bool_or(is_value_group & col("dimension_value").isNull()).alias("has_null"),
            (F.sum(rows_per_value) - F.max(rows_per_value)).alias("minority_rows"),
            count_if(col("is_day") & (col("cells") > 1)).alias("conflict_days"),
        )
        .filter(col("value_count") > 1)
    )
