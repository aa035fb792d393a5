"""Jobs that load, repair and audit the slice table: six daily measures by OS, gender and age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.profiles import PROFILE_COLUMNS, sender_profiles
from feedlens.operators.slices import (
    drop_null_slices,
    count_excluded_messages,
    aggregate_joined_slices,
    build_user_cube,
    repaired_slices,
    aggregate_slices,
)
from feedlens.operators.user_days import aggregate_message_user_days
from feedlens.periods import ALL_TIME, Period
from feedlens.plans.defaults import RUN_DATE
from feedlens.plans.user_facts import user_day_facts
from feedlens.sinks.tables import OutputFolder, Table
from feedlens.sources.schemas import SLICES_SCHEMA
from feedlens.sources.tables import read_logs, read_messages, read_table, stream_log
from feedlens.streaming.runner import StreamRunner
from feedlens.streaming.stores import ProfileStore


def _get_slice_table(folder: OutputFolder, name: str = "slices") -> Table:
    return folder.table(name, SLICES_SCHEMA, "event_date")


def _load_stored_profiles(
    spark: SparkSession, data_dir: str, folder: OutputFolder
) -> DataFrame:
    def read_profile_stream(max_files: int | None) -> DataFrame:
        messages = stream_log(
            spark, data_dir, "message_actions", max_files, may_repeat=True
        )
        return messages.select("user_id", *PROFILE_COLUMNS)

    store = ProfileStore(folder)
    StreamRunner(folder).run("sender_profiles", read_profile_stream, store.merge)
    return store.profiles.read()


def daily_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    append: bool = False,
    remember_profiles: bool = False,
    catalog_name: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load yesterday's slices into the ``slices`` table, and return the stored partition.

    Messages are counted only for users who both sent and received, and a user with several profiles
    is counted once per attribute combination. A retry overwrites the partition; with ``append`` it
    writes duplicate rows instead.

    Sender profiles come from a full scan of the message log. If its files are only ever added,
    ``remember_profiles`` can persist the profiles in a table and read new files incrementally.
    ``catalog_name``, such as ``analytics.slices``, also registers the table in Spark's catalog.
    """
    folder = OutputFolder(spark, output)
    yesterday = Period.days_before(run_date, 1)
    if remember_profiles:
        profiles = _load_stored_profiles(spark, data_dir, folder)
    else:
        profiles = sender_profiles(read_messages(spark, data_dir))
    slices_df = aggregate_joined_slices(
        *read_logs(spark, data_dir, yesterday), profiles
    )
    table = _get_slice_table(folder)
    if append:
        table.append(slices_df)
    else:
        table.replace_days(slices_df, yesterday)
    if catalog_name:
        table.register(catalog_name)
    return table.read_days(yesterday)


def union_slices(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compute a period's OS, gender and age slices as the daily load does, without writing them."""
    profiles = sender_profiles(read_messages(spark, data_dir))
    return aggregate_joined_slices(*read_logs(spark, data_dir, period), profiles)


def dimension_slice(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compute slices with no dropped or double-counted users, without writing them.

    Each active user or message recipient is counted once, under a null dimension value if
    necessary, so that the three dimensions have equal totals.
    """
    return aggregate_slices(user_day_facts(spark, data_dir, period=period))


def slices_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_TIME,
    output: str | None = None,
) -> DataFrame:
    """Backfill the ``slices`` table in one pass, counting each user once.

    Without a period, partitions for dates in the logs are overwritten and older ones are kept.
    """
    table = _get_slice_table(OutputFolder(spark, output))
    table.replace_days(dimension_slice(spark, data_dir, period=period), period)
    return table.read()


def slices_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Reload recent ``slices`` partitions to include late-arriving rows and repair bad loads.

    The table is seeded from ``slice_history``. No other partitions are rewritten.
    """
    table = _get_slice_table(OutputFolder(spark, output))
    period = Period.days_before(run_date, days)
    table.seed(read_table(spark, data_dir, "slice_history"))
    table.replace_days(
        drop_null_slices(dimension_slice(spark, data_dir, period=period)), period
    )
    return table.read()


def slice_history_repair(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a copy of ``slice_history`` without the duplicates caused by retries.

    Returns the deduplicated rows with their copy counts and conflict flags.
    """
    repaired_df = repaired_slices(read_table(spark, data_dir, "slice_history"))
    _get_slice_table(OutputFolder(spark, output), "repaired_slices").overwrite(
        repaired_df
    )
    return repaired_df


def slice_loss_audit(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Reconcile the daily outputs with the message log by counting excluded users and messages."""
    feed, messages = read_logs(spark, data_dir, period)
    return count_excluded_messages(feed, aggregate_message_user_days(messages))


def slice_cube(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Build a cube of daily metrics over OS, gender and age, with exact distinct user counts."""
    return build_user_cube(*read_logs(spark, data_dir, period))
