"""Test task parallelism and disk usage during log ingestion. All data is synthetic."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

from feedlens.lineage import get_shared_dir
from feedlens.plans import ingest
from feedlens.sinks.tables import OutputFolder
from feedlens.sinks.tsv import write_tsv
from feedlens.sources.tables import LOG_TABLES, read_table
from tests.datasets import YESTERDAY_NOON, message, view, write_tables
from tests.support import list_data_files, collect_sorted_rows, session_with

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
SIX_DAY_EVENTS = [
    view(user, YESTERDAY_NOON - timedelta(days=user % 6)) for user in range(1200)
]


def get_writer_task_ids(table_dir: str) -> set[str]:
    return {Path(name).name.split("-")[1] for name in list_data_files(table_dir)}


def test_load_sorts_single_input_file_across_multiple_tasks(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "data", feed_actions=SIX_DAY_EVENTS)
    counts_df = ingest.feed_log_load(
        session_with(spark, SMALL_PARTITION_SETTINGS), data_dir, output=output
    )
    assert (
        collect_sorted_rows(counts_df, "verdict", "row_count", "users")
        == [("ok", 200, 200)] * 6
    )
    assert len(get_writer_task_ids(f"{output}/feed_actions.parquet")) > 1


def test_merge_sorts_single_input_file_across_multiple_tasks(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "data", feed_actions=SIX_DAY_EVENTS)
    counts_df = ingest.feed_extract_merge(
        session_with(spark, SMALL_PARTITION_SETTINGS), data_dir, output=output
    )
    assert collect_sorted_rows(counts_df, "rows_before", "rows_added") == [(200, 0)] * 6
    assert len(get_writer_task_ids(f"{output}/merged_feed")) > 1


def test_gzipped_dumps_are_imported_without_a_checkpoint(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "data", feed_actions=SIX_DAY_EVENTS, message_actions=[message(1, 2)]
    )
    dumps = OutputFolder(spark, tmp_path / "dumps")
    checkpoint_dir = urlparse(get_shared_dir(spark)).path
    logs = {name: read_table(spark, data_dir, name) for name in LOG_TABLES}
    for name, log_df in logs.items():
        write_tsv(dumps, f"{name}.tsv", log_df.drop("ingested_at"), gzipped=True)
    assert {Path(name).suffix for name in list_data_files(dumps.path)} == {".gz"}
    files_before = list_data_files(checkpoint_dir)
    ingest.import_log_dumps(spark, dumps.path, output=output)
    assert list_data_files(checkpoint_dir) <= files_before
    for name, log_df in logs.items():
        assert collect_sorted_rows(
            read_table(spark, output, name)
        ) == collect_sorted_rows(log_df)
