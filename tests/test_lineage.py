import threading
from unittest.mock import Mock, call

import pytest

from feedlens.lineage import materialize, get_shared_dir
from feedlens.threads import run_concurrently
from tests.support import list_data_files


def mock_session(
    master: str, settings: dict[str, str], checkpoint_dir: str | None = None
) -> Mock:
    """Return a mock SparkSession connected to a cluster."""
    return Mock(
        conf=settings,
        sparkContext=Mock(master=master, getCheckpointDir=lambda: checkpoint_dir),
    )


@pytest.mark.parametrize(
    "in_use, changes",
    [(None, 1), ("file:/tmp/local/app", 1), ("hdfs://host/shared/app", 0)],
)
def test_cluster_uses_configured_checkpoint_dir(in_use, changes):
    session = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, in_use)
    get_shared_dir(session)
    assert (
        session.sparkContext.setCheckpointDir.mock_calls
        == [call("hdfs:///shared")] * changes
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session(master, {}))


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    files_before = list_data_files(shared_dir)
    df = materialize(spark.range(5))
    assert list_data_files(shared_dir) - files_before and df.count() == 5


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    barrier = threading.Barrier(2, timeout=60)
    results = []

    def failing_action():
        barrier.wait()
        raise OSError("a failure made up for the test")

    def slow_action():
        barrier.wait()
        results.append(spark.range(5).count())

    with pytest.raises(OSError):
        run_concurrently(spark, failing_action, slow_action)
    assert results == [5]
