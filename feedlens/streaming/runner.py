"""Runner for a job's Structured Streaming query."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedlens.sinks.tables import OutputFolder

BatchMergeFn = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRunner:
    """Processes the backlog ``files_per_batch`` at a time, then exits unless ``every`` is set.

    With a trigger interval such as ``"1 minute"``, the stream keeps running until stopped and
    processes all new files on each trigger. Checkpoints are stored in the output folder, so a job
    restarted on the same folder resumes where it left off.
    """

    folder: OutputFolder
    every: str | None = None
    files_per_batch: int | None = None

    def run(
        self,
        name: str,
        create_stream: Callable[[int | None], DataFrame],
        merge: BatchMergeFn,
        caught_up: Callable[[], None] = lambda: None,
    ) -> None:
        """Call ``merge`` with each micro-batch and its ID. The last batch may be replayed.

        ``create_stream`` builds the stream given the maximum files per batch. ``caught_up`` is
        called whenever the backlog is drained, so its results do not depend on file order or
        batch boundaries.
        """

        def merge_and_finalize(batch_df: DataFrame, batch_id: int) -> None:
            merge(batch_df, batch_id)
            caught_up()

        self._query(name, create_stream(self.files_per_batch), merge, availableNow=True)
        caught_up()
        if self.every:
            self._query(
                name, create_stream(None), merge_and_finalize, processingTime=self.every
            )

    def _query(
        self, name: str, stream_df: DataFrame, merge: BatchMergeFn, **trigger
    ) -> None:
        checkpoint_root = self.folder.location / "progress" / name
        # Spark won't reuse the checkpoint of a query that stopped before its first batch.
        resumable_dirs = checkpoint_root.names("*/offsets/[0-9]*")
        checkpoint = checkpoint_root / (
            resumable_dirs[0] if resumable_dirs else str(uuid.uuid4())
        )
        writer = stream_df.writeStream.foreachBatch(merge).trigger(**trigger)
        query = writer.option("checkpointLocation", checkpoint.path).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
