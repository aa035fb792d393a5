"""A log-structured table that applies small changes without a full rewrite."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedlens.operators.frames import union_by_name
from feedlens.sinks.tables import Table
from feedlens.sources.files import Location

_PARTS_PER_COMPACTION = 4


class LogStructuredTable:
    """A merge-on-read table stored as a few parts, which ``combine`` reduces to one row per key.

    Each change is written as a new part. Compaction is size-tiered, so a row is rewritten O(log n)
    times, and a large part only after the table has doubled in size. A manifest lists the active
    parts, and writing it commits a change. Commits alternate between two manifest files, so a crash
    at any point leaves the last committed state intact. Directories of superseded parts are reused.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        by_day: bool = False,
    ):
        self._location, self._combine = location, combine
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = ("event_date",) if by_day else ()
        location.claim()
        manifests = [{"version": 0, "parts": [], "marks": {}}]
        for index in range(2):
            with suppress(json.JSONDecodeError):
                manifests.append(json.loads(self._manifest(index).read_text()))
        self._state = max(manifests, key=lambda manifest: manifest["version"])

    @property
    def marks(self) -> dict:
        """Small metadata values committed atomically with the data."""
        return self._state["marks"]

    def is_empty(self) -> bool:
        return not self._state["parts"]

    def has_taken(self, change_id: int | str) -> bool:
        """Return whether this is the last committed change, the only one a restart can replay."""
        return self.marks.get("change") == change_id

    def read(self, days: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the given ``days`` if the table is partitioned ``by_day``."""
        return self._combined(self._state["parts"], days)

    def add(
        self, df: DataFrame, change_id: int | str, *, clustered: bool = False, **marks
    ) -> None:
        """Commit ``df`` (one row per key), unless ``change_id`` is the last committed change.

        ``clustered`` skips the shuffle by date, so each task writes one file per date it holds.
        """
        if self.has_taken(change_id):
            return
        parts = self._state["parts"] + self._written(
            df, self._state["parts"], clustered
        )
        sizes = [part["bytes"] for part in parts]
        candidates = [i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])]
        if (
            candidates
            and len(parts_to_compact := parts[candidates[0] :]) >= _PARTS_PER_COMPACTION
        ):
            parts = parts[: candidates[0]] + self._written(
                self._combined(parts_to_compact), parts
            )
        self._commit(parts, change=change_id, **marks)

    def replace(self, df: DataFrame, **marks) -> None:
        """Overwrite the table with ``df``, which may safely be derived from :meth:`read`."""
        self._commit(self._written(df, self._state["parts"]), **marks)

    def mark(self, **marks) -> None:
        self._commit(self._state["parts"], **marks)

    def _manifest(self, version: int) -> Location:
        return self._location / f"_manifest-{version % 2}.json"

    def _part(self, part_id: int, clustered: bool = False) -> Table:
        return Table(
            self._location / f"part={part_id}",
            self._schema,
            self._partition_by,
            clustered,
        )

    def _combined(self, parts: list[dict], days: Iterable | None = None) -> DataFrame:
        part_dfs = [self._part(part["number"]).read(days) for part in parts]
        if len(part_dfs) > 1:
            return self._combine(union_by_name(*part_dfs)).select(*self._schema.names)
        return part_dfs[0] if part_dfs else self._part(0).read([])

    def _written(
        self, df: DataFrame, active_parts: list[dict], clustered: bool = False
    ) -> list[dict]:
        """Write a new part and return its manifest entry in a list, empty if no file was written."""
        part_id = next(
            i for i in count() if all(part["number"] != i for part in active_parts)
        )
        table = self._part(part_id, clustered)
        table.overwrite(df, is_claimed=True)
        size_bytes = table.location.size()
        return [{"number": part_id, "bytes": size_bytes}] if size_bytes else []

    def _commit(self, parts: list[dict], **marks) -> None:
        state = {
            "version": self._state["version"] + 1,
            "parts": parts,
            "marks": self.marks | marks,
        }
        self._manifest(state["version"]).write_text(json.dumps(state))
        self._state = state
