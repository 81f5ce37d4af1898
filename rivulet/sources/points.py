"""A Spark data source that writes line-protocol points to files for a time-series store, each batch once.

Register it with ``spark.dataSource.register(PointSource)`` and write a frame
with the one column ``line``::

    points.write.format("points").option("path", folder).option("batch", batch_id).mode("append").save()

Tasks write to files that don't count yet. When all have ended, one rename makes
the batch visible as ``batch-<id>``; if one fails, the files of all are removed. A
batch that is repeated after it was stored changes nothing. The folder has to be
mounted on all machines.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import Row, StructType


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str


class _Files:
    """What the writers of tables and of streams share."""

    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"]
        self.batch = options.get("batch") or uuid.uuid4().hex
        self.open = os.path.join(self.folder, f"_open-{uuid.uuid4().hex}")

    def write(self, rows: Iterator[Row]) -> WrittenFile:
        os.makedirs(self.open, exist_ok=True)
        path = os.path.join(self.open, f"{uuid.uuid4().hex}.lp")
        try:
            with open(path, "w", encoding="utf-8") as out:
                out.writelines(f"{row.line}\n" for row in rows)
        except BaseException:
            os.unlink(path)
            raise
        return WrittenFile(path)

    def store(self, messages: list[WrittenFile | None], batch: str) -> None:
        target = os.path.join(self.folder, f"batch-{batch}")
        if os.path.exists(target):
            return self.abort(messages)
        ready = os.path.join(self.folder, f"_ready-{uuid.uuid4().hex}")
        os.makedirs(ready)
        files = [m.path for m in messages if m]
        for path in files:
            os.rename(path, os.path.join(ready, os.path.basename(path)))
        os.rename(ready, target)
        self._clear(files)

    def abort(self, messages: list[WrittenFile | None], *_: int) -> None:
        files = [m.path for m in messages if m]
        for path in files:
            os.unlink(path)
        self._clear(files)

    def _clear(self, files: list[str]) -> None:
        """Remove the tasks' folder unless an attempt that Spark did not count still writes there."""
        for folder in {os.path.dirname(path) for path in files}:
            if not os.listdir(folder):
                os.rmdir(folder)


class PointWriter(_Files, DataSourceWriter):
    def commit(self, messages: list[WrittenFile | None]) -> None:
        self.store(messages, self.batch)


class PointStreamWriter(_Files, DataSourceStreamWriter):
    def commit(self, messages: list[WrittenFile | None], batch_id: int) -> None:
        self.store(messages, str(batch_id))


class PointSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "points"

    def schema(self) -> str:
        return "line string"

    def writer(self, schema: StructType, overwrite: bool) -> PointWriter:
        return PointWriter(self.options)

    def streamWriter(self, schema: StructType, overwrite: bool) -> PointStreamWriter:
        return PointStreamWriter(self.options)
