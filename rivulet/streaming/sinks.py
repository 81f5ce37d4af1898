"""Micro-batch sinks that make at-least-once delivery give exactly-once results.

``foreachBatch`` may run a batch again after a failure, and two sinks are
never written atomically. Every sink here is therefore idempotent: a batch
is written to its own folder ``batch_id=N`` with overwrite, so a replay
replaces the earlier attempt, and keyed tables are read back with a
last-write-wins reduction per key, like an upsert into a keyed store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BatchFn = Callable[[DataFrame, int], None]


class BatchFolderSink:
    """Writes each micro-batch to ``{path}/batch_id={id}``, replacing any earlier attempt.

    ``transform`` shapes the batch first; ``fmt`` is 'parquet' or 'text'
    (a single string column). For an external keyed store, pass its format
    and options instead (for example a Cassandra table keyed like ``keys``),
    where an append is an upsert by primary key.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None, external: bool = False):
        self.path = path.rstrip("/")
        self.transform = transform
        self.fmt = fmt
        self.options = options or {}
        self.external = external

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = self.transform(df) if self.transform else df
        if self.external:
            out.write.format(self.fmt).options(**self.options).mode("append").save()
            return
        out.write.mode("overwrite").format(self.fmt).options(**self.options).save(f"{self.path}/batch_id={batch_id}")


class MergedTable:
    """A table fed by micro-batches, whose folders are merged as they add up.

    Each batch is written to a folder of its own. ``fan`` neighbouring folders
    of one size are then merged into one, as a counter carries to its next
    digit. So a table of n batches has about ``fan * log(n)`` folders and each
    row is rewritten about log(n) times. A folder counts once it is complete,
    and no longer once a wider one that holds it is complete. Nothing is lost,
    then, or counted twice if a run stops halfway, and a batch that is repeated
    after it was stored stays as it is.

    ``keep`` reduces the rows of merged folders, for example to the latest row
    of a key. Merged folders are removed one merge later, which leaves readers
    time to finish. Only folders that this object wrote are removed; those of an
    earlier run are ignored and can be deleted by hand.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 keep: Callable[[DataFrame], DataFrame] | None = None, fan: int = 8):
        self.path, self.transform, self.keep, self.fan = path.rstrip("/"), transform, keep, fan
        self._own: set[tuple[int, int]] = set()

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        before = live_folders(spark, self.path)
        if not any(a <= batch_id <= b for a, b in before):
            self._write(self.transform(df) if self.transform else df, batch_id, batch_id)
        size = self.fan
        while size <= batch_id + 1:
            last = (batch_id + 1) // size * size - 1
            first = last + 1 - size
            parts = [(a, b) for a, b in live_folders(spark, self.path) if first <= a and b <= last]
            if len(parts) > 1:
                rows = spark.read.parquet(*[_folder(self.path, *p) for p in parts])
                self._write(self.keep(rows) if self.keep else rows, first, last)
            size *= self.fan
        self._remove(spark, before)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.write.mode("overwrite").parquet(_folder(self.path, first, last))
        self._own.add((first, last))

    def _remove(self, spark: SparkSession, in_use: list[tuple[int, int]]) -> None:
        """Remove own folders that were merged before this batch began."""
        fs, _ = _file_system(spark, self.path)
        for a, b in [(a, b) for a, b in self._own if (a, b) not in in_use and any(x <= a and b <= y for x, y in in_use)]:
            fs.delete(_hadoop_path(spark, _folder(self.path, a, b)), True)
            self._own.discard((a, b))


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that the latest batch wrote for each key (``batch_id`` says which batch that was)."""
    latest = Window.partitionBy(*keys)
    return rows.withColumn("_latest", F.max("batch_id").over(latest)).where("batch_id = _latest").drop("_latest")


def _folder(path: str, first: int, last: int) -> str:
    return f"{path}/batches={first}-{last}"


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    at = _hadoop_path(spark, path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def live_folders(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """First and last batch of each folder of a ``MergedTable`` that counts."""
    fs, _ = _file_system(spark, path)
    done = fs.globStatus(_hadoop_path(spark, f"{path.rstrip('/')}/batches=*/_SUCCESS")) or []
    spans = [tuple(map(int, s.getPath().getParent().getName().removeprefix("batches=").split("-"))) for s in done]
    live: list[tuple[int, int]] = []
    for a, b in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not live or b > live[-1][1]:
            live.append((a, b))
    return live


def fan_out(*sinks: BatchFn) -> BatchFn:
    """One ``foreachBatch`` callback that feeds every non-empty batch to several sinks.

    The batch is persisted and materialised by one count, so the source (and
    any stateful step before it) is evaluated once however many sinks read it.
    """
    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            if df.count() == 0:
                return
            for sink in sinks:
                sink(df, batch_id)
        finally:
            df.unpersist()
    return run


def _has_batches(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(p))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of a ``BatchFolderSink`` or ``MergedTable`` (an empty frame before the first batch)."""
    merged = live_folders(spark, path)
    if merged:
        return spark.read.schema(schema).parquet(*[_folder(path.rstrip("/"), *span) for span in merged])
    if not _has_batches(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
               order: Sequence[str] | None = None) -> DataFrame:
    """The keyed table behind a sink: one row per key, the greatest ``order`` winning.

    Without ``order`` the rows of a key must be identical copies (redeliveries).
    """
    rows = read_batches(spark, path, schema)
    keys = list(keys)
    others = [c for c in schema.fieldNames() if c not in keys]
    if not others or not order:
        return rows.dropDuplicates(keys)
    rank = F.struct(*order)
    best = F.max_by(F.struct(*others), rank).alias("_w")
    return rows.groupBy(*keys).agg(best).select(*keys, "_w.*").select(*schema.fieldNames())


def read_text_batches(spark: SparkSession, path: str) -> DataFrame:
    if not _has_batches(spark, path):
        return spark.createDataFrame([], "value string")
    return spark.read.text(path).select("value")


class PointWriter:
    """Writes line-protocol points of each micro-batch to a time-series store in batches.

    ``send`` receives a list of lines (at most ``batch_size``) and is called
    inside the tasks, once per batch of a partition, so points are never
    collected on the driver and never written one request per row. Points
    are keyed by measurement, tags and time in the store, so a replayed
    micro-batch overwrites the same points.
    """

    def __init__(self, send, batch_size: int = 5000, column: str = "line"):
        self.send = send
        self.batch_size = batch_size
        self.column = column

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        send, size, col = self.send, self.batch_size, self.column

        def write(rows):
            buf = []
            for r in rows:
                buf.append(r[col])
                if len(buf) >= size:
                    send(buf)
                    buf = []
            if buf:
                send(buf)

        df.select(col).foreachPartition(write)
