"""Shared helpers for the streaming jobs.

Micro-batch outputs written from ``foreachBatch`` are append-only.  Each
attempt at a batch writes its tables below
``<table>/<kind>/batch_id=N/attempt=<id>`` and, once all of them are
written, a commit marker below ``<table>/_commits``.  Nothing is replaced or
removed: a batch replayed after a failure simply writes a new attempt, and
readers use one committed attempt per batch.  All committed attempts of a
batch hold the same rows, because a batch's input and the committed batches
before it are fixed.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import DEFAULT_CONF

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"
_COMMITS = "_commits"
_MARKER = T.StructType([T.StructField("ok", T.BooleanType())])


def watch_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders or glob patterns; a single file is watched
    through a one-file glob on its own name.
    """
    if path.endswith((".parquet", ".csv", ".txt")) and not any(ch in path for ch in "*?["):
        return f"{path[:-1]}[{path[-1]}]"
    return path


class BatchOutput:
    """What one attempt at one micro-batch writes below ``table``."""

    def __init__(self, spark: SparkSession, table: str, batch_id: int):
        self.spark = spark
        self.table = table.rstrip("/")
        self.batch_id = batch_id
        self.attempt = uuid.uuid4().hex

    def _path(self, kind: str) -> str:
        return f"{self.table}/{kind}/{BATCH_COL}={self.batch_id}/{ATTEMPT_COL}={self.attempt}"

    def write(self, kind: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._path(kind))

    def read(self, kind: str, schema: T.StructType) -> DataFrame:
        """The rows that this attempt wrote, from their files, so that the batch is not computed again."""
        return _read(self.spark, self._path(kind), schema)

    def commit(self) -> None:
        """Mark this attempt complete; call after every ``write``."""
        (self.spark.createDataFrame([(True,)], _MARKER).write.mode("errorifexists")
         .parquet(self._path(_COMMITS)))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def committed(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """One committed attempt per batch: ``(batch_id, attempt)``."""
    schema = T.StructType([*_MARKER.fields, T.StructField(BATCH_COL, T.LongType()),
                           T.StructField(ATTEMPT_COL, T.StringType())])
    marks = _read(spark, f"{table.rstrip('/')}/{_COMMITS}", schema)
    if before is not None:
        marks = marks.where(F.col(BATCH_COL) < before)
    return marks.groupBy(BATCH_COL).agg(F.min(ATTEMPT_COL).alias(ATTEMPT_COL))


def read_batches(spark: SparkSession, table: str, kind: str, schema: T.StructType,
                 before: int | None = None, extra_partitions: tuple[T.StructField, ...] = ()) -> DataFrame:
    """The committed rows of ``kind`` (with a ``batch_id`` column), from all
    batches or only those before ``before``; empty when nothing was written."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType()),
                         T.StructField(ATTEMPT_COL, T.StringType()), *extra_partitions])
    rows = _read(spark, f"{table.rstrip('/')}/{kind}", full)
    if before is not None:
        rows = rows.where(F.col(BATCH_COL) < before)
    return (rows.join(committed(spark, table, before), [BATCH_COL, ATTEMPT_COL], "left_semi")
            .drop(ATTEMPT_COL))


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which keyed processors need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, DEFAULT_CONF[name])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
