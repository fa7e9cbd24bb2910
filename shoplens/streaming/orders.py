"""Streams over store_orders: exactly-once ingest, hourly counts, sessions.

Repeated order rows may arrive at any point, even before the row they
copy, so one early copy can carry an order time years ahead of the rows
around it.  A watermark on the order time would then jump ahead and drop
every later row as late.  These jobs therefore never drop rows by event
time: de-duplication keeps one state entry per orderid (use the RocksDB
state store on a cluster), and the outputs are built so that late rows
simply update them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import epoch_seconds, hour_start, ntz_literal
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming.common import BATCH_COL, BatchOutput, read_batches, run_available, watch_path


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """store_orders files read as a stream, de-duplicated by orderid."""
    reader = spark.readStream.schema(SCHEMAS["store_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(source)).dropDuplicates(["orderid"])


def order_stream_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct order once to a Parquet table.

    The file sink commits every micro-batch in its own log, and the
    de-duplication state is checkpointed with the offsets, so stopping and
    restarting at any point neither loses nor repeats a row.
    """
    writer = (order_stream(spark, source, max_files_per_trigger).writeStream
              .format("parquet").option("path", table).outputMode("append"))
    run_available(writer, checkpoint)
    return spark.read.schema(SCHEMAS["store_orders"]).parquet(table)


_HOURLY = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                        T.StructField("n_orders", T.LongType())])


def hourly_order_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders per whole wall-clock hour of order time.

    Each micro-batch adds the counts of its newly seen orders to its own
    batch folder; the result sums the folders per hour.  Counts are
    additive, so a row however late just adds to its hour and no window
    ever needs to be closed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(hour_start("ordered").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("n_orders")))
        out = BatchOutput(spark, table, batch_id)
        out.write("counts", counts)
        out.commit()

    writer = order_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write)
    run_available(writer, checkpoint)
    return hourly_counts(spark, table)


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current hourly counts from the per-batch folders."""
    return (read_batches(spark, table, "counts", _HOURLY).groupBy("window_start")
            .agg(F.sum("n_orders").cast("bigint").alias("n_orders")))


_SESSION = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("n_orders", T.LongType()),
])
_RETIRED = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("origin", T.LongType()),
])


def current_sessions(spark: SparkSession, table: str, before: int | None = None,
                     ending_from=None) -> DataFrame:
    """Live sessions: those added and not retired by a later merge.

    ``ending_from`` (a wall-clock timestamp) keeps only sessions ending at or
    after it; the filter reaches the Parquet scan, so log files holding only
    older sessions are skipped from their footers."""
    added = read_batches(spark, table, "added", _SESSION, before).withColumnRenamed(BATCH_COL, "origin")
    retired = read_batches(spark, table, "retired", _RETIRED, before).drop(BATCH_COL)
    if ending_from is not None:
        added = added.where(F.col("session_end") >= ntz_literal(ending_from))
        retired = retired.where(F.col("session_end") >= ntz_literal(ending_from))
    return added.join(retired.drop("session_end"), ["customerid", "session_start", "origin"], "left_anti")


def merge_into_sessions(current: DataFrame, new_orders: DataFrame, gap_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Merge newly seen orders into live sessions.

    A new order can only touch live sessions of its customer whose span,
    widened by the gap, contains it.  Sessions are matched to orders on
    (customer, day) over the days their widened span covers, so a heavy
    customer's orders meet only nearby sessions.  Touched sessions and new
    orders are merged as intervals (islands where the next start exceeds
    the running end plus the gap).  Returns (new sessions, retired keys).
    """
    day = 86400
    pts = new_orders.select("customerid", F.col("ordered").alias("session_start"),
                            F.col("ordered").alias("session_end"), F.lit(1).cast("bigint").alias("n_orders"),
                            F.lit(None).cast("bigint").alias("origin"))
    cur = current.join(new_orders.select("customerid").distinct(), "customerid", "left_semi")
    spans = cur.withColumn("_d", F.explode(F.sequence(
        F.floor((epoch_seconds("session_start") - gap_seconds) / day),
        F.floor((epoch_seconds("session_end") + gap_seconds) / day))))
    probes = new_orders.select("customerid", F.col("ordered").alias("_t"),
                               F.floor(epoch_seconds("ordered") / day).alias("_d"))
    touched = (spans.join(probes, ["customerid", "_d"])
               .where((epoch_seconds("_t") >= epoch_seconds("session_start") - gap_seconds)
                      & (epoch_seconds("_t") <= epoch_seconds("session_end") + gap_seconds))
               .select("customerid", "session_start", "session_end", "n_orders", "origin").distinct())
    items = touched.unionByName(pts)
    w = Window.partitionBy("customerid").orderBy("session_start", "session_end")
    run_end = F.max(epoch_seconds("session_end")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = items.withColumn(
        "_new", F.when(run_end.isNull() | (epoch_seconds("session_start") > run_end + gap_seconds), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("customerid", "_island").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_orders").cast("bigint").alias("n_orders")).drop("_island")
    retired = touched.select("customerid", "session_start", "session_end", "origin")
    return merged, retired


_FRONTIER = T.StructType([T.StructField("frontier", T.LongType())])
_EPOCH = dt.datetime(1970, 1, 1)


def session_frontier(spark: SparkSession, table: str, before: int | None = None):
    """Epoch seconds before which sessions are final (None before any batch)."""
    seen = read_batches(spark, table, "frontier", _FRONTIER, before)
    return seen.select(F.max("frontier")).first()[0]


def final_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Sessions written once they could no longer change."""
    return read_batches(spark, table, "final", _SESSION).drop(BATCH_COL)


_VIOLATION = T.StructType([f for f in _RETIRED.fields if f.name != "origin"])


def lateness_violations(spark: SparkSession, table: str) -> DataFrame:
    """Final sessions that a later batch still changed (with the batch id):
    empty while rows respect the lateness bound."""
    return read_batches(spark, table, "violations", _VIOLATION)


def stream_order_sessions(spark: SparkSession, source: str, table: str, checkpoint: str,
                          gap_minutes: int = 30, max_late_hours: int = 96,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer sessions (gap over ``gap_minutes`` breaks) maintained from the
    order stream.

    The session table is a log: each micro-batch writes the sessions it
    created and the keys of the sessions its orders merged away, both in
    their own batch folder.  Live sessions are the created ones not yet
    retired, so late orders merge or split nothing incorrectly and a
    replayed batch writes a fresh attempt that readers use instead of the
    unfinished one.

    A session is final once its end lies more than ``max_late_hours`` plus
    the gap before the stream's present, taken as the median order time of
    a micro-batch: early copies of far-future orders are too few to move a
    median, while a maximum would jump years ahead.  Each batch writes the
    sessions that became final in it to ``final``, once, and records in
    ``violations`` any final session a later batch still changed (rows later
    than the bound).  The returned live sessions equal the batch
    sessionisation after the whole stream either way.
    """
    gap = gap_minutes * 60

    def write(batch: DataFrame, batch_id: int) -> None:
        new_orders = batch.select("customerid", "orderid", "ordered").persist()
        earliest = new_orders.select(F.min("ordered")).first()[0]
        out = BatchOutput(spark, table, batch_id)
        if earliest is None:
            new_orders.unpersist()
            out.commit()
            return
        # A new order at t can only touch sessions ending at t - gap or later.
        reach = earliest - dt.timedelta(seconds=gap)
        candidates = current_sessions(spark, table, batch_id, ending_from=reach)
        merged, retired = merge_into_sessions(candidates, new_orders, gap)
        merged = merged.withColumn("origin", F.lit(batch_id).cast("bigint")).persist()
        retired = retired.persist()
        out.write("retired", retired)
        out.write("added", merged.drop("origin"))
        before = session_frontier(spark, table, batch_id)
        if before is not None:
            # Sessions already written as final that this batch changed: rows
            # arrived later than the lateness bound promises.
            out.write("violations", retired.where(epoch_seconds("session_end") < before).drop("origin"))
        middle = new_orders.select(F.percentile_approx(epoch_seconds("ordered"), 0.5, 10_000)).first()[0]
        frontier = int(middle) - max_late_hours * 3600 - gap
        if before is not None:
            frontier = max(frontier, before)
        since = None if before is None else _EPOCH + dt.timedelta(seconds=before)
        # Live sessions after this batch: the earlier ones it did not retire,
        # plus the ones it created (this attempt is not committed yet).
        live = (current_sessions(spark, table, batch_id, ending_from=since)
                .join(retired.select("customerid", "session_start", "origin"),
                      ["customerid", "session_start", "origin"], "left_anti")
                .unionByName(merged))
        if since is not None:
            live = live.where(F.col("session_end") >= ntz_literal(since))
        out.write("final", live.where(epoch_seconds("session_end") < frontier).drop("origin"))
        out.write("frontier", spark.createDataFrame([(frontier,)], _FRONTIER))
        out.commit()
        for df in (new_orders, merged, retired):
            df.unpersist()

    writer = order_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write)
    run_available(writer, checkpoint)
    return current_sessions(spark, table).drop("origin")
