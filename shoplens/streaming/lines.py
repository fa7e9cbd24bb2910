"""Streams over order lines: catalogue enrichment and early-pastry alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import category_of
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming.common import BATCH_COL, BatchOutput, read_batches, rocksdb_state, run_available, watch_path


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["order_items"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(source))


def stream_line_enrichment(spark: SparkSession, source: str, products: DataFrame, table: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every order line, repeats included, with its product's desc and
    cost (null when the sku matches no product) and its category.

    A stream-static left join against the fixed catalogue; the file sink's
    commit log makes the output exactly-once across restarts.
    """
    catalogue = products.select("sku", "desc", "wholesale_cost")
    enriched = (line_stream(spark, source, max_files_per_trigger)
                .join(catalogue, "sku", "left")
                .select("orderid", "sku", "qty", "unit_price", "desc", "wholesale_cost",
                        category_of("sku").alias("category")))
    run_available(enriched.writeStream.format("parquet").option("path", table).outputMode("append"),
                  checkpoint)
    return spark.read.schema(enriched.schema).parquet(table)


#: Hash buckets of customerid for the matched-order log.
CUSTOMER_BUCKETS = 16

_MATCHED = T.StructType([T.StructField("orderid", T.LongType()), T.StructField("customerid", T.LongType()),
                         T.StructField("ordered", T.TimestampNTZType())])
_ALERT = T.StructType([T.StructField("customerid", T.LongType()), T.StructField("n_orders", T.LongType()),
                       T.StructField("first_alert", T.TimestampNTZType())])


def second_order_alerts(matched: DataFrame, min_orders: int = 2) -> DataFrame:
    """Per customer with at least ``min_orders`` matched orders: the count and
    the time of the second order (by time, then orderid).

    Two partial aggregations (the first order, then the first after it)
    instead of sorting each customer's orders, so a house account is spread
    over all partitions."""
    first = matched.groupBy("customerid").agg(
        F.min(F.struct("ordered", "orderid")).alias("_first"), F.count(F.lit(1)).alias("n_orders"))
    first = first.where(F.col("n_orders") >= min_orders)
    after = (matched.join(first, "customerid")
             .where(F.struct("ordered", "orderid") > F.col("_first"))
             .groupBy("customerid").agg(F.min(F.struct("ordered", "orderid")).alias("_second")))
    return first.join(after, "customerid").select(
        "customerid", "n_orders", F.col("_second.ordered").alias("first_alert"))


def orders_with_a_line(rows: DataFrame) -> DataFrame:
    """Orders of which both their row (``is_order``) and a line have come.

    On a stream the state of an orderid is one small record without a time
    limit, so the two may come any time apart.  An order is given again when
    more of its rows come after the match, each time with its first row's values.
    """
    return (rows.groupBy("orderid")
            .agg(F.first("customerid", ignorenulls=True).alias("customerid"),
                 F.first("ordered", ignorenulls=True).alias("ordered"),
                 F.bool_or("is_order").alias("has_order"), F.bool_or(~F.col("is_order")).alias("has_line"))
            .where("has_order AND has_line")
            .select("orderid", "customerid", "ordered"))


def early_pastry_alerts_stream(spark: SparkSession, orders_source: str, lines_source: str,
                               products: DataFrame, table: str, checkpoint: str,
                               sku_contains: str = "BKY", desc_lacks: str = "Bagel",
                               hours: tuple[int, int] = (0, 5), min_orders: int = 2,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for customers reaching ``min_orders`` early-morning pastry orders,
    from the order and line streams matched on orderid.

    Lines may arrive any time before or after their order, also across a stop
    of the stream.  Only early orders and pastry lines are held, and copies of
    either change nothing.  Matched orders are appended per batch to a log laid
    out by customer hash bucket, and each batch rewrites the alerts of the
    customers it touched, reading only their buckets.  The latest alert per
    customer is the answer.
    """
    pastries = (products.where(F.col("sku").contains(sku_contains) & ~F.col("desc").contains(desc_lacks))
                .select("sku"))
    reader = spark.readStream.schema(SCHEMAS["store_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = (reader.parquet(watch_path(orders_source))
              .where((F.hour("ordered") >= hours[0]) & (F.hour("ordered") < hours[1]))
              .select("orderid", "customerid", "ordered", F.lit(True).alias("is_order")))
    lines = (line_stream(spark, lines_source, max_files_per_trigger)
             .join(pastries, "sku", "left_semi")
             .select("orderid", F.lit(None).cast("long").alias("customerid"),
                     F.lit(None).cast("timestamp_ntz").alias("ordered"), F.lit(False).alias("is_order")))
    matched = orders_with_a_line(orders.unionByName(lines))
    bucket_field = T.StructField("bucket", T.IntegerType())

    def write(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("customerid"), F.lit(CUSTOMER_BUCKETS)).cast("int")
        out = BatchOutput(spark, table, batch_id)
        out.write("matched", batch.withColumn("bucket", bucket), partition_by=("bucket",))
        new = out.read("matched", T.StructType([*_MATCHED.fields, bucket_field]))
        # At most CUSTOMER_BUCKETS values; as literals they prune the folders read.
        touched_buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
        earlier = (read_batches(spark, table, "matched", _MATCHED, batch_id, extra_partitions=(bucket_field,))
                   .where(F.col("bucket").isin(touched_buckets)).select(*_MATCHED.fieldNames()))
        touched = new.select("customerid").distinct()
        # An order matched earlier may have come again.
        of_touched = (earlier.unionByName(new.select(*_MATCHED.fieldNames())).join(touched, "customerid", "left_semi")
                      .dropDuplicates(["orderid"]))
        out.write("alerts", second_order_alerts(of_touched, min_orders))
        out.commit()

    with rocksdb_state(spark):
        run_available(matched.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return latest_alerts(spark, table)


def latest_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Each customer's most recent alert."""
    alerts = read_batches(spark, table, "alerts", _ALERT)
    return (alerts.groupBy("customerid").agg(F.max_by(F.struct("n_orders", "first_alert"), BATCH_COL).alias("_a"))
            .select("customerid", "_a.n_orders", "_a.first_alert"))
