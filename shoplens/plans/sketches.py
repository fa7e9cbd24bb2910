"""Approximate answers with small, mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.relational import distinct_orders
from shoplens.operators.sketches import distinct_count_sketch, heavy_hitters
from shoplens.session import run_output


def approx_distinct_buyers_per_sku(t, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers of every sku (as stored) from HLL sketches."""
    lines = t.order_items.select("orderid", "sku").join(
        distinct_orders(t.store_orders, ["customerid"]), "orderid", "inner")
    return (distinct_count_sketch(lines, "sku", "customerid", lg_k)
            .select("sku", F.col("estimate").alias("buyers_est")))


def approx_order_total_quantiles(t, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of recorded order totals per year.

    ``percentile_approx`` keeps a bounded quantile summary per year and
    partition; its rank error is at most ``n / accuracy``."""
    o = distinct_orders(t.store_orders, ["ordered", "total"]).where(F.col("total").isNotNull())
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = o.groupBy(F.year("ordered").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
    return per.select("year", "n_orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitter_skus(order_items: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Skus that each take a large share of all order lines, in one bounded pass.

    The sketch is off by at most about 0.02 percentage points, so reporting
    estimates of at least 0.75% keeps every sku with a true share of 1% or
    more and none below 0.5%."""
    top = heavy_hitters(order_items, "sku")
    return (top.select(F.col("value").alias("sku"), (F.col("count") / F.col("rows")).alias("share_est"))
            .where(F.col("share_est") >= report_share))


def daily_buyer_sketches(t, lg_k: int = 14) -> DataFrame:
    """``(day, sketch)``: one mergeable summary of fixed size of each day's buyers."""
    days = t.store_orders.select(F.to_date("ordered").alias("day"), "customerid")
    return distinct_count_sketch(days, "day", "customerid", lg_k).select("day", "sketch")


def distinct_over_days(daily: DataFrame, days: int) -> DataFrame:
    """Estimated distinct values of the last ``days`` days for every date, from stored daily sketches.

    Dates without a sketch count as empty.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # A day's sketch counts on its date and the following ones.
    reach = daily.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "sketch")
    merged = reach.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    return dates.join(merged, "day", "left").select(
        "day", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("estimate"))


def rolling_distinct_buyers(t, out_path: str | None = None, days: int = 28) -> DataFrame:
    """Write the daily summaries of buyers and answer every ``days``-day window from them alone."""
    path = out_path or run_output(t.spark, "daily_buyers")
    daily_buyer_sketches(t).write.mode("errorifexists").parquet(path)
    return distinct_over_days(t.spark.read.parquet(path), days).withColumnRenamed("estimate", "buyers_est")
