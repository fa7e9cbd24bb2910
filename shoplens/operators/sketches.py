"""Mergeable summaries: distinct-count sketches, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count_sketch(df: DataFrame, key: str, value: str, lg_k: int = 14) -> DataFrame:
    """Per ``key``, an HLL sketch of ``value`` (DataSketches, mergeable) and
    its estimate.  Sketches are built per partition and merged in the
    shuffle, so a hot key costs one fixed-size sketch per partition."""
    return (df.groupBy(key).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))
            .withColumn("estimate", F.hll_sketch_estimate("sketch").cast("double")))


def heavy_hitters(df: DataFrame, col: str, most: int = 200, tracked: int = 16_384) -> DataFrame:
    """``(value, count, rows)`` for the most frequent non-null values of ``col``.

    One aggregation holds a mergeable sketch of ``tracked`` counters and the
    number of all rows.  Counts are exact while fewer values occur and are off
    by at most about 3.5 / ``tracked`` of the rows beyond.
    """
    top = F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top")
    return (df.agg(top, F.count(F.lit(1)).alias("rows"))
            .select("rows", F.explode("top").alias("x"))
            .select(F.col("x.item").alias("value"), F.col("x.count").alias("count"), "rows")
            .where(F.col("value").isNotNull()))
