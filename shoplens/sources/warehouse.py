"""A bucketed layout of the large retail tables for repeated analyses.

Almost every analysis joins order lines to distinct orders on ``orderid``.
Writing both tables once, bucketed and sorted by ``orderid`` into the same
number of buckets, lets Spark run those joins (and the orderid
de-duplication) without shuffling either side.  The tables are external
catalog tables whose files live under a folder you choose, normally on the
cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplens.operators.relational import distinct_orders
from shoplens.session import run_output
from shoplens.sources.tables import RetailTables


def write_bucketed_tables(t: RetailTables, root: str | None = None, buckets: int | None = None,
                          prefix: str = "shoplens_") -> RetailTables:
    """Write de-duplicated orders and the order lines bucketed by orderid, and
    return a bundle reading them (customers and products are passed through).

    ``buckets`` defaults to ``spark.sql.shuffle.partitions``; choose it so a
    bucket of lines is a comfortable task (for example 128-256 MB).  Existing
    tables or folders are never replaced: the write fails instead.
    """
    spark: SparkSession = t.spark
    root = (root or run_output(spark, "bucketed")).rstrip("/")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layouts = {"store_orders": distinct_orders(t.store_orders), "order_items": t.order_items}
    frames = {}
    for name, df in layouts.items():
        table = f"{prefix}{name}"
        (df.write.bucketBy(n, "orderid").sortBy("orderid").mode("errorifexists")
         .option("path", f"{root}/{name}").saveAsTable(table))
        frames[name] = spark.table(table)
    for name in ("customers", "products", "name_terms", "customer_csv_lines"):
        try:
            frames[name] = t[name]
        except AttributeError:
            pass
    return RetailTables(spark, t.data_dir, frames, t.fmt, t.prefix)
