"""Keeping the customer table current from update files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.difference import table_difference
from shoplens.operators.relational import distinct_orders, money
from shoplens.operators.sequences import with_previous, with_running
from shoplens.plans.quality import label_order_lines
from shoplens.session import run_output
from shoplens.sources.customer_csv import (
    ingest_customer_csv, label_customer_lines, quarantined_lines, typed_customer_rows)
from shoplens.sources.publish import publish
from shoplens.sources.tables import CUSTOMER_COLUMNS

VALUE_COLUMNS = [c for c in CUSTOMER_COLUMNS if c != "customerid"]


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest update per customerid by (file_name, line_no).

    A ``max`` over a struct led by the ordering keys, aggregated partially on
    every partition, so a customerid updated many times is never gathered
    in one place.  Keeps the ordering keys as ``_file`` and ``_line``."""
    latest = updates.groupBy("customerid").agg(
        F.max(F.struct(F.col("file_name").alias("_file"), F.col("line_no").alias("_line"),
                       *VALUE_COLUMNS)).alias("_u"))
    return latest.select("customerid", "_u.*")


def merge_customers(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: the latest update per customerid replaces all nine values
    (nulls included), unseen ids are inserted, other rows stay.  ``source``
    says which: updated, inserted or base."""
    latest = latest_updates(updates).withColumn("_has_u", F.lit(True))
    base = customers.select(*CUSTOMER_COLUMNS).withColumn("_has_b", F.lit(True))
    b = base.alias("b")
    u = latest.alias("u")
    joined = b.join(u, F.col("b.customerid") == F.col("u.customerid"), "full_outer")
    has_u = F.col("u._has_u").isNotNull()
    cols = [F.coalesce(F.col("u.customerid"), F.col("b.customerid")).alias("customerid")]
    cols += [F.when(has_u, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in VALUE_COLUMNS]
    source = (F.when(has_u & F.col("b._has_b").isNotNull(), "updated")
              .when(has_u, "inserted").otherwise("base"))
    return joined.select(*cols, source.alias("source"))


def customer_csv_ingest(t, out_dir: str | None = None) -> DataFrame:
    """Parse the update lines, write typed rows and quarantine, return typed rows."""
    root = out_dir or run_output(t.spark, "customer_updates")
    return ingest_customer_csv(t.customer_csv_lines, f"{root}/typed", f"{root}/quarantine")


def customer_upsert(t, out_path: str | None = None) -> DataFrame:
    """Merge the valid update rows into customers, write and return the table."""
    path = out_path or run_output(t.spark, "customers_merged")
    updates = typed_customer_rows(label_customer_lines(t.customer_csv_lines))
    merge_customers(t.customers, updates).write.mode("errorifexists").parquet(path)
    return t.spark.read.parquet(path)


def nightly_sales_refresh(t, root: str, run: str) -> DataFrame:
    """Publish current customers and clean sales lines, with the lines set aside, in one run.

    Returns the sales lines, each with its product and what is known of its
    buyer after the updates.  See :func:`publish` for ``root`` and ``run``.
    """
    def build(save) -> None:
        updates = label_customer_lines(t.customer_csv_lines)
        save("quarantined_updates", quarantined_lines(updates))
        customers = save("customers", merge_customers(t.customers, typed_customer_rows(updates)))
        lines = label_order_lines(t).persist(StorageLevel.DISK_ONLY)
        save("quarantined_lines", lines.where("reason IS NOT NULL"))
        sales = (lines.where("reason IS NULL")
                 .join(distinct_orders(t.store_orders, ["customerid", "ordered"]), "orderid")
                 .join(t.products.select("sku", "desc", "wholesale_cost"), "sku")
                 .join(customers.select("customerid", "name", "phone", "citystatezip"), "customerid", "left"))
        save("sales_lines", sales.select(
            "orderid", "sku", "qty", "unit_price", money(F.col("qty") * F.col("unit_price")).alias("revenue"),
            "customerid", "ordered", "desc", "wholesale_cost", "name", "phone", "citystatezip"))
        lines.unpersist()

    return publish(t.spark, root, run, build)["sales_lines"]


def customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each customer's record, numbered from 1, with what started and what ended it.

    An update equal to the version before it starts none.  A customer with
    very many updates is compared file by file.
    """
    record = F.struct(*CUSTOMER_COLUMNS).alias("record")
    events = customers.select("customerid", record, F.lit("").alias("file"), F.lit(0).cast("long").alias("line")).unionByName(
        updates.select("customerid", record, F.col("file_name").alias("file"), F.col("line_no").alias("line")))
    compared = with_previous(events, "customerid", "file", ["line"], ["record"])
    started = compared.where(~F.col("record").eqNullSafe(F.col("prev_record"))).drop("prev_record")
    numbered = with_running(started, "customerid", "_chunk", ["line"], {"version": F.lit(1)}).select(
        "customerid", "record", F.col("version").cast("long").alias("version"),
        F.nullif("file", F.lit("")).alias("from_file"), F.when(F.col("file") != "", F.col("line")).alias("from_line"))
    ends = numbered.where("version > 1").select(
        "customerid", (F.col("version") - 1).alias("version"),
        F.col("from_file").alias("to_file"), F.col("from_line").alias("to_line"))
    return numbered.join(ends, ["customerid", "version"], "left").select(
        "record.*", "version", "from_file", "from_line", "to_file", "to_line", F.col("to_file").isNull().alias("is_current"))


def customer_history(t, out_dir: str | None = None) -> DataFrame:
    """Write every customer version and the invalid update lines; return the versions as written."""
    root = out_dir or run_output(t.spark, "customer_history")
    updates = label_customer_lines(t.customer_csv_lines)
    quarantined_lines(updates).write.mode("errorifexists").parquet(f"{root}/quarantine")
    customer_versions(t.customers, typed_customer_rows(updates)).write.mode("errorifexists").parquet(f"{root}/versions")
    return t.spark.read.parquet(f"{root}/versions")


def customer_update_diff(t) -> DataFrame:
    """Customers before and after the update files, where they differ."""
    updates = typed_customer_rows(label_customer_lines(t.customer_csv_lines))
    return table_difference(t.customers.select(*CUSTOMER_COLUMNS),
                            merge_customers(t.customers, updates).drop("source"), "customerid")
