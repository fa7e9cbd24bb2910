"""Relational building blocks: distinct orders, sales lines, checks, top-k.

Joins are written without strategy hints unless one side is bounded by
construction (k rows, one anchor row, a partition-count table).  Spark's size-checked automatic broadcast
handles the product catalogue and falls back to a sort-merge join when a
side is too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir


def distinct_orders(orders: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per orderid.

    Repeated order rows are exact copies, so keeping one row per orderid is
    the same as ``distinct()`` but shuffles on ``orderid`` alone; a later
    join on ``orderid`` reuses that partitioning.
    """
    if cols is not None:
        keep = ["orderid"] + [c for c in cols if c != "orderid"]
        orders = orders.select(*keep)
    return orders.dropDuplicates(["orderid"])


#: Rows of a large table that one task takes after a shuffle.
TASK_ROWS = 1_000_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` so that a task's share stays the same however large it is.

    A join or an aggregation by the same keys keeps this layout.  Small tables stay as they are.
    """
    if rows <= TASK_ROWS:
        return df
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(width, -(-rows // TASK_ROWS)), *keys)


def catalogued_lines(lines: DataFrame, products: DataFrame,
                     product_cols: Sequence[str] = ()) -> DataFrame:
    """Order lines whose sku equals a catalogue sku exactly, as they appear.

    With no product columns requested this is a semi join; otherwise an
    inner join (skus are unique in the catalogue, so no line multiplies).
    """
    if not product_cols:
        return lines.join(products.select("sku"), "sku", "left_semi")
    return lines.join(products.select("sku", *product_cols), "sku", "inner")


def customer_orders(orders: DataFrame, customers: DataFrame,
                    order_cols: Sequence[str], customer_cols: Sequence[str]) -> DataFrame:
    """Distinct orders joined to their customers (orphans drop out)."""
    o = distinct_orders(orders, ["customerid", *order_cols])
    c = customers.select("customerid", *[x for x in customer_cols if x != "customerid"])
    return o.join(c, "customerid", "inner")


def sales_lines(t, order_cols: Sequence[str] = ("customerid", "ordered"),
                product_cols: Sequence[str] = (), customer_cols: Sequence[str] | None = None,
                lines: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Order lines joined to their product, distinct order and, optionally, customer.

    Orders meet customers first and the result meets the lines on
    ``orderid``, so the largest table, the lines, is shuffled only once.
    ``lines`` and ``products`` may be pre-filtered by the caller.
    """
    lines = t.order_items if lines is None else lines
    products = t.products if products is None else products
    l = catalogued_lines(lines, products, product_cols)
    if customer_cols is None:
        o = distinct_orders(t.store_orders, [c for c in order_cols if c != "orderid"])
    else:
        o = customer_orders(t.store_orders, t.customers,
                            [c for c in order_cols if c not in ("orderid", "customerid")],
                            customer_cols)
    return l.join(o, "orderid", "inner")


def expect_one(df: DataFrame, what: str = "row") -> DataFrame:
    """Return ``df`` unchanged when it holds exactly one row; fail otherwise.

    The check is a filter on a one-row global aggregate, so it cannot be
    pruned away by the optimizer and it never gathers rows on the driver.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*cols)).alias("_row"))
    ok = F.when(F.col("_n") == 1, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"expected exactly one {what}, found "),
                               F.col("_n").cast("string"))))
    return agg.where(ok).select("_row.*")


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows, sorted, when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


#: Most top-k rows that are broadcast; more are joined as Spark sees fit.
BROADCAST_ROWS = 10_000


def attach(best: DataFrame, table: DataFrame, k: int | None, how: str = "inner",
           key: str = "customerid") -> DataFrame:
    """Join a top-k result to a large table's attributes.

    Up to ``BROADCAST_ROWS`` top-k rows are broadcast, so the large table is
    streamed past them without a shuffle.  ``how="right"`` keeps every top-k
    row, with nulls when the table has no match: the matching rows are fetched
    first and then joined back to the top-k rows.
    """
    if k is None or k > BROADCAST_ROWS:
        return table.join(best, key, how)
    found = table.join(F.broadcast(best), key, "inner")
    if how != "right":
        return found
    return best.join(F.broadcast(found.select(*table.columns)), key, "left")


def contains_none(df: DataFrame, text_col: str, terms: DataFrame, key: Sequence[str],
                  term_col: str = "term") -> DataFrame:
    """Rows of ``df`` whose non-null ``text_col`` contains none of the terms.

    Terms are used as given: case-sensitive substrings, not trimmed.  Every
    substring of the text whose length equals some term length is matched
    against the terms by equality, so the work does not depend on rows times
    terms and no list is broadcast by force.
    """
    t = terms.where(F.col(term_col).isNotNull()).select(F.col(term_col).alias("_term")).distinct()
    base = df.where(F.col(text_col).isNotNull())
    lengths = F.coalesce(t.agg(F.collect_set(F.length("_term"))).scalar(), F.array().cast("array<int>"))
    text = F.col("_text")
    cuts = F.transform(
        F.filter("_lengths", lambda n: n <= F.length(text)),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n)))
    pieces = base.select(*key, F.col(text_col).alias("_text"), lengths.alias("_lengths")).select(
        *key, F.explode(F.array_distinct(F.flatten(cuts))).alias("_term"))
    hits = pieces.join(t, "_term", "left_semi").select(*key).distinct()
    return base.join(hits, list(key), "left_anti")


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "_pos",
                     total_col: str = "_total") -> DataFrame:
    """Add each row's 0-based position in a total order, and the row count.

    A window with no partition would pull every row into one task.  Instead
    the rows are range-partitioned by a distributed sort, each row gets its
    in-partition index, and per-partition offsets (one row per partition)
    turn those into global positions.  The sorted rows are checkpointed to
    the shared folder first, so both passes see the same partition layout.
    """
    shared_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    ranked = df.orderBy(*order).withColumn("_mid", mid).checkpoint(eager=True)
    ranked = (ranked.withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33)))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(total_col))
    return (ranked.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(pos_col, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))


def ntile_of(pos: Column, total: Column, buckets: int) -> Column:
    """SQL ``NTILE`` from a 0-based position and a row count.

    Groups are as equal as possible, sizes differing by at most one, larger
    groups first.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    first = F.floor(pos / (q + 1)) + 1
    rest = r + F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(pos < big, first).otherwise(rest).cast("int")


def money(c: Column) -> Column:
    """Sum-friendly money column: ``decimal(18,2)``."""
    return c.cast("decimal(18,2)")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))
