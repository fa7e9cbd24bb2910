"""How customers shop: time-of-day habits, baskets, segments, losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import age_on
from shoplens.operators.relational import (
    attach, catalogued_lines, contains_none, distinct_orders, money, top_k, zero_if_null,
)


def _product_class(products: DataFrame, sku_contains: str, desc_lacks: str | None) -> DataFrame:
    p = products.where(F.col("sku").contains(sku_contains))
    if desc_lacks:
        p = p.where(~F.col("desc").contains(desc_lacks))
    return p.select("sku")


def window_orders(t, sku_contains: str = "BKY", desc_lacks: str | None = "Bagel",
                  hours: tuple[int, int] = (0, 5)) -> DataFrame:
    """Distinct orders placed at an hour in ``[hours)`` holding at least one
    line of the product class (sku containing ``sku_contains``, desc lacking
    ``desc_lacks``).  Columns: orderid, customerid, ordered."""
    cls = _product_class(t.products, sku_contains, desc_lacks)
    hit = t.order_items.join(cls, "sku", "left_semi").select("orderid")
    orders = distinct_orders(
        t.store_orders.where((F.hour("ordered") >= hours[0]) & (F.hour("ordered") < hours[1])),
        ["customerid", "ordered"])
    return orders.join(hit, "orderid", "left_semi")


def repeat_window_buyers(t, terms: DataFrame, sku_contains: str = "BKY",
                         desc_lacks: str | None = "Bagel", hours: tuple[int, int] = (0, 5),
                         min_orders: int = 2, min_qty: int = 2, max_age: int = 54,
                         as_of="2023-12-15") -> DataFrame:
    """Customers, screened by name terms, with at least ``min_orders`` early
    class orders, at least one of which carries ``min_qty`` units of lines
    whose sku contains ``sku_contains`` (excluded descriptions count here),
    aged at most ``max_age`` on ``as_of``.

    Both tests read the same lines (skus containing ``sku_contains``, pushed
    to the scan), so one pass sums each order's units and flags whether it
    holds a class product.  One per-customer aggregation then gives the
    repeat count and the quantity test together; partial aggregation keeps a
    house account spread over all partitions.
    """
    cls = _product_class(t.products, sku_contains, desc_lacks).withColumn("_cls", F.lit(1))
    per_order = (t.order_items.where(F.col("sku").contains(sku_contains))
                 .join(cls, "sku", "left")
                 .groupBy("orderid")
                 .agg(F.max("_cls").alias("_cls"), zero_if_null(F.sum("qty")).alias("_qty"))
                 .where(F.col("_cls") == 1))
    early = distinct_orders(
        t.store_orders.where((F.hour("ordered") >= hours[0]) & (F.hour("ordered") < hours[1])),
        ["customerid"]).join(per_order, "orderid", "inner")
    buyers = (early.groupBy("customerid")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_qty") >= min_qty).alias("_big"))
              .where((F.col("_n") >= min_orders) & (F.col("_big") > 0)).select("customerid"))
    screened = contains_none(t.customers.select("customerid", "name", "phone", "birthdate"),
                             "name", terms, key=["customerid"])
    aged = screened.withColumn("age", age_on("birthdate", as_of)).where(F.col("age") <= max_age)
    return aged.join(buyers, "customerid", "left_semi").select("customerid", "name", "phone", "age")


REPEAT_WINDOW_BUYERS_SQL = """
WITH p AS (SELECT sku FROM products WHERE contains(sku, 'BKY') AND NOT contains("desc", 'Bagel')),
o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders WHERE hour(ordered) < 5),
e AS (SELECT * FROM o WHERE orderid IN (SELECT l.orderid FROM order_items l JOIN p ON l.sku = p.sku)),
r AS (SELECT customerid FROM e GROUP BY customerid HAVING count(*) >= 2),
q AS (SELECT orderid FROM order_items WHERE contains(sku, 'BKY') GROUP BY orderid HAVING sum(qty) >= 2),
b AS (SELECT DISTINCT e.customerid FROM e JOIN r USING (customerid) JOIN q USING (orderid)),
c AS (SELECT customerid, name, phone,
             CAST(round(date_diff('day', birthdate, DATE '2023-12-15') / 365.25) AS INTEGER) AS age
      FROM customers
      WHERE name IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM name_terms t WHERE contains(customers.name, t.term)))
SELECT c.customerid, c.name, c.phone, c.age FROM c JOIN b USING (customerid) WHERE c.age <= 54
"""


def top_window_buyers(t, sku_contains: str = "BKY", desc_lacks: str | None = "Bagel",
                      hours: tuple[int, int] = (0, 5), k: int | None = 1) -> DataFrame:
    """The ``k`` customerids with the most early class orders (ties to the
    lower id), with name and phone when the customer exists."""
    counts = (window_orders(t, sku_contains, desc_lacks, hours)
              .groupBy("customerid").agg(F.count(F.lit(1)).alias("n_orders")))
    best = top_k(counts, k, [F.col("n_orders").desc(), F.col("customerid").asc()])
    who = t.customers.select("customerid", "name", "phone")
    return attach(best, who, k, "right").select("customerid", "name", "phone", "n_orders")


TOP_WINDOW_BUYERS_SQL = """
WITH p AS (SELECT sku FROM products WHERE contains(sku, 'BKY') AND NOT contains("desc", 'Bagel')),
o AS (SELECT DISTINCT orderid, customerid FROM store_orders WHERE hour(ordered) < 5),
e AS (SELECT * FROM o WHERE orderid IN (SELECT l.orderid FROM order_items l JOIN p ON l.sku = p.sku)),
n AS (SELECT customerid, count(*) AS n_orders FROM e GROUP BY customerid
      ORDER BY n_orders DESC, customerid LIMIT 1)
SELECT n.customerid, c.name, c.phone, n.n_orders FROM n LEFT JOIN customers c USING (customerid)
"""


def top_segment_buyers(t, sku_prefix: str = "PET", keywords: Sequence[str] = ("Senior", "Cat"),
                       city_prefix: str = "Staten Island", weighted: bool = True,
                       k: int | None = 1) -> DataFrame:
    """Heaviest buyers of a product segment among one area's customers.

    m is a customer's number of segment lines and q their lifetime quantity
    over all catalogued lines; score is ``m * q`` (``q`` when not weighted).
    Both come from one aggregation over the customer's lines instead of
    joining segment lines back to the whole history, which would grow with
    the square of a customer's purchases.
    """
    in_segment = F.col("sku").startswith(sku_prefix)
    for word in keywords:
        in_segment = in_segment & F.col("desc").contains(word)
    flagged = t.products.select("sku", in_segment.alias("_seg"))
    cands = (t.customers.where(F.col("citystatezip").startswith(city_prefix))
             .select("customerid", "name", "phone", "citystatezip"))
    # Only the area's own orders meet the lines.
    orders = distinct_orders(t.store_orders.join(cands.select("customerid"), "customerid", "left_semi"),
                             ["customerid"])
    lines = catalogued_lines(t.order_items, flagged, ["_seg"]).join(orders, "orderid", "inner")
    per = (lines.groupBy("customerid")
           .agg(F.count_if(F.col("_seg")).alias("m"),
                F.sum(zero_if_null(F.col("qty"))).alias("q"))
           .where(F.col("m") > 0))
    score = (F.col("m") * F.col("q")) if weighted else F.col("q")
    scored = per.join(cands, "customerid", "inner").withColumn("score", score.cast("bigint"))
    return top_k(scored, k, [F.col("score").desc_nulls_last(), F.col("customerid").asc()]).select(
        "customerid", "name", "phone", "citystatezip", "score")


TOP_SEGMENT_BUYERS_SQL = """
WITH seg AS (SELECT sku FROM products
             WHERE starts_with(sku, 'PET') AND contains("desc", 'Senior') AND contains("desc", 'Cat')),
o AS (SELECT DISTINCT orderid, customerid FROM store_orders),
l AS (SELECT o.customerid, l.qty, l.sku IN (SELECT sku FROM seg) AS is_seg
      FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid),
per AS (SELECT customerid, count(*) FILTER (WHERE is_seg) AS m, sum(coalesce(qty, 0)) AS q
        FROM l GROUP BY customerid HAVING count(*) FILTER (WHERE is_seg) > 0)
SELECT c.customerid, c.name, c.phone, c.citystatezip, CAST(per.m * per.q AS BIGINT) AS score
FROM per JOIN customers c USING (customerid)
WHERE starts_with(c.citystatezip, 'Staten Island')
ORDER BY score DESC, c.customerid LIMIT 1
"""


def below_cost_buyers(t, k: int | None = 1) -> DataFrame:
    """Customers ranked by the store's loss on lines sold below wholesale cost.

    loss = sum(cost) - sum(price) over those lines; quantity is ignored and
    profitable lines offset nothing.  Losses are aggregated per customer
    before any customer attributes are joined, and only the k winners meet
    the customer table.
    """
    below = (catalogued_lines(t.order_items, t.products, ["wholesale_cost"])
             .where(F.col("unit_price") < F.col("wholesale_cost")))
    per = (below.join(distinct_orders(t.store_orders, ["customerid"]), "orderid", "inner")
           .groupBy("customerid")
           .agg(money(F.sum("wholesale_cost") - F.sum("unit_price")).alias("loss")))
    known = per.join(t.customers.select("customerid"), "customerid", "left_semi")
    best = top_k(known, k, [F.col("loss").desc(), F.col("customerid").asc()])
    who = t.customers.select("customerid", "name", "citystatezip", "phone")
    return attach(best, who, k, "inner").select(
        "customerid", "name", "citystatezip", "phone", "loss")


BELOW_COST_BUYERS_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid FROM store_orders),
per AS (SELECT o.customerid, CAST(sum(p.wholesale_cost) - sum(l.unit_price) AS DECIMAL(18,2)) AS loss
        FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid
        WHERE l.unit_price < p.wholesale_cost GROUP BY o.customerid)
SELECT c.customerid, c.name, c.citystatezip, c.phone, per.loss
FROM per JOIN customers c USING (customerid) ORDER BY per.loss DESC, c.customerid LIMIT 1
"""


def baskets_with_all(t, keywords: Sequence[str] = ("Coffee", "Bagel")) -> DataFrame:
    """Orders whose catalogued lines cover every keyword (one line may cover
    several), with the order's customerid and time.

    Lines are first cut to those matching any keyword, then reduced to one
    flag per keyword per order by partial aggregation.
    """
    flags = [F.col("desc").contains(w) for w in keywords]
    any_kw = flags[0]
    for f in flags[1:]:
        any_kw = any_kw | f
    lines = catalogued_lines(t.order_items, t.products.where(any_kw), ["desc"])
    per = lines.groupBy("orderid").agg(
        *[F.max(f.cast("int")).alias(f"_k{i}") for i, f in enumerate(flags)])
    full = per.where(F.least(*[F.col(f"_k{i}") for i in range(len(flags))], F.lit(1)) == 1)
    return (distinct_orders(t.store_orders, ["customerid", "ordered"])
            .join(full.select("orderid"), "orderid", "left_semi")
            .select("orderid", "customerid", "ordered"))


BASKETS_WITH_ALL_SQL = """
WITH l AS (SELECT l.orderid, p."desc" FROM order_items l JOIN products p ON l.sku = p.sku),
q AS (SELECT orderid FROM l GROUP BY orderid
      HAVING bool_or(contains("desc", 'Coffee')) AND bool_or(contains("desc", 'Bagel')))
SELECT DISTINCT o.orderid, o.customerid, o.ordered FROM store_orders o JOIN q USING (orderid)
"""


def first_buyers_of_day(t, sku_contains: str = "BKY", desc_lacks: str | None = "Bagel") -> DataFrame:
    """Per customer, the number of days on which they placed the day's first
    order holding a product of the class (earliest time, then lower orderid).

    The first order of each day is a ``min`` over a struct, which Spark
    aggregates partially on every partition: no per-day sort, and a busy day
    never sits whole in one task.
    """
    cls = _product_class(t.products, sku_contains, desc_lacks)
    hit = t.order_items.join(cls, "sku", "left_semi").select("orderid")
    # Order copies cannot change a minimum, so orders need no de-duplication.
    cands = t.store_orders.select("orderid", "customerid", "ordered").join(hit, "orderid", "left_semi")
    firsts = (cands.groupBy(F.to_date("ordered").alias("day"))
              .agg(F.min(F.struct("ordered", "orderid", "customerid")).alias("_f")))
    return (firsts.groupBy(F.col("_f.customerid").alias("customerid"))
            .agg(F.count(F.lit(1)).alias("n_days")))


FIRST_BUYERS_OF_DAY_SQL = """
WITH p AS (SELECT sku FROM products WHERE contains(sku, 'BKY') AND NOT contains("desc", 'Bagel')),
o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders),
c AS (SELECT * FROM o WHERE orderid IN (SELECT l.orderid FROM order_items l JOIN p ON l.sku = p.sku)),
r AS (SELECT customerid, row_number() OVER (PARTITION BY CAST(ordered AS DATE)
                                             ORDER BY ordered, orderid) AS rn FROM c)
SELECT customerid, count(*) AS n_days FROM r WHERE rn = 1 GROUP BY customerid
"""


def customer_margin(t) -> DataFrame:
    """Per customer: orders, loss-making orders and net margin over cost.

    A line's margin is ``qty * (unit_price - wholesale_cost)``, null when any
    part is null.  Lines are summed per order first (one shuffle on orderid,
    shared with the order join), then per customer.
    """
    lines = (catalogued_lines(t.order_items, t.products, ["wholesale_cost"])
             .withColumn("_m", F.col("qty") * (F.col("unit_price") - F.col("wholesale_cost"))))
    per_order = lines.groupBy("orderid").agg(F.sum("_m").alias("_om"))
    orders = distinct_orders(t.store_orders, ["customerid"]).join(per_order, "orderid", "inner")
    per = orders.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("_om") < 0).alias("loss_orders"),
        money(zero_if_null(F.sum("_om"))).alias("margin"))
    return (per.join(t.customers.select("customerid", "name"), "customerid", "inner")
            .select("customerid", "name", "n_orders", "loss_orders", "margin"))


CUSTOMER_MARGIN_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid FROM store_orders),
l AS (SELECT l.orderid, l.qty * (l.unit_price - p.wholesale_cost) AS m
      FROM order_items l JOIN products p ON l.sku = p.sku),
po AS (SELECT orderid, sum(m) AS om FROM l GROUP BY orderid)
SELECT c.customerid, c.name, count(*) AS n_orders, count(*) FILTER (WHERE po.om < 0) AS loss_orders,
       CAST(coalesce(sum(po.om), 0) AS DECIMAL(18,2)) AS margin
FROM po JOIN o USING (orderid) JOIN customers c ON c.customerid = o.customerid
GROUP BY c.customerid, c.name
"""


def customer_profile(t) -> DataFrame:
    """One row per buying customer: orders, mean catalogued lines per order,
    favourite category by units (ties to the lower category) and usual
    order hour (ties to the earlier hour).

    Every piece is a partial aggregation (a favourite is the ``min`` of a
    struct led by the negated count), so a heavy customer never lands whole
    in one task."""
    orders = distinct_orders(t.store_orders, ["customerid", "ordered"])
    hours = (orders.groupBy("customerid", F.hour("ordered").alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("customerid").agg(F.sum("_n").alias("n_orders"),
                                        F.min(F.struct((-F.col("_n")).alias("_k"), "hour")).alias("_h")))
    lines = catalogued_lines(t.order_items, t.products).join(
        orders.select("orderid", "customerid"), "orderid", "inner")
    cats = (lines.groupBy("customerid", F.substring("sku", 1, 3).alias("category"))
            .agg(zero_if_null(F.sum("qty")).alias("_u"), F.count(F.lit(1)).alias("_l"))
            .groupBy("customerid").agg(F.sum("_l").alias("_lines"),
                                       F.min(F.struct((-F.col("_u")).alias("_k"), "category")).alias("_c")))
    return (hours.join(cats, "customerid", "left")
            .select("customerid", "n_orders",
                    (zero_if_null(F.col("_lines")) / F.col("n_orders")).alias("mean_lines_per_order"),
                    F.col("_c.category").alias("favourite_category"),
                    F.col("_h.hour").cast("int").alias("usual_hour")))


CUSTOMER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders),
h AS (SELECT customerid, hour(ordered) AS hour, count(*) AS n FROM o GROUP BY ALL),
hp AS (SELECT customerid, sum(n) AS n_orders, arg_min(hour, (-n, hour)) AS usual_hour FROM h GROUP BY customerid),
c AS (SELECT o.customerid, substr(l.sku, 1, 3) AS category, coalesce(sum(l.qty), 0) AS u, count(*) AS nl
      FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid GROUP BY ALL),
cp AS (SELECT customerid, sum(nl) AS lines, arg_min(category, (-u, category)) AS favourite_category
       FROM c GROUP BY customerid)
SELECT hp.customerid, hp.n_orders, coalesce(cp.lines, 0) / hp.n_orders AS mean_lines_per_order,
       cp.favourite_category, CAST(hp.usual_hour AS INTEGER) AS usual_hour
FROM hp LEFT JOIN cp USING (customerid)
"""
