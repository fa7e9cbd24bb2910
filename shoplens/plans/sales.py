"""Sales reporting: customer lifetimes, RFM, category and product reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import age_band, age_on, hour_of_history
from shoplens.functions.text import category_of, city_of
from shoplens.operators.relational import (
    catalogued_lines, distinct_orders, global_positions, money, ntile_of, sales_lines,
    zero_if_null,
)
from shoplens.operators.sequences import with_previous, with_running



def line_value():
    """A line's value: qty * unit_price, null when either is null."""
    return F.col("qty") * F.col("unit_price")


YEARS = tuple(range(2017, 2024))


def order_line_totals(order_items: DataFrame) -> DataFrame:
    """Per orderid: line count, units (nulls skipped) and spend (qty * price
    over lines where both are known).  Partial aggregation keeps this one
    shuffle on orderid, which the order joins then reuse."""
    return order_items.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").alias("units"),
        F.sum(line_value()).alias("spend"))


def customer_lifetime_summary(t) -> DataFrame:
    """Per buying customerid: orders, first and last order, lines, units, spend."""
    orders = (distinct_orders(t.store_orders, ["customerid", "ordered"])
              .join(order_line_totals(t.order_items), "orderid", "left"))
    return orders.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("ordered").alias("first_order"),
        F.max("ordered").alias("last_order"),
        zero_if_null(F.sum("n_lines")).cast("bigint").alias("n_lines"),
        zero_if_null(F.sum("units")).cast("bigint").alias("units"),
        money(zero_if_null(F.sum("spend"))).alias("spend"))


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders),
l AS (SELECT orderid, count(*) AS n_lines, sum(qty) AS units, sum(qty * unit_price) AS spend
      FROM order_items GROUP BY orderid)
SELECT o.customerid, count(*) AS n_orders, min(o.ordered) AS first_order, max(o.ordered) AS last_order,
       CAST(coalesce(sum(l.n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.spend), 0) AS DECIMAL(18,2)) AS spend
FROM o LEFT JOIN l USING (orderid) GROUP BY o.customerid
"""


def customer_rfm(t, as_of="2023-07-01", buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per customerid, each scored into
    ``buckets`` equal groups (SQL ``NTILE``), 5 best.

    The scores need a rank over all customers.  Rather than a window with no
    partition (one task for everyone), each measure is ranked by a
    distributed sort and per-partition offsets (``global_positions``).
    """
    as_of_date = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    orders = (distinct_orders(t.store_orders, ["customerid", "ordered"])
              .join(order_line_totals(t.order_items).select("orderid", "spend"), "orderid", "left"))
    base = orders.groupBy("customerid").agg(
        F.datediff(F.lit(as_of_date), F.to_date(F.max("ordered"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        money(zero_if_null(F.sum("spend"))).alias("monetary"))
    scored = base
    for out, order in (
            ("r_score", [F.col("recency_days").desc(), F.col("customerid").asc()]),
            ("f_score", [F.col("frequency").asc(), F.col("customerid").asc()]),
            ("m_score", [F.col("monetary").asc(), F.col("customerid").asc()])):
        scored = (global_positions(scored, order)
                  .withColumn(out, ntile_of(F.col("_pos"), F.col("_total"), buckets))
                  .drop("_pos", "_total"))
    return scored.select("customerid", F.col("recency_days").cast("int").alias("recency_days"),
                         "frequency", "monetary", "r_score", "f_score", "m_score")


CUSTOMER_RFM_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders),
l AS (SELECT orderid, sum(qty * unit_price) AS spend FROM order_items GROUP BY orderid),
b AS (SELECT o.customerid,
             CAST(date_diff('day', CAST(max(o.ordered) AS DATE), DATE '2023-07-01') AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(coalesce(sum(l.spend), 0) AS DECIMAL(18,2)) AS monetary
      FROM o LEFT JOIN l USING (orderid) GROUP BY o.customerid)
SELECT customerid, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customerid) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customerid) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customerid) AS INTEGER) AS m_score
FROM b
"""


def category_daily_revenue(t) -> DataFrame:
    """Lines, units and revenue per calendar day and product category."""
    lines = sales_lines(t, order_cols=("ordered",))
    return (lines.groupBy(F.to_date("ordered").alias("order_date"), category_of("sku").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 zero_if_null(F.sum("qty")).cast("bigint").alias("units"),
                 money(zero_if_null(F.sum(line_value()))).alias("revenue")))


CATEGORY_DAILY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT orderid, ordered FROM store_orders)
SELECT CAST(o.ordered AS DATE) AS order_date, substr(l.sku, 1, 3) AS category, count(*) AS n_lines,
       CAST(coalesce(sum(l.qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.qty * l.unit_price), 0) AS DECIMAL(18,2)) AS revenue
FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid
GROUP BY ALL
"""


def sku_totals(order_items: DataFrame) -> DataFrame:
    """Per sku as stored: units and revenue.  The best-selling sku is
    pre-aggregated on every partition before the shuffle."""
    return order_items.groupBy("sku").agg(F.sum("qty").alias("units"),
                                          F.sum(line_value()).alias("revenue"))


def product_sales_rank(t) -> DataFrame:
    """Every catalogued product with its units and revenue, ranked by revenue
    within its category (ties to the lower sku).  The rank window runs over
    the catalogue, whose size is fixed."""
    per = t.products.select("sku").join(sku_totals(t.order_items), "sku", "left")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("sku").asc())
    return (per.select("sku", category_of("sku").alias("category"),
                       zero_if_null(F.col("units")).cast("bigint").alias("units"),
                       money(zero_if_null(F.col("revenue"))).alias("revenue"))
            .withColumn("rank_in_category", F.row_number().over(w)))


PRODUCT_SALES_RANK_SQL = """
WITH s AS (SELECT sku, sum(qty) AS units, sum(qty * unit_price) AS revenue FROM order_items GROUP BY sku),
p AS (SELECT p.sku, substr(p.sku, 1, 3) AS category, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
             CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue
      FROM products p LEFT JOIN s USING (sku))
SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, sku) AS INTEGER)
       AS rank_in_category FROM p
"""


def product_margin(t) -> DataFrame:
    """Revenue, cost, margin and below-cost line count per product sold.

    The catalogue join is a broadcast (size-checked by Spark), so the lines
    are aggregated per sku with map-side partial sums."""
    lines = catalogued_lines(t.order_items, t.products, ["wholesale_cost"])
    known = F.col("qty").isNotNull() & F.col("unit_price").isNotNull() & F.col("wholesale_cost").isNotNull()
    rev = F.sum(F.when(known, F.col("qty") * F.col("unit_price")))
    cost = F.sum(F.when(known, F.col("qty") * F.col("wholesale_cost")))
    per = lines.groupBy("sku").agg(
        zero_if_null(rev).alias("_r"), zero_if_null(cost).alias("_c"),
        F.count_if(F.col("unit_price") < F.col("wholesale_cost")).alias("below_cost_lines"))
    return per.select("sku", money(F.col("_r")).alias("revenue"), money(F.col("_c")).alias("cost"),
                      money(F.col("_r") - F.col("_c")).alias("margin"), "below_cost_lines")


PRODUCT_MARGIN_SQL = """
WITH l AS (SELECT l.sku, l.qty, l.unit_price, p.wholesale_cost,
                  l.qty IS NOT NULL AND l.unit_price IS NOT NULL AND p.wholesale_cost IS NOT NULL AS ok
           FROM order_items l JOIN products p ON l.sku = p.sku),
a AS (SELECT sku, coalesce(sum(CASE WHEN ok THEN qty * unit_price END), 0) AS r,
             coalesce(sum(CASE WHEN ok THEN qty * wholesale_cost END), 0) AS c,
             count(*) FILTER (WHERE unit_price < wholesale_cost) AS below_cost_lines
      FROM l GROUP BY sku)
SELECT sku, CAST(r AS DECIMAL(18,2)) AS revenue, CAST(c AS DECIMAL(18,2)) AS cost,
       CAST(r - c AS DECIMAL(18,2)) AS margin, below_cost_lines FROM a
"""


def city_summary(t) -> DataFrame:
    """Customers, buyers, orders and revenue per city.

    Revenue is summed per order, then per customer, before the customer
    table is joined, so each step shrinks the data on the way."""
    per_order = (distinct_orders(t.store_orders, ["customerid"])
                 .join(order_line_totals(t.order_items).select("orderid", "spend"), "orderid", "left"))
    per_customer = per_order.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("spend").alias("_rev"))
    cust = t.customers.select("customerid", city_of("citystatezip").alias("city"))
    return (cust.join(per_customer, "customerid", "left").groupBy("city").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("_orders").alias("n_buyers"),
        zero_if_null(F.sum("_orders")).cast("bigint").alias("n_orders"),
        money(zero_if_null(F.sum("_rev"))).alias("revenue")))


CITY_SUMMARY_SQL = r"""
WITH o AS (SELECT DISTINCT orderid, customerid FROM store_orders),
l AS (SELECT orderid, sum(qty * unit_price) AS spend FROM order_items GROUP BY orderid),
pc AS (SELECT o.customerid, count(*) AS n, sum(l.spend) AS rev FROM o LEFT JOIN l USING (orderid)
       GROUP BY o.customerid),
c AS (SELECT customerid,
             regexp_replace(CASE WHEN strpos(citystatezip, ',') > 0
                                 THEN substr(citystatezip, 1, strpos(citystatezip, ',') - 1)
                                 ELSE citystatezip END, '^\s+|\s+$', '', 'g') AS city
      FROM customers)
SELECT c.city, count(*) AS n_customers, count(pc.n) AS n_buyers,
       CAST(coalesce(sum(pc.n), 0) AS BIGINT) AS n_orders,
       CAST(coalesce(sum(pc.rev), 0) AS DECIMAL(18,2)) AS revenue
FROM c LEFT JOIN pc USING (customerid) GROUP BY c.city
"""


def top_products_per_city(t, k: int = 3) -> DataFrame:
    """The ``k`` products with most units in each city (ties to the lower sku).

    Units are summed per (customer, sku) before the customer join and per
    (city, sku) after it; the ranking window then sees at most one row per
    catalogued product per city."""
    lines = catalogued_lines(t.order_items, t.products).join(
        distinct_orders(t.store_orders, ["customerid"]), "orderid", "inner")
    per_cust = lines.groupBy("customerid", "sku").agg(F.sum("qty").alias("_u"))
    cust = t.customers.select("customerid", city_of("citystatezip").alias("city"))
    per_city = (per_cust.join(cust, "customerid", "inner").groupBy("city", "sku")
                .agg(zero_if_null(F.sum("_u")).cast("bigint").alias("units")))
    w = Window.partitionBy("city").orderBy(F.col("units").desc(), F.col("sku").asc())
    ranked = per_city.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(t.products.select("sku", "desc"), "sku", "inner")
            .select("city", F.col("rank").cast("int").alias("rank"), "sku", "desc", "units"))


TOP_PRODUCTS_PER_CITY_SQL = r"""
WITH o AS (SELECT DISTINCT orderid, customerid FROM store_orders),
c AS (SELECT customerid,
             regexp_replace(CASE WHEN strpos(citystatezip, ',') > 0
                                 THEN substr(citystatezip, 1, strpos(citystatezip, ',') - 1)
                                 ELSE citystatezip END, '^\s+|\s+$', '', 'g') AS city
      FROM customers),
u AS (SELECT c.city, l.sku, CAST(coalesce(sum(l.qty), 0) AS BIGINT) AS units
      FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid
      JOIN c ON c.customerid = o.customerid GROUP BY c.city, l.sku),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY units DESC, sku) AS rk FROM u)
SELECT r.city, CAST(r.rk AS INTEGER) AS rank, r.sku, p."desc", r.units
FROM r JOIN products p USING (sku) WHERE r.rk <= 3
"""


def running_customer_spend(t) -> DataFrame:
    """Every order with its customer's order number and cumulative spend.

    Running sums are computed within hourly chunks of each
    customer's history and stitched through per-chunk totals, so a customer
    with a large share of all orders is spread over many tasks."""
    orders = (distinct_orders(t.store_orders, ["customerid", "ordered"])
              .join(order_line_totals(t.order_items).select("orderid", "spend"), "orderid", "left")
              .withColumn("order_spend", money(zero_if_null(F.col("spend")))))
    run = with_running(orders, "customerid", hour_of_history("ordered"), ["ordered", "orderid"],
                       {"order_no": F.lit(1).cast("bigint"), "cumulative_spend": F.col("order_spend")})
    return run.select("orderid", "customerid", "ordered", F.col("order_no").cast("bigint").alias("order_no"),
                      "order_spend", money(F.col("cumulative_spend")).alias("cumulative_spend"))


RUNNING_CUSTOMER_SPEND_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders),
l AS (SELECT orderid, sum(qty * unit_price) AS spend FROM order_items GROUP BY orderid),
s AS (SELECT o.*, CAST(coalesce(l.spend, 0) AS DECIMAL(18,2)) AS order_spend FROM o LEFT JOIN l USING (orderid))
SELECT orderid, customerid, ordered,
       row_number() OVER (PARTITION BY customerid ORDER BY ordered, orderid) AS order_no,
       order_spend,
       CAST(sum(order_spend) OVER (PARTITION BY customerid ORDER BY ordered, orderid
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
         AS cumulative_spend
FROM s
"""


def category_year_pivot(t, years=YEARS) -> DataFrame:
    """Revenue per category, one column per calendar year (0 when none)."""
    lines = sales_lines(t, order_cols=("ordered",))
    piv = (lines.select(category_of("sku").alias("category"), F.year("ordered").alias("year"),
                        line_value().alias("_v"))
           .groupBy("category").pivot("year", list(years)).agg(F.sum("_v")))
    return piv.select("category", *[money(zero_if_null(F.col(str(y)))).alias(f"y{y}") for y in years])


CATEGORY_YEAR_PIVOT_SQL = """
WITH o AS (SELECT DISTINCT orderid, ordered FROM store_orders),
l AS (SELECT substr(l.sku, 1, 3) AS category, year(o.ordered) AS y, l.qty * l.unit_price AS v
      FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid)
SELECT category,
""" + ",\n".join(
    f"  CAST(coalesce(sum(v) FILTER (WHERE y = {y}), 0) AS DECIMAL(18,2)) AS y{y}" for y in YEARS
) + "\nFROM l GROUP BY category\n"


def sales_rollup(t) -> DataFrame:
    """Revenue and lines by (year, category) with per-year subtotals and a
    grand total; ``level`` 0/1/2 tells detail, subtotal and total apart."""
    lines = sales_lines(t, order_cols=("ordered",))
    rolled = (lines.select(F.year("ordered").alias("year"), category_of("sku").alias("category"),
                           line_value().alias("_v"))
              .rollup("year", "category")
              .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_lines"),
                   money(zero_if_null(F.sum("_v"))).alias("revenue")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.select(F.col("year").cast("int").alias("year"), "category", level.alias("level"),
                         "n_lines", "revenue")


SALES_ROLLUP_SQL = """
WITH o AS (SELECT DISTINCT orderid, ordered FROM store_orders),
l AS (SELECT year(o.ordered) AS year, substr(l.sku, 1, 3) AS category, l.qty * l.unit_price AS v
      FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid)
SELECT CAST(year AS INTEGER) AS year, category,
       CAST(CASE grouping(year, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS n_lines, CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS revenue
FROM l GROUP BY ROLLUP (year, category)
"""


def age_band_category_sales(t, as_of="2023-12-15", width: int = 10) -> DataFrame:
    """Buyers, units and revenue by customer age band and product category.

    Lines are summed per (customer, category) before the customer join, so
    distinct buyers are a plain count afterwards."""
    lines = catalogued_lines(t.order_items, t.products).join(
        distinct_orders(t.store_orders, ["customerid"]), "orderid", "inner")
    per = lines.groupBy("customerid", category_of("sku").alias("category")).agg(
        F.sum("qty").alias("_u"), F.sum(line_value()).alias("_r"))
    cust = t.customers.select("customerid", age_band(age_on("birthdate", as_of), width).alias("age_band"))
    return (per.join(cust, "customerid", "inner").groupBy("age_band", "category").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        zero_if_null(F.sum("_u")).cast("bigint").alias("units"),
        money(zero_if_null(F.sum("_r"))).alias("revenue")))


AGE_BAND_CATEGORY_SALES_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid FROM store_orders),
c AS (SELECT customerid,
             CAST(floor(round(date_diff('day', birthdate, DATE '2023-12-15') / 365.25) / 10) * 10 AS INTEGER)
               AS age_band FROM customers)
SELECT c.age_band, substr(l.sku, 1, 3) AS category, count(DISTINCT c.customerid) AS n_buyers,
       CAST(coalesce(sum(l.qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.qty * l.unit_price), 0) AS DECIMAL(18,2)) AS revenue
FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid
JOIN c ON c.customerid = o.customerid GROUP BY ALL
"""


def below_cost_line_report(t) -> DataFrame:
    """Every catalogued line sold below wholesale cost, with its order and the
    store's loss ``qty * (cost - price)``."""
    below = (catalogued_lines(t.order_items, t.products, ["wholesale_cost"])
             .where(F.col("unit_price") < F.col("wholesale_cost")))
    return (below.join(distinct_orders(t.store_orders, ["customerid", "ordered"]), "orderid", "inner")
            .select("orderid", "customerid", "ordered", "sku", "qty", "unit_price", "wholesale_cost",
                    money(F.col("qty") * (F.col("wholesale_cost") - F.col("unit_price"))).alias("loss")))


BELOW_COST_LINE_REPORT_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders)
SELECT l.orderid, o.customerid, o.ordered, l.sku, l.qty, l.unit_price, p.wholesale_cost,
       CAST(l.qty * (p.wholesale_cost - l.unit_price) AS DECIMAL(18,2)) AS loss
FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid
WHERE l.unit_price < p.wholesale_cost
"""


def price_change_history(t) -> DataFrame:
    """Each product's selling-price changes over time, from its order lines.

    The previous line of a sku comes from hour-chunked windows stitched
    by per-chunk last rows, so the best-selling sku is not one task."""
    # Exact copies of a line sort next to each other with the same price, so
    # they never make a change row: no de-duplication shuffle is needed.
    lines = (t.order_items.where(F.col("unit_price").isNotNull()).select("orderid", "sku", "unit_price")
             .join(distinct_orders(t.store_orders, ["ordered"]), "orderid", "inner"))
    prev = with_previous(lines, "sku", hour_of_history("ordered"), ["ordered", "orderid", "unit_price"],
                         ["unit_price"])
    return (prev.where(F.col("prev_unit_price").isNotNull()
                       & (F.col("prev_unit_price") != F.col("unit_price")))
            .select("sku", F.col("ordered").alias("changed_at"), "orderid",
                    F.col("prev_unit_price").alias("old_price"), F.col("unit_price").alias("new_price")))


PRICE_CHANGE_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT orderid, ordered FROM store_orders),
l AS (SELECT DISTINCT l.sku, o.ordered, l.orderid, l.unit_price
      FROM order_items l JOIN o USING (orderid) WHERE l.unit_price IS NOT NULL),
p AS (SELECT *, lag(unit_price) OVER (PARTITION BY sku ORDER BY ordered, orderid, unit_price) AS prev FROM l)
SELECT sku, ordered AS changed_at, orderid, prev AS old_price, unit_price AS new_price
FROM p WHERE prev IS NOT NULL AND prev <> unit_price
"""
