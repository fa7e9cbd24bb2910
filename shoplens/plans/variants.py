"""Product variants: item and colour parsing, coloured purchases, collectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import epoch_seconds
from shoplens.functions.text import first_bracket, item_of, replace_first, word_alternation
from shoplens.operators.relational import (
    attach, catalogued_lines, customer_orders, distinct_orders, sales_lines, top_k, zero_if_null,
)

#: Colour words that mark a product as a coloured good.
COLOR_WORDS = ("green", "mauve", "blue", "orange", "yellow", "purple", "amber", "puce",
               "magenta", "azure", "white", "red")


def product_colors(products: DataFrame) -> DataFrame:
    """Each product's item (desc before its first ``' ('``) and colour (text
    in its first round brackets, as written; null without brackets)."""
    return products.select("sku", item_of("desc").alias("item"), first_bracket("desc").alias("color"))


PRODUCT_COLORS_SQL = r"""
SELECT sku,
       CASE WHEN strpos("desc", ' (') > 0 THEN substr("desc", 1, strpos("desc", ' (') - 1) ELSE "desc" END AS item,
       CASE WHEN regexp_matches("desc", '\(([^)]*)\)') THEN regexp_extract("desc", '\(([^)]*)\)', 1) END AS color
FROM products
"""


def parse_variants(products: DataFrame, sku_prefix: str = "COL", brand: str = "") -> DataFrame:
    """Split branded descriptions into item and colour.

    Delete the first ``)``, then the first occurrence of ``brand``, then
    split at ``' ('``: item is the text before the first ``' ('`` (all of it
    when none), colour the text between the first and second ``' ('`` (or to
    the end), null when there is no ``' ('``.
    """
    d = replace_first(replace_first(F.col("desc"), ")"), brand) if brand else replace_first(F.col("desc"), ")")
    rest = F.when(F.instr(d, " (") > 0, d.substr(F.instr(d, " (") + 2, F.length(d) + 1))
    return (products.where(F.col("sku").startswith(sku_prefix))
            .select("sku", F.substring_index(d, " (", 1).alias("item"),
                    F.substring_index(rest, " (", 1).alias("color")))


def variant_catalog(products: DataFrame, sku_prefix: str = "COL", brand: str = "Harbor's ") -> DataFrame:
    """One row per parsed item with aligned colour and sku lists, by sku.

    Groups are catalogue items, so each list is bounded by the catalogue.
    Colours may be null; one struct per product keeps them aligned.
    """
    parsed = parse_variants(products, sku_prefix, brand)
    grouped = parsed.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("sku", "color"))).alias("_v"))
    return grouped.select("item", F.col("_v.color").alias("colors"), F.col("_v.sku").alias("skus"))


VARIANT_CATALOG_SQL = """
WITH d AS (
  SELECT sku, CASE WHEN strpos("desc", ')') > 0
                   THEN substr("desc", 1, strpos("desc", ')') - 1) || substr("desc", strpos("desc", ')') + 1)
                   ELSE "desc" END AS d1
  FROM products WHERE starts_with(sku, 'COL')),
e AS (
  SELECT sku, CASE WHEN strpos(d1, 'Harbor''s ') > 0
                   THEN substr(d1, 1, strpos(d1, 'Harbor''s ') - 1) || substr(d1, strpos(d1, 'Harbor''s ') + 9)
                   ELSE d1 END AS d2
  FROM d),
p AS (
  SELECT sku,
         CASE WHEN strpos(d2, ' (') > 0 THEN substr(d2, 1, strpos(d2, ' (') - 1) ELSE d2 END AS item,
         CASE WHEN strpos(d2, ' (') > 0 THEN substr(d2, strpos(d2, ' (') + 2) END AS rest
  FROM e)
SELECT item,
       list(CASE WHEN strpos(rest, ' (') > 0 THEN substr(rest, 1, strpos(rest, ' (') - 1) ELSE rest END
            ORDER BY sku) AS colors,
       list(sku ORDER BY sku) AS skus
FROM p GROUP BY item
"""


def shared_day_timeline(t, anchor_name: str, colors: Sequence[str] = COLOR_WORDS,
                        exclude_prefixes: Sequence[str] = ("PET", "DLI")) -> DataFrame:
    """Every purchase of coloured goods made on a day the anchor bought one.

    The anchor's days are a small key set (at most one row per calendar day)
    that filters the purchases through a semi join; nothing is collected.
    """
    goods = t.products
    for prefix in exclude_prefixes:
        goods = goods.where(~F.col("sku").startswith(prefix))
    goods = goods.where(F.col("desc").rlike(word_alternation(list(colors))))
    buys = (sales_lines(t, order_cols=("customerid", "ordered"), product_cols=("desc",),
                        customer_cols=("name",), products=goods)
            .withColumn("day", F.to_date("ordered")))
    days = buys.where(F.col("name") == F.lit(anchor_name)).select("day").distinct()
    return (buys.join(days, "day", "left_semi")
            .select("customerid", "name", "orderid", "desc", "ordered",
                    first_bracket("desc").alias("color")))


SHARED_DAY_TIMELINE_SQL = r"""
WITH g AS (SELECT sku, "desc" FROM products
           WHERE NOT starts_with(sku, 'PET') AND NOT starts_with(sku, 'DLI')
             AND regexp_matches("desc", 'green|mauve|blue|orange|yellow|purple|amber|puce|magenta|azure|white|red')),
o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders),
b AS (SELECT o.customerid, c.name, l.orderid, g."desc", o.ordered
      FROM order_items l JOIN g ON l.sku = g.sku JOIN o ON l.orderid = o.orderid
      JOIN customers c ON c.customerid = o.customerid),
d AS (SELECT DISTINCT CAST(ordered AS DATE) AS day FROM b WHERE name = 'Lorna Quistgaard')
SELECT customerid, name, orderid, "desc", ordered,
       CASE WHEN regexp_matches("desc", '\(([^)]*)\)') THEN regexp_extract("desc", '\(([^)]*)\)', 1) END AS color
FROM b WHERE CAST(ordered AS DATE) IN (SELECT day FROM d)
"""


def top_collectors(t, sku_prefix: str = "COL", k: int | None = None) -> DataFrame:
    """Buyers of a product class ranked by their number of its lines.

    Lines are counted per customerid first, so only one row per buyer meets
    the customer table; the second grouping merges namesakes sharing a phone.
    """
    goods = t.products.where(F.col("sku").startswith(sku_prefix))
    lines = catalogued_lines(t.order_items, goods).join(
        distinct_orders(t.store_orders, ["customerid"]), "orderid", "inner")
    per_id = lines.groupBy("customerid").agg(F.count(F.lit(1)).alias("_n"))
    per = (per_id.join(t.customers.select("customerid", "name", "phone"), "customerid", "inner")
           .groupBy("name", "phone").agg(F.sum("_n").cast("bigint").alias("n_lines")))
    if k is None:
        return per
    return top_k(per, k, [F.col("n_lines").desc(), F.col("name").asc(), F.col("phone").asc()])


TOP_COLLECTORS_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid FROM store_orders)
SELECT c.name, c.phone, count(*) AS n_lines
FROM order_items l JOIN products p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid
JOIN customers c ON c.customerid = o.customerid
WHERE starts_with(p.sku, 'COL') GROUP BY c.name, c.phone
"""


def collector_purchases(t, sku_prefix: str = "COL", brand: str = "Harbor's ") -> DataFrame:
    """Every line of a product class with its item, colour and buyer.

    Item and colour are parsed as in ``variant_catalog``; other brands keep
    their name in the item.  Repeat purchases are rows of their own.
    """
    goods = parse_variants(t.products, sku_prefix, brand)
    buyers = customer_orders(t.store_orders, t.customers, (), ("name", "phone"))
    return (catalogued_lines(t.order_items, goods, ["item", "color"])
            .join(buyers, "orderid", "inner").select("name", "item", "color", "phone"))


COLLECTOR_PURCHASES_SQL = """
WITH d AS (
  SELECT sku, CASE WHEN strpos("desc", ')') > 0
                   THEN substr("desc", 1, strpos("desc", ')') - 1) || substr("desc", strpos("desc", ')') + 1)
                   ELSE "desc" END AS d1
  FROM products WHERE starts_with(sku, 'COL')),
e AS (
  SELECT sku, CASE WHEN strpos(d1, 'Harbor''s ') > 0
                   THEN substr(d1, 1, strpos(d1, 'Harbor''s ') - 1) || substr(d1, strpos(d1, 'Harbor''s ') + 9)
                   ELSE d1 END AS d2
  FROM d),
p AS (SELECT sku, string_split(d2, ' (') AS parts FROM e),
o AS (SELECT DISTINCT orderid, customerid FROM store_orders)
SELECT c.name, p.parts[1] AS item, p.parts[2] AS color, c.phone
FROM order_items l JOIN p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid
JOIN customers c ON c.customerid = o.customerid
"""


def order_baskets(t) -> DataFrame:
    """Each order's catalogued lines rolled up: sorted descriptions (one per
    line), total quantity and line count.  A group is one order's lines."""
    lines = catalogued_lines(t.order_items, t.products, ["desc"])
    return lines.groupBy("orderid").agg(
        F.sort_array(F.collect_list("desc")).alias("descs"),
        zero_if_null(F.sum("qty")).cast("bigint").alias("total_qty"),
        F.count(F.lit(1)).alias("n_lines"))


ORDER_BASKETS_SQL = """
SELECT l.orderid, list_sort(list(p."desc")) AS descs, CAST(coalesce(sum(l.qty), 0) AS BIGINT) AS total_qty,
       count(*) AS n_lines
FROM order_items l JOIN products p ON l.sku = p.sku GROUP BY l.orderid
"""


def colored_purchases(t) -> DataFrame:
    """Purchases of products with a bracketed colour, on distinct orders."""
    goods = (t.products.select("sku", item_of("desc").alias("item"), first_bracket("desc").alias("color"))
             .where(F.col("color").isNotNull()))
    return (catalogued_lines(t.order_items, goods, ["item", "color"])
            .join(distinct_orders(t.store_orders, ["customerid", "ordered"]), "orderid", "inner")
            .select("customerid", "orderid", "ordered", F.to_date("ordered").alias("day"),
                    "item", "color"))


def nearest_variant_purchase(t, anchor_id: int, k: int | None = 1,
                             max_gap_seconds: int | None = None) -> DataFrame:
    """Other customers who bought the anchor's item in another colour on the
    same day, nearest in time first.

    The anchor's purchases are cut out first; the pairing is an equi-join on
    (day, item) with inequality filters on customer and colour, so only
    same-day purchases of the same item are ever compared.
    """
    buys = colored_purchases(t)
    anchor = buys.where(F.col("customerid") == F.lit(anchor_id)).select(
        "day", "item", F.col("orderid").alias("anchor_orderid"),
        F.col("ordered").alias("_aordered"), F.col("color").alias("anchor_color"))
    pairs = (buys.where(F.col("customerid") != F.lit(anchor_id))
             .join(anchor, ["day", "item"], "inner")
             .where(F.col("color") != F.col("anchor_color"))
             .withColumn("gap_seconds",
                         F.abs(epoch_seconds("ordered") - epoch_seconds("_aordered")).cast("bigint")))
    if max_gap_seconds is not None:
        pairs = pairs.where(F.col("gap_seconds") <= max_gap_seconds)
    best = top_k(pairs, k, [F.col("gap_seconds").asc(), F.col("customerid").asc(),
                            F.col("orderid").asc(), F.col("anchor_orderid").asc(),
                            F.col("color").asc(), F.col("anchor_color").asc()])
    who = t.customers.select("customerid", "name")
    return attach(best, who, k, "right").select(
        "customerid", "name", "orderid", "anchor_orderid", "item", "anchor_color", "color",
        "gap_seconds")


NEAREST_VARIANT_PURCHASE_SQL = r"""
WITH g AS (SELECT sku,
                  CASE WHEN strpos("desc", ' (') > 0 THEN substr("desc", 1, strpos("desc", ' (') - 1) ELSE "desc" END AS item,
                  regexp_extract("desc", '\(([^)]*)\)', 1) AS color
           FROM products WHERE regexp_matches("desc", '\(([^)]*)\)')),
o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders),
b AS (SELECT o.customerid, o.orderid, o.ordered, CAST(o.ordered AS DATE) AS day, g.item, g.color
      FROM order_items l JOIN g ON l.sku = g.sku JOIN o ON l.orderid = o.orderid),
a AS (SELECT * FROM b WHERE customerid = 1002),
p AS (SELECT b.customerid, b.orderid, a.orderid AS anchor_orderid, b.item, a.color AS anchor_color,
             b.color, CAST(abs(epoch(b.ordered) - epoch(a.ordered)) AS BIGINT) AS gap_seconds
      FROM b JOIN a ON b.day = a.day AND b.item = a.item
      WHERE b.customerid <> 1002 AND b.color <> a.color
      ORDER BY gap_seconds, b.customerid, b.orderid, anchor_orderid, b.color, anchor_color LIMIT 1)
SELECT p.customerid, c.name, p.orderid, p.anchor_orderid, p.item, p.anchor_color, p.color, p.gap_seconds
FROM p LEFT JOIN customers c USING (customerid)
"""


def brand_variants(t, sku_prefix: str, brand: str) -> tuple[DataFrame, DataFrame]:
    """A brand's variant catalogue: ``(variants, sku_variant)``.

    ``variants`` numbers the distinct parsed (item, colour) pairs (null
    colours equal each other); ``sku_variant`` maps each branded sku to its
    number.  The catalogue has a fixed size, so numbering it in one window
    is cheap.
    """
    branded = t.products.where(F.col("sku").startswith(sku_prefix) & F.col("desc").startswith(brand))
    parsed = parse_variants(branded, sku_prefix, brand)
    variants = (parsed.select("item", "color").distinct()
                .withColumn("variant", F.dense_rank().over(Window.orderBy(
                    F.col("item").asc_nulls_first(), F.col("color").asc_nulls_first()))))
    p, v = parsed.alias("p"), variants.alias("v")
    sku_variant = (p.join(v, F.col("p.item").eqNullSafe(F.col("v.item"))
                          & F.col("p.color").eqNullSafe(F.col("v.color")), "inner")
                   .select(F.col("p.sku").alias("sku"), F.col("v.variant").alias("variant")))
    return variants, sku_variant


def variants_owned(t, sku_variant: DataFrame) -> DataFrame:
    """Per buying customerid, the number of distinct variants owned."""
    return (catalogued_lines(t.order_items, sku_variant, ["variant"])
            .join(distinct_orders(t.store_orders, ["customerid"]), "orderid", "inner")
            .select("customerid", "variant").distinct()
            .groupBy("customerid").agg(F.count(F.lit(1)).alias("n_owned")))


def complete_set_owners(t, sku_prefix: str = "COL", brand: str = "Harbor's ") -> DataFrame:
    """Customers who bought every (item, colour) variant of a brand's products:
    relational division.

    Each customer's distinct owned variants are counted and compared with
    the catalogue size through a scalar subquery.
    """
    variants, sku_variant = brand_variants(t, sku_prefix, brand)
    n_variants = variants.select(F.count(F.lit(1))).scalar()
    per = variants_owned(t, sku_variant).where(F.col("n_owned") == n_variants)
    return (per.join(t.customers.select("customerid", "name"), "customerid", "inner")
            .select("customerid", "name", F.col("n_owned").alias("n_variants")))


COMPLETE_SET_OWNERS_SQL = """
WITH d AS (
  SELECT sku, CASE WHEN strpos("desc", ')') > 0
                   THEN substr("desc", 1, strpos("desc", ')') - 1) || substr("desc", strpos("desc", ')') + 1)
                   ELSE "desc" END AS d1
  FROM products WHERE starts_with(sku, 'COL') AND starts_with("desc", 'Harbor''s ')),
e AS (
  SELECT sku, CASE WHEN strpos(d1, 'Harbor''s ') > 0
                   THEN substr(d1, 1, strpos(d1, 'Harbor''s ') - 1) || substr(d1, strpos(d1, 'Harbor''s ') + 9)
                   ELSE d1 END AS d2
  FROM d),
p AS (
  SELECT sku,
         CASE WHEN strpos(d2, ' (') > 0 THEN substr(d2, 1, strpos(d2, ' (') - 1) ELSE d2 END AS item,
         CASE WHEN strpos(d2, ' (') > 0 THEN
           CASE WHEN strpos(substr(d2, strpos(d2, ' (') + 2), ' (') > 0
                THEN substr(substr(d2, strpos(d2, ' (') + 2), 1, strpos(substr(d2, strpos(d2, ' (') + 2), ' (') - 1)
                ELSE substr(d2, strpos(d2, ' (') + 2) END END AS color
  FROM e),
v AS (SELECT DISTINCT item, color FROM p),
n AS (SELECT count(*) AS n FROM v),
o AS (SELECT DISTINCT orderid, customerid FROM store_orders),
owned AS (SELECT DISTINCT o.customerid, p.item, p.color
          FROM order_items l JOIN p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid)
SELECT c.customerid, c.name, n.n AS n_variants
FROM owned JOIN customers c USING (customerid), n
GROUP BY c.customerid, c.name, n.n HAVING count(*) = n.n
"""


def collection_progress(t, sku_prefix: str = "COL", brand: str = "Harbor's ") -> DataFrame:
    """How far each buyer is toward a brand's complete set: distinct
    (item, colour) variants owned, the catalogue size and the share owned.

    The same division as ``complete_set_owners`` without the final filter,
    so collectors one piece short are visible too."""
    variants, sku_variant = brand_variants(t, sku_prefix, brand)
    n_variants = variants.select(F.count(F.lit(1))).scalar()
    return (variants_owned(t, sku_variant).join(t.customers.select("customerid", "name"), "customerid", "inner")
            .select("customerid", "name", "n_owned", n_variants.alias("n_variants"),
                    (F.col("n_owned") / n_variants).alias("share_owned")))


COLLECTION_PROGRESS_SQL = COMPLETE_SET_OWNERS_SQL.replace(
    """SELECT c.customerid, c.name, n.n AS n_variants
FROM owned JOIN customers c USING (customerid), n
GROUP BY c.customerid, c.name, n.n HAVING count(*) = n.n""",
    """SELECT c.customerid, c.name, count(*) AS n_owned, n.n AS n_variants, count(*) / n.n AS share_owned
FROM owned JOIN customers c USING (customerid), n
GROUP BY c.customerid, c.name, n.n""")


def shared_shopping_days(t, anchor_id: int, min_days: int = 1) -> DataFrame:
    """Other customers ranked by the number of calendar days on which both
    they and the anchor placed an order.

    The anchor's days are a small key set (at most one row per day) that
    meets everyone's (customer, day) pairs in a semi join; counts are then
    a plain aggregation, so no customer pair is ever formed."""
    # Order copies share customer and time, so the distinct days need no
    # separate de-duplication of orders.
    days = t.store_orders.select("customerid", F.to_date("ordered").alias("day")).distinct()
    anchor_days = days.where(F.col("customerid") == F.lit(anchor_id)).select("day")
    shared = (days.where(F.col("customerid") != F.lit(anchor_id))
              .join(anchor_days, "day", "left_semi")
              .groupBy("customerid").agg(F.count(F.lit(1)).alias("shared_days"))
              .where(F.col("shared_days") >= min_days))
    return (shared.join(t.customers.select("customerid", "name"), "customerid", "left")
            .select("customerid", "name", "shared_days"))


SHARED_SHOPPING_DAYS_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders),
d AS (SELECT DISTINCT customerid, CAST(ordered AS DATE) AS day FROM o),
a AS (SELECT day FROM d WHERE customerid = 1002)
SELECT d.customerid, c.name, count(*) AS shared_days
FROM d LEFT JOIN customers c USING (customerid)
WHERE d.customerid <> 1002 AND d.day IN (SELECT day FROM a)
GROUP BY d.customerid, c.name
"""
