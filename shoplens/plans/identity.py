"""Who is who: matching customers by name, phone, birth cohort and household."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import age_on, in_month_day_window, ntz_literal
from shoplens.functions.text import (
    city_of, first_name, initials, keypad_number, norm_name, phone_digits, surname,
    trim_space,
)
from shoplens.operators.graph import connected_components
from shoplens.operators.nearest import nearest
from shoplens.operators.relational import TASK_ROWS, contains_none, dealt, distinct_orders, expect_one, sales_lines
from shoplens.sources.tables import RetailTables


def vanity_phone_match(customers: DataFrame) -> DataFrame:
    """Customers whose surname (second name token), spelled on a phone keypad,
    is exactly their phone number.  One scan, no shuffle."""
    s = surname("name")
    return (customers
            .where(s.rlike("^[A-Za-z]{10}$"))
            .where(F.col("phone") == keypad_number(s))
            .select("customerid", "name", "phone"))


VANITY_PHONE_MATCH_SQL = """
WITH s AS (
  SELECT customerid, name, phone,
         translate(upper(string_split(name, ' ')[2]),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '22233344455566677778889999') AS d,
         string_split(name, ' ')[2] AS surname
  FROM customers)
SELECT customerid, name, phone FROM s
WHERE regexp_full_match(surname, '[A-Za-z]{10}')
  AND phone = substr(d, 1, 3) || '-' || substr(d, 4, 3) || '-' || substr(d, 7, 4)
"""


def keypad_numbers(customers: DataFrame) -> DataFrame:
    """Each customer's surname and its keypad spelling (see ``keypad_number``)."""
    return customers.select("customerid", surname("name").alias("surname"),
                            keypad_number(surname("name")).alias("keypad"))


KEYPAD_NUMBERS_SQL = """
WITH s AS (SELECT customerid, string_split(name, ' ')[2] AS surname FROM customers),
k AS (SELECT *, translate(upper(surname), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          '22233344455566677778889999') AS d FROM s)
SELECT customerid, surname,
  CASE WHEN surname IS NULL THEN NULL
       WHEN regexp_matches(surname, '[^A-Za-z]') THEN NULL
       WHEN length(surname) = 10 THEN substr(d, 1, 3) || '-' || substr(d, 4, 3) || '-' || substr(d, 7, 4)
       ELSE '' END AS keypad
FROM k
"""


def customer_initials(customers: DataFrame) -> DataFrame:
    """Initials from every non-empty token of each customer's name."""
    return customers.select("customerid", initials("name").alias("initials"))


CUSTOMER_INITIALS_SQL = """
SELECT customerid,
       array_to_string(list_transform(list_filter(string_split(name, ' '), lambda x: x <> ''),
                                      lambda x: upper(substr(x, 1, 1))), '') AS initials
FROM customers
"""


def first_name_vocabulary(customers: DataFrame) -> DataFrame:
    """Distinct first names (text before the first space), exactly as stored."""
    return (customers.where(F.col("name").isNotNull())
            .select(first_name("name").alias("first_name")).distinct())


FIRST_NAME_VOCABULARY_SQL = """
SELECT DISTINCT CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1)
                     ELSE name END AS first_name
FROM customers WHERE name IS NOT NULL
"""


def name_term_list(name_terms: DataFrame) -> DataFrame:
    """The screening word list, trimmed, without empties, one row per term."""
    t = trim_space("term")
    return name_terms.select(t.alias("term")).where(F.col("term") != "").distinct()


NAME_TERM_LIST_SQL = r"""
SELECT DISTINCT regexp_replace(term, '^\s+|\s+$', '', 'g') AS term FROM name_terms
WHERE term IS NOT NULL AND regexp_replace(term, '^\s+|\s+$', '', 'g') <> ''
"""


def customers_without_terms(customers: DataFrame, terms: DataFrame) -> DataFrame:
    """Customers whose non-null name contains none of the terms as given."""
    return contains_none(customers.select("customerid", "name"), "name", terms,
                         key=["customerid"])


CUSTOMERS_WITHOUT_TERMS_SQL = """
SELECT c.customerid, c.name FROM customers c
WHERE c.name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM name_terms t
                  WHERE t.term IS NOT NULL AND contains(c.name, t.term))
"""


def customer_ages(customers: DataFrame, as_of="2023-12-15") -> DataFrame:
    """Each customer's age on ``as_of`` (days / 365.25, rounded half away from zero)."""
    return customers.select("customerid", "birthdate", age_on("birthdate", as_of).alias("age"))


CUSTOMER_AGES_SQL = """
SELECT customerid, birthdate,
       CAST(round(date_diff('day', birthdate, DATE '2023-12-15') / 365.25) AS INTEGER) AS age
FROM customers
"""


def anchor_lookup(customers: DataFrame, phone: str) -> DataFrame:
    """The one customer whose phone equals ``phone`` exactly; fails unless
    exactly one customer does."""
    hit = customers.where(F.col("phone") == F.lit(phone)).select(
        "customerid", "name", "phone", "citystatezip")
    return expect_one(hit, f"customer with phone {phone}")


ANCHOR_LOOKUP_SQL = """
SELECT customerid, name, phone, citystatezip FROM customers WHERE phone = '929-555-0143'
"""


def birth_cohort_neighbors(customers: DataFrame, anchor_phone: str,
                           years: Sequence[int] = tuple(range(1927, 2036, 12)),
                           start: tuple[int, int] = (6, 22),
                           end: tuple[int, int] = (7, 22)) -> DataFrame:
    """Customers in the anchor's citystatezip born in one of ``years`` with a
    month-day inside ``[start, end]`` (wrapping over New Year when needed).

    The anchor must match exactly one customer; that one-row side is
    broadcast, so the scan of customers is never shuffled.
    """
    anchor = anchor_lookup(customers, anchor_phone).select("citystatezip")
    return (customers
            .where(F.year("birthdate").isin(list(years)))
            .where(in_month_day_window("birthdate", start, end))
            .join(F.broadcast(anchor), "citystatezip", "inner")
            .select("customerid", "name", "phone", "birthdate"))


BIRTH_COHORT_NEIGHBORS_SQL = """
WITH a AS (SELECT citystatezip FROM customers WHERE phone = '929-555-0143')
SELECT c.customerid, c.name, c.phone, c.birthdate
FROM customers c JOIN a ON c.citystatezip = a.citystatezip
WHERE (year(c.birthdate) - 1927) % 12 = 0 AND year(c.birthdate) BETWEEN 1927 AND 2035
  AND month(c.birthdate) * 100 + day(c.birthdate) BETWEEN 622 AND 722
"""


#: Customers of one name in a block, and pairs that one task makes.
NAME_BLOCK, TASK_PAIRS = 1000, 10_000_000


def namesake_pairs(customers: DataFrame) -> DataFrame:
    """Pairs of customers with byte-identical names, lower id on the left.

    The right side's columns carry a ``_right`` suffix so both stay apart.

    The pairs of a name grow with the square of its customers.  They are dealt
    into blocks, and a cell of the join holds two blocks of a name, or one on
    its own.  Tasks get about ``TASK_PAIRS`` pairs each, however common a name is.
    """
    named = customers.where(F.col("name").isNotNull()).select("name", "customerid", "phone", "citystatezip")
    shared = named.groupBy("name").agg(F.count("*").alias("_n")).where("_n > 1")
    pairs = shared.agg(F.sum(F.col("_n") * F.col("_n") / 2)).first()[0] or 0
    rows = named.join(shared.select("name", F.ceil(F.col("_n") / NAME_BLOCK).alias("_blocks")), "name")
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("customerid"), "_blocks"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    key = ["name", "_low", "_high"]
    cells = rows.select(*named.columns, "_block", F.least("_block", "_other").alias("_low"),
                        F.greatest("_block", "_other").alias("_high"))
    # Both sides are the same rows, so that they are shuffled once.
    cells = dealt(cells, int(pairs * TASK_ROWS / TASK_PAIRS), *key)
    left, right = cells.alias("left"), cells.alias("right")
    return (left.join(right, key)
            .where("left.customerid < right.customerid AND (_low = _high OR left._block <> right._block)")
            .select("name", "left.customerid", "left.phone", "left.citystatezip",
                    *[F.col(f"right.{c}").alias(f"{c}_right") for c in ("customerid", "phone", "citystatezip")]))


NAMESAKE_PAIRS_SQL = """
SELECT a.name, a.customerid, a.phone, a.citystatezip,
       b.customerid AS customerid_right, b.phone AS phone_right,
       b.citystatezip AS citystatezip_right
FROM customers a JOIN customers b ON a.name = b.name AND a.customerid < b.customerid
"""


def buyers_by_initials(t, initials_: str = "DS", year: int = 2017, category: str = "DLI",
                       keyword: str = "Coffee") -> DataFrame:
    """Lines of a keyword product in a category bought in ``year`` by customers
    with the given initials.  One row per line; repeats stay.

    The year is a half-open range on ``ordered`` so it reaches the scan as a
    pushed filter, and the product filter shrinks the lines before any
    shuffle.
    """
    products = t.products.where(F.col("sku").contains(category) & F.col("desc").contains(keyword))
    orders = t.store_orders.where((F.col("ordered") >= ntz_literal(dt.datetime(year, 1, 1)))
                                  & (F.col("ordered") < ntz_literal(dt.datetime(year + 1, 1, 1))))
    customers = t.customers.where(initials("name") == F.lit(initials_))
    scoped = RetailTables(t.spark, frames={"store_orders": orders, "customers": customers,
                                            "order_items": t.order_items, "products": products})
    return (sales_lines(scoped, order_cols=("customerid",), customer_cols=("phone",))
            .select("customerid", "phone", "orderid", "sku"))


BUYERS_BY_INITIALS_SQL = """
WITH c AS (
  SELECT customerid, phone,
         array_to_string(list_transform(list_filter(string_split(name, ' '), lambda x: x <> ''),
                                        lambda x: upper(substr(x, 1, 1))), '') AS ini
  FROM customers),
o AS (SELECT DISTINCT orderid, customerid FROM store_orders
      WHERE ordered >= TIMESTAMP '2017-01-01' AND ordered < TIMESTAMP '2018-01-01'),
p AS (SELECT sku FROM products WHERE contains(sku, 'DLI') AND contains("desc", 'Coffee'))
SELECT c.customerid, c.phone, l.orderid, l.sku
FROM order_items l JOIN p ON l.sku = p.sku JOIN o ON l.orderid = o.orderid
JOIN c ON o.customerid = c.customerid
WHERE c.ini = 'DS'
"""


def duplicate_customer_candidates(customers: DataFrame) -> DataFrame:
    """Pairs of customer records that look like one person.

    ``name_birthdate``: equal normalised name and equal non-null birthdate.
    ``phone``: equal ten-digit phone.  Each rule is an equi-join on its key,
    so only records sharing a key are ever paired.
    """
    base = customers.select("customerid", norm_name("name").alias("k_name"), "birthdate",
                            phone_digits("phone").alias("k_phone"))

    def pairs(cols, reason):
        keyed = base.dropna(subset=list(cols))
        left = keyed.select(F.col("customerid").alias("customer_a"), *cols)
        right = keyed.select(F.col("customerid").alias("customer_b"), *cols)
        return (left.join(right, list(cols), "inner")
                .where(F.col("customer_a") < F.col("customer_b"))
                .select("customer_a", "customer_b", F.lit(reason).alias("reason")))

    both = pairs(["k_name", "birthdate"], "name_birthdate").unionByName(pairs(["k_phone"], "phone"))
    return (both.groupBy("customer_a", "customer_b")
            .agg(F.count_distinct("reason").alias("_n"), F.max("reason").alias("_r"))
            .select("customer_a", "customer_b",
                    F.when(F.col("_n") > 1, F.lit("both")).otherwise(F.col("_r")).alias("reason")))


DUPLICATE_CUSTOMER_CANDIDATES_SQL = r"""
WITH b AS (
  SELECT customerid,
         regexp_replace(regexp_replace(lower(name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS k_name,
         birthdate,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
              THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS k_phone
  FROM customers),
p AS (
  SELECT x.customerid AS customer_a, y.customerid AS customer_b, 'name_birthdate' AS reason
  FROM b x JOIN b y ON x.k_name = y.k_name AND x.birthdate = y.birthdate
  WHERE x.customerid < y.customerid
  UNION ALL
  SELECT x.customerid, y.customerid, 'phone'
  FROM b x JOIN b y ON x.k_phone = y.k_phone WHERE x.customerid < y.customerid)
SELECT customer_a, customer_b,
       CASE WHEN count(DISTINCT reason) > 1 THEN 'both' ELSE max(reason) END AS reason
FROM p GROUP BY customer_a, customer_b
"""


def household_groups(customers: DataFrame) -> DataFrame:
    """Households: connected groups of customers linked by a shared ten-digit
    phone or a shared (address, citystatezip) after lower-casing and trimming.

    Every customer is linked to the smallest customerid that shares one of its
    keys, so a key adds one edge per member and no pair of customers is
    materialised.  Links then join over any number of steps.
    """
    addr = F.concat(F.lit("a:"), F.lower(trim_space("address")), F.lit("\u0001"),
                    F.lower(trim_space("citystatezip")))
    phone = F.concat(F.lit("p:"), phone_digits("phone"))
    member = (customers.select("customerid", F.explode(F.array(phone, addr)).alias("key"))
              .where(F.col("key").isNotNull()).distinct())
    # Keys held by one customer link nobody.
    first = (member.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.min("customerid").alias("b"))
             .where(F.col("_n") > 1).select("key", "b"))
    labels = connected_components(member.join(first, "key").select(F.col("customerid").alias("a"), "b"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("customerid"), F.col("component").alias("household_id"), "size"))


def stratified_customer_sample(customers: DataFrame, fraction: float = 0.1,
                               seed: int = 42) -> DataFrame:
    """About ``fraction`` of the customers of every city.

    Each customer gets a seeded pseudo-random draw in [0, 1); a city keeps
    the customers whose draw is at most that city's ``fraction`` quantile.
    The quantile comes from a mergeable per-city sketch, so even a city
    holding most customers is never gathered into one task.
    """
    draw = (F.abs(F.xxhash64(F.col("customerid"), F.lit(seed))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    base = customers.withColumn("city", city_of("citystatezip")).withColumn("_u", draw)
    cut = base.groupBy("city").agg(F.percentile_approx("_u", fraction, 10_000).alias("_cut"))
    return (base.join(cut, "city", "inner").where(F.col("_u") <= F.col("_cut"))
            .select("customerid", "name", "city", "citystatezip", "birthdate", "phone"))


def birthday_buyers(t) -> DataFrame:
    """Distinct orders placed on the buyer's birthday (same month and day;
    a 29 February birthday matches only 29 February).  One row per order.

    Orders meet customers on customerid with the month-day test as a join
    filter, so no customer-order pair outside an equal key is formed."""
    cust = t.customers.where(F.col("birthdate").isNotNull()).select("customerid", "name", "birthdate")
    orders = distinct_orders(t.store_orders, ["customerid", "ordered"])
    return (orders.join(cust, "customerid", "inner")
            .where((F.month("ordered") == F.month("birthdate"))
                   & (F.dayofmonth("ordered") == F.dayofmonth("birthdate")))
            .select("customerid", "name", "birthdate", "orderid", "ordered"))


BIRTHDAY_BUYERS_SQL = """
WITH o AS (SELECT DISTINCT orderid, customerid, ordered FROM store_orders)
SELECT c.customerid, c.name, c.birthdate, o.orderid, o.ordered
FROM o JOIN customers c USING (customerid)
WHERE c.birthdate IS NOT NULL AND month(o.ordered) = month(c.birthdate) AND day(o.ordered) = day(c.birthdate)
"""


def nearest_neighbors(customers: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's ``k`` nearest other customers by home location, in whole metres."""
    return nearest(customers, "customerid", k)


NEAREST_NEIGHBORS_SQL = """
WITH h AS (SELECT customerid, lat, long FROM customers WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180),
d AS (SELECT a.customerid, b.customerid AS neighbor_id, CAST(round(2 * 6371000 * asin(sqrt(least(1,
             pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
             * pow(sin(radians(b.long - a.long) / 2), 2))))) AS BIGINT) AS distance_m
      FROM h a JOIN h b ON a.customerid <> b.customerid)
SELECT customerid, CAST(row_number() OVER w AS INT) AS rank, neighbor_id, distance_m
FROM d WINDOW w AS (PARTITION BY customerid ORDER BY distance_m, neighbor_id) QUALIFY row_number() OVER w <= 3
"""
