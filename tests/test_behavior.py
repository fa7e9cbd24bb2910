# Every customer, name, phone and address in this file is made up for the test.

from shoplens.plans import behavior, variants
from tests.helpers import d, rows, table, ts


def retail(spark, bundle, customers, orders, lines, products):
    return bundle(customers=table(spark, "customers", customers),
                  store_orders=table(spark, "store_orders", orders),
                  order_items=table(spark, "order_items", lines),
                  products=table(spark, "products", products))


PRODUCTS = [
    {"sku": "BKY0001", "desc": "Almond Puff", "wholesale_cost": 2.0, "dims_cm": "1|1|1"},
    {"sku": "BKY0002", "desc": "Sesame Bagel", "wholesale_cost": 1.0, "dims_cm": "1|1|1"},
    {"sku": "PET0001", "desc": "Senior Cat Food", "wholesale_cost": 5.0, "dims_cm": "1|1|1"},
    {"sku": "HOM0001", "desc": "Lamp (red)", "wholesale_cost": 10.0, "dims_cm": "1|1|1"},
    {"sku": "HOM0002", "desc": "Lamp (blue)", "wholesale_cost": 10.0, "dims_cm": "1|1|1"},
]


def test_window_boundary_and_bagels_count_toward_quantity(spark, bundle):
    cust = [{"customerid": 1, "name": "Ann Lee", "phone": "1", "birthdate": d("1990-01-01")},
            {"customerid": 2, "name": "Bo Ray", "phone": "2", "birthdate": d("1990-01-01")}]
    orders = [
        {"orderid": 10, "customerid": 1, "ordered": ts("2020-01-01 04:59:59"), "items": 1},
        {"orderid": 11, "customerid": 1, "ordered": ts("2020-01-02 01:00:00"), "items": 2},
        {"orderid": 11, "customerid": 1, "ordered": ts("2020-01-02 01:00:00"), "items": 2},
        {"orderid": 20, "customerid": 2, "ordered": ts("2020-01-01 04:59:59"), "items": 1},
        {"orderid": 21, "customerid": 2, "ordered": ts("2020-01-02 05:00:00"), "items": 1},
    ]
    lines = [
        {"orderid": 10, "sku": "BKY0001", "qty": 1, "unit_price": 3.0},
        {"orderid": 11, "sku": "BKY0001", "qty": 1, "unit_price": 3.0},
        {"orderid": 11, "sku": "BKY0002", "qty": 1, "unit_price": 2.0},
        {"orderid": 20, "sku": "BKY0001", "qty": 5, "unit_price": 3.0},
        {"orderid": 21, "sku": "BKY0001", "qty": 5, "unit_price": 3.0},
    ]
    t = retail(spark, bundle, cust, orders, lines, PRODUCTS)
    terms = spark.createDataFrame([("Zed",)], "term string")
    got = rows(behavior.repeat_window_buyers(t, terms, as_of="2023-12-15"))
    assert got == [(1, "Ann Lee", "1", 34)]
    assert rows(behavior.top_window_buyers(t, k=1)) == [(1, "Ann Lee", "1", 2)]


def test_segment_score_weighting(spark, bundle):
    cust = [{"customerid": 1, "name": "A", "citystatezip": "Staten Island, NY"},
            {"customerid": 2, "name": "B", "citystatezip": "Staten Island, NY"}]
    orders = [{"orderid": i, "customerid": c, "ordered": ts("2020-01-01 10:00:00"), "items": 1}
              for i, c in [(1, 1), (2, 1), (3, 1), (4, 2)]]
    lines = ([{"orderid": i, "sku": "PET0001", "qty": q, "unit_price": 6.0} for i, q in [(1, 2), (2, 3), (3, 5)]]
             + [{"orderid": 4, "sku": "PET0001", "qty": 20, "unit_price": 6.0}])
    t = retail(spark, bundle, cust, orders, lines, PRODUCTS)
    assert rows(behavior.top_segment_buyers(t, k=1), "customerid", "score") == [(1, 30)]
    assert rows(behavior.top_segment_buyers(t, weighted=False, k=1), "customerid", "score") == [(2, 20)]


def test_below_cost_ignores_quantity_and_ties_go_low(spark, bundle):
    cust = [{"customerid": c, "name": n} for c, n in [(1, "A"), (2, "B"), (3, "C"), (4, "D")]]
    orders = [{"orderid": c, "customerid": c, "ordered": ts("2020-01-01 10:00:00"), "items": 1} for c in (1, 2, 3, 4)]
    lines = [
        {"orderid": 1, "sku": "HOM0001", "qty": 10, "unit_price": 9.0},
        {"orderid": 2, "sku": "HOM0001", "qty": 1, "unit_price": 8.0},
        {"orderid": 3, "sku": "HOM0001", "qty": 1, "unit_price": 10.0},
        {"orderid": 4, "sku": "HOM0002", "qty": 1, "unit_price": 8.0},
    ]
    t = retail(spark, bundle, cust, orders, lines, PRODUCTS)
    got = rows(behavior.below_cost_buyers(t, k=None), "customerid", "loss")
    assert [(c, float(x)) for c, x in got] == [(1, 1.0), (2, 2.0), (4, 2.0)]
    assert rows(behavior.below_cost_buyers(t, k=1), "customerid") == [(2,)]
    margin = {r.customerid: float(r.margin) for r in behavior.customer_margin(t).collect()}
    assert margin == {1: -10.0, 2: -2.0, 3: 0.0, 4: -2.0}


def test_colour_parsing_and_complete_sets(spark, bundle):
    products = [
        {"sku": "COL0001", "desc": "Harbor's Jersey (red)", "dims_cm": "x"},
        {"sku": "COL0002", "desc": "Harbor's Jersey (blue)", "dims_cm": "x"},
        {"sku": "COL0003", "desc": "Harbor's Mug", "dims_cm": "x"},
        {"sku": "COL0004", "desc": "Gull Island Jersey (red)", "dims_cm": "x"},
    ]
    cust = [{"customerid": 1, "name": "A"}, {"customerid": 2, "name": "B"}]
    orders = [{"orderid": i, "customerid": c, "ordered": ts("2020-01-01 10:00:00"), "items": 1}
              for i, c in [(1, 1), (2, 1), (3, 2)]]
    lines = ([{"orderid": 1, "sku": "COL0001", "qty": 1, "unit_price": 1.0}] * 5
             + [{"orderid": 3, "sku": s, "qty": 1, "unit_price": 1.0} for s in ("COL0001", "COL0002", "COL0003")])
    t = retail(spark, bundle, cust, orders, lines, products)
    cat = {r.item: (r.colors, r.skus) for r in variants.variant_catalog(t.products, "COL", "Harbor's ").collect()}
    assert cat == {"Jersey": (["red", "blue"], ["COL0001", "COL0002"]), "Mug": ([None], ["COL0003"]),
                   "Gull Island Jersey": (["red"], ["COL0004"])}
    assert rows(variants.complete_set_owners(t, "COL", "Harbor's ")) == [(2, "B", 3)]
    ranked = variants.top_collectors(t, "COL", k=2).collect()
    assert [(r.name, r.n_lines) for r in ranked] == [("A", 5), ("B", 3)]


def test_nearest_variant_purchase(spark, bundle):
    cust = [{"customerid": c, "name": n} for c, n in [(1, "Anchor"), (2, "Near"), (3, "Far"), (4, "Same")]]
    orders = [
        {"orderid": 1, "customerid": 1, "ordered": ts("2020-01-01 12:00:00"), "items": 1},
        {"orderid": 2, "customerid": 2, "ordered": ts("2020-01-01 12:10:00"), "items": 1},
        {"orderid": 3, "customerid": 3, "ordered": ts("2020-01-01 09:00:00"), "items": 1},
        {"orderid": 4, "customerid": 4, "ordered": ts("2020-01-01 12:01:00"), "items": 1},
        {"orderid": 5, "customerid": 2, "ordered": ts("2020-01-02 12:00:00"), "items": 1},
    ]
    lines = [{"orderid": 1, "sku": "HOM0001"}, {"orderid": 2, "sku": "HOM0002"},
             {"orderid": 3, "sku": "HOM0002"}, {"orderid": 4, "sku": "HOM0001"}, {"orderid": 5, "sku": "HOM0002"}]
    t = retail(spark, bundle, cust, orders, lines, PRODUCTS)
    got = rows(variants.nearest_variant_purchase(t, 1, k=None))
    assert got == [(2, "Near", 2, 1, "Lamp", "red", "blue", 600), (3, "Far", 3, 1, "Lamp", "red", "blue", 10800)]


def test_initials_buyers_keep_repeated_lines(spark, bundle):
    cust = [{"customerid": 1, "name": "Dana Smith", "phone": "1"}, {"customerid": 2, "name": "Dan Ray", "phone": "2"}]
    products = [{"sku": "DLI0001", "desc": "Coffee, Drip", "dims_cm": "x"},
                {"sku": "DLI0002", "desc": "Smoked Salmon", "dims_cm": "x"}]
    orders = [{"orderid": 1, "customerid": 1, "ordered": ts("2017-05-01 10:00:00"), "items": 2},
              {"orderid": 1, "customerid": 1, "ordered": ts("2017-05-01 10:00:00"), "items": 2},
              {"orderid": 2, "customerid": 1, "ordered": ts("2018-01-01 00:00:00"), "items": 1},
              {"orderid": 3, "customerid": 2, "ordered": ts("2017-05-01 10:00:00"), "items": 1}]
    lines = [{"orderid": 1, "sku": "DLI0001", "qty": 1}, {"orderid": 1, "sku": "DLI0001", "qty": 1},
             {"orderid": 1, "sku": "DLI0002", "qty": 1}, {"orderid": 2, "sku": "DLI0001", "qty": 1},
             {"orderid": 3, "sku": "DLI0001", "qty": 1}]
    t = retail(spark, bundle, cust, orders, lines, products)
    from shoplens.plans import identity
    assert rows(identity.buyers_by_initials(t, "DS", 2017, "DLI", "Coffee")) == [
        (1, "1", 1, "DLI0001"), (1, "1", 1, "DLI0001")]


def test_timeline_colour_words_are_case_sensitive_substrings(spark, bundle):
    products = [{"sku": "HOM0001", "desc": "Powered Fan", "dims_cm": "x"},
                {"sku": "HOM0002", "desc": "Lamp (red)", "dims_cm": "x"},
                {"sku": "HOM0003", "desc": "Lamp (Red)", "dims_cm": "x"},
                {"sku": "PET0001", "desc": "Dog Bed (red)", "dims_cm": "x"}]
    cust = [{"customerid": 1, "name": "Ann Chor"}, {"customerid": 2, "name": "Bo Lee"}]
    orders = [{"orderid": 1, "customerid": 1, "ordered": ts("2020-01-01 10:00:00"), "items": 1},
              {"orderid": 2, "customerid": 2, "ordered": ts("2020-01-01 18:00:00"), "items": 4},
              {"orderid": 3, "customerid": 2, "ordered": ts("2020-01-02 18:00:00"), "items": 1}]
    lines = ([{"orderid": 1, "sku": "HOM0002"}]
             + [{"orderid": 2, "sku": s} for s in ("HOM0001", "HOM0002", "HOM0003", "PET0001")]
             + [{"orderid": 3, "sku": "HOM0002"}])
    t = retail(spark, bundle, cust, orders, lines, products)
    got = rows(variants.shared_day_timeline(t, "Ann Chor"), "customerid", "orderid", "desc", "color")
    assert got == [(1, 1, "Lamp (red)", "red"), (2, 2, "Lamp (red)", "red"), (2, 2, "Powered Fan", None)]


def test_all_null_groups_sum_to_zero(spark, bundle):
    products = [{"sku": "HOM0001", "desc": "Lamp (red)", "wholesale_cost": None, "dims_cm": "x"}]
    cust = [{"customerid": 1, "name": "A"}]
    orders = [{"orderid": 1, "customerid": 1, "ordered": ts("2020-01-01 10:00:00"), "items": 1}]
    lines = [{"orderid": 1, "sku": "HOM0001", "qty": None, "unit_price": None}]
    t = retail(spark, bundle, cust, orders, lines, products)
    basket = variants.order_baskets(t).collect()[0]
    assert (basket.total_qty, basket.n_lines) == (0, 1)
    from shoplens.plans import sales
    m = sales.product_margin(t).collect()[0]
    assert (float(m.revenue), float(m.cost), float(m.margin), m.below_cost_lines) == (0.0, 0.0, 0.0, 0)
    life = sales.customer_lifetime_summary(t).collect()[0]
    assert (life.units, float(life.spend)) == (0, 0.0)
