"""Sales reports on hand-written rows (all made up for the test)."""

from decimal import Decimal

from shoplens.plans import sales
from tests.helpers import rows, table, ts


def test_running_spend_breaks_time_ties_by_orderid(spark, bundle):
    orders = table(spark, "store_orders", [
        {"orderid": 2, "customerid": 1, "ordered": ts("2020-01-01 10:00:00"), "items": 1},
        {"orderid": 1, "customerid": 1, "ordered": ts("2020-01-01 10:00:00"), "items": 1},
        {"orderid": 3, "customerid": 1, "ordered": ts("2020-02-01 10:00:00"), "items": 1},
        {"orderid": 3, "customerid": 1, "ordered": ts("2020-02-01 10:00:00"), "items": 1}])
    lines = table(spark, "order_items", [
        {"orderid": 1, "sku": "A", "qty": 2, "unit_price": 1.5},
        {"orderid": 2, "sku": "A", "qty": None, "unit_price": 9.0},
        {"orderid": 3, "sku": "A", "qty": 1, "unit_price": 4.0}])
    got = rows(sales.running_customer_spend(bundle(store_orders=orders, order_items=lines)),
               "orderid", "order_no", "order_spend", "cumulative_spend")
    assert got == [(1, 1, Decimal("3.00"), Decimal("3.00")), (2, 2, Decimal("0.00"), Decimal("3.00")),
                   (3, 3, Decimal("4.00"), Decimal("7.00"))]


def test_product_rank_ties_and_unsold(spark, bundle):
    products = table(spark, "products", [{"sku": s, "desc": s, "dims_cm": "x"} for s in ("HOM1", "HOM2", "HOM3", "PET1")])
    lines = table(spark, "order_items", [
        {"orderid": 1, "sku": "HOM2", "qty": 1, "unit_price": 5.0},
        {"orderid": 2, "sku": "HOM1", "qty": 1, "unit_price": 5.0},
        {"orderid": 3, "sku": "hom3", "qty": 9, "unit_price": 9.0}])
    got = rows(sales.product_sales_rank(bundle(products=products, order_items=lines)),
               "sku", "units", "rank_in_category")
    assert got == [("HOM1", 1, 1), ("HOM2", 1, 2), ("HOM3", 0, 3), ("PET1", 0, 1)]


def test_top_products_per_city_with_few_products(spark, bundle):
    customers = table(spark, "customers", [
        {"customerid": 1, "name": "A", "address": "x", "citystatezip": " Troy , NY 12180"},
        {"customerid": 2, "name": "B", "address": "x", "citystatezip": "Troy, NY 12180"}])
    products = table(spark, "products", [{"sku": s, "desc": f"d{s}", "dims_cm": "x"} for s in ("A", "B")])
    orders = table(spark, "store_orders", [
        {"orderid": 1, "customerid": 1, "ordered": ts("2020-01-01 10:00:00"), "items": 1},
        {"orderid": 2, "customerid": 2, "ordered": ts("2020-01-01 10:00:00"), "items": 2}])
    lines = table(spark, "order_items", [
        {"orderid": 1, "sku": "B", "qty": 2}, {"orderid": 2, "sku": "A", "qty": 2}, {"orderid": 2, "sku": "B", "qty": None}])
    t = bundle(customers=customers, products=products, store_orders=orders, order_items=lines)
    got = rows(sales.top_products_per_city(t, k=3))
    # Equal units (the null quantity is skipped): the lower sku ranks first.
    assert got == [("Troy", 1, "A", "dA", 2), ("Troy", 2, "B", "dB", 2)]
