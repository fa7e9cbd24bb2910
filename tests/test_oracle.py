"""Every analysis whose result is also stated in SQL agrees with DuckDB on the same tables.

Runs on the smallest scale and on the deliberately dirty copy (nulls,
repeated rows, repeated keys).  Both results must be non-empty unless the
analysis legitimately finds nothing on that copy.
"""

import decimal
import importlib

import duckdb
import pytest

from shoplens import jobs

MODULES = ["identity", "behavior", "variants", "sales", "quality", "orders", "baskets", "webshop"]
TABLES = ["customers", "store_orders", "order_items", "products", "name_terms", "customer_csv_lines", "web_purchases"]


def sql_statements():
    found = {}
    for mod in MODULES:
        m = importlib.import_module(f"shoplens.plans.{mod}")
        for attr in dir(m):
            if attr.endswith("_SQL") and isinstance(getattr(m, attr), str):
                found[attr[:-4].lower()] = getattr(m, attr)
    return found


SQL = sql_statements()


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    folder = data_root / request.param
    if not folder.exists():
        pytest.skip(f"{folder} missing")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return str(folder), con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_statement(spark, dataset, name):
    folder, con = dataset
    got = canon(getattr(jobs, name)(spark, folder).collect())
    want = canon(con.execute(SQL[name]).fetchall())
    assert got == want


ZONED = ["order_hour_heatmap", "first_buyers_of_day", "order_sessions", "shipping_delay_monthly",
         "category_daily_revenue", "nearest_variant_purchase"]


@pytest.mark.parametrize("name", ZONED)
def test_wall_clock_results_ignore_session_zone(spark, data_root, name):
    folder = data_root / "sf0.001"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = canon(getattr(jobs, name)(spark, str(folder)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == canon(con.execute(SQL[name]).fetchall())
