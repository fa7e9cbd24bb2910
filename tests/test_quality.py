"""Load-time gates, quarantine tables and the table load report."""

import pytest

from shoplens import jobs


def test_table_load_report_matches_sql(spark, data_root):
    import duckdb
    from shoplens.sources.tables import RETAIL_TABLE_LOAD_SQL
    folder = data_root / "sf0.001"
    con = duckdb.connect()
    for name in ("customers", "store_orders", "order_items", "products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    got = sorted(tuple(r) for r in jobs.retail_table_load(spark, str(folder)).collect())
    assert got == sorted(con.execute(RETAIL_TABLE_LOAD_SQL).fetchall())


def test_table_load_report(spark, data_root):
    report = {r.table_name: (r.n_columns, r.n_rows) for r in
              jobs.retail_table_load(spark, str(data_root / "sf0.001")).collect()}
    assert report["products"][0] == 4 and report["customers"][0] == 9
    assert all(n > 0 for _, n in report.values())
    assert spark.table("order_items").count() == report["order_items"][1]
