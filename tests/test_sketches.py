"""Approximate answers stay inside their stated error bounds."""

import datetime as dt

import duckdb

from shoplens import jobs


def test_distinct_buyers_within_bounds(spark, data_root):
    folder = data_root / "sf0.01"
    est = {r.sku: r.buyers_est for r in jobs.approx_distinct_buyers_per_sku(spark, str(folder)).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT l.sku, count(DISTINCT o.customerid) FROM '{folder}/order_items.parquet' l
        JOIN '{folder}/store_orders.parquet' o USING (orderid) GROUP BY l.sku""").fetchall())
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def test_quantile_ranks_within_one_percent(spark, data_root):
    folder = data_root / "sf0.01"
    got = {r.year: r for r in jobs.approx_order_total_quantiles(spark, str(folder)).collect()}
    totals = duckdb.sql(f"""SELECT year(ordered) y, CAST(total AS DOUBLE) t
        FROM (SELECT DISTINCT * FROM '{folder}/store_orders.parquet') WHERE total IS NOT NULL""").fetchall()
    by_year = {}
    for y, t in totals:
        by_year.setdefault(y, []).append(t)
    assert set(got) == set(by_year)
    for y, vals in by_year.items():
        vals.sort()
        n = len(vals)
        assert got[y].n_orders == n
        for q, est in ((0.5, got[y].p50), (0.9, got[y].p90), (0.99, got[y].p99)):
            exact_rank = next(i for i, v in enumerate(vals, 1) if i >= q * n)
            lo = sum(1 for v in vals if v < est) + 1
            hi = sum(1 for v in vals if v <= est)
            assert est in vals
            assert min(abs(r - exact_rank) for r in range(lo, hi + 1)) <= 0.01 * n


def test_heavy_hitters(spark, data_root, odd_dir):
    folder = odd_dir
    got = {r.sku: r.share_est for r in jobs.heavy_hitter_skus(spark, str(folder)).collect()}
    n = duckdb.sql(f"SELECT count(*) FROM '{folder}/order_items.parquet'").fetchall()[0][0]
    share = {s: c / n for s, c in duckdb.sql(
        f"SELECT sku, count(*) FROM '{folder}/order_items.parquet' GROUP BY sku").fetchall()}
    for sku, s in share.items():
        if s >= 0.01:
            assert sku in got
        if s < 0.005:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - share[sku]) <= 0.001


def test_heavy_hitters_with_few_counters(spark):
    from shoplens.operators.sketches import heavy_hitters
    values = ["a"] * 500 + ["b"] * 300 + [f"x{i}" for i in range(195)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(4)
    got = {r.value: (r["count"], r.rows) for r in heavy_hitters(df, "v", most=5, tracked=64).collect()}
    assert None not in got and got["a"][1] == 1000
    for key, true in (("a", 500), ("b", 300)):
        assert abs(got[key][0] - true) <= 1000 * 3.5 / 64


def test_rolling_buyers_from_stored_summaries(spark, data_root):
    from shoplens.plans.sketches import rolling_distinct_buyers
    from shoplens.sources.tables import load_tables

    t = load_tables(spark, str(data_root / "sf0.01"), [])
    by_day = {}
    for r in t.store_orders.selectExpr("to_date(ordered) AS day", "customerid").distinct().collect():
        by_day.setdefault(r.day, set()).add(r.customerid)
    got = {r.day: r.buyers_est for r in rolling_distinct_buyers(t).collect()}
    days = [min(by_day) + dt.timedelta(days=i) for i in range((max(by_day) - min(by_day)).days + 1)]
    exact = {d: len(set().union(*(by_day.get(d - dt.timedelta(days=i), set()) for i in range(28)))) for d in days}
    assert set(got) == set(days)
    errors = [abs(got[d] - n) / n if n else got[d] for d, n in exact.items()]
    assert max(errors) <= 0.1 and sum(errors) / len(errors) <= 0.03
