"""Rewrites made for scale give the same answer as the literal formulation."""

import pytest
from pyspark.sql import functions as F

from shoplens.functions.text import first_bracket, word_alternation
from shoplens.plans import behavior, sales, variants
from shoplens.plans.variants import COLOR_WORDS
from shoplens.sources.tables import RetailTables, load_tables, wordlist_scan


@pytest.fixture(scope="module")
def odd(spark, data_root, odd_dir):
    return load_tables(spark, str(odd_dir), [])


def collect(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_segment_score_equals_literal_fan_out(spark, odd):
    t = odd
    seg = t.products.where(F.col("sku").startswith("PET") & F.col("desc").contains("Senior")
                           & F.col("desc").contains("Cat")).select("sku")
    orders = t.store_orders.select("orderid", "customerid").distinct()
    hits = t.order_items.join(seg, "sku").join(orders, "orderid").select("customerid")
    history = t.order_items.join(t.products.select("sku"), "sku").join(orders, "orderid").select(
        "customerid", "qty")
    # The literal form: every segment line joined to the customer's whole history.
    literal = (hits.join(history, "customerid")
               .groupBy("customerid").agg(F.sum(F.coalesce("qty", F.lit(0))).alias("score")))
    cands = t.customers.where(F.col("citystatezip").startswith("Staten Island")).select("customerid")
    want = collect(literal.join(cands, "customerid", "left_semi"))
    got = collect(behavior.top_segment_buyers(t, k=None).select("customerid", "score"))
    assert got == want and got


def test_timeline_semi_join_equals_list_form(spark, odd):
    t = odd
    got = collect(variants.shared_day_timeline(t, "Lorna Quistgaard"))
    goods = (t.products.where(~F.col("sku").startswith("PET") & ~F.col("sku").startswith("DLI"))
             .where(F.col("desc").rlike(word_alternation(list(COLOR_WORDS)))))
    buys = (t.order_items.join(goods.select("sku", "desc"), "sku")
            .join(t.store_orders.select("orderid", "customerid", "ordered").distinct(), "orderid")
            .join(t.customers.select("customerid", "name"), "customerid"))
    # The list form: per day, the list of buyer names; keep days whose list holds the anchor.
    per_day = buys.groupBy(F.to_date("ordered").alias("day")).agg(F.collect_list("name").alias("names"))
    days = per_day.where(F.coalesce(F.array_contains("names", "Lorna Quistgaard"), F.lit(False))).select("day")
    want = collect(buys.join(days, F.to_date("ordered") == F.col("day"), "left_semi")
                   .select("customerid", "name", "orderid", "desc", "ordered", first_bracket("desc")))
    assert got == want and got


@pytest.mark.parametrize("report", ["customer_margin", "running_customer_spend", "price_change_history"])
def test_results_survive_repartitioning(spark, odd, report):
    base = {"customer_margin": behavior.customer_margin, "running_customer_spend": sales.running_customer_spend,
            "price_change_history": sales.price_change_history}[report]
    shuffled = RetailTables(spark, frames={
        name: odd[name].repartition(13) for name in ("customers", "store_orders", "order_items", "products")})
    assert collect(base(odd)) == collect(base(shuffled))


def test_load_tables_selectors(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert load_tables(spark, folder).names() == ["customers", "order_items", "products", "store_orders"]
    assert load_tables(spark, folder, "products").names() == ["products"]
    assert load_tables(spark, folder, ["products", "customers"]).names() == ["customers", "products"]
    with pytest.raises(TypeError):
        load_tables(spark, folder, 3)
    with pytest.raises(KeyError):
        load_tables(spark, folder, ["nope"])


def test_wordlist_scan(spark, tmp_path):
    path = tmp_path / "terms.csv"
    path.write_text("Jon\nMark \nDário\n", encoding="utf-8")
    assert [r.term for r in wordlist_scan(spark, str(path)).collect()] == ["Jon", "Mark ", "Dário"]
