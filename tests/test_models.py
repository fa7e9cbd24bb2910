"""Learned analyses meet their accuracy bars on held-out data."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators.relational import catalogued_lines, distinct_orders
from shoplens.sources.tables import load_tables
from tests.helpers import table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_repeat_buyer_model_ranks_held_out_customers(spark, folder):
    scored = jobs.repeat_buyer_model(spark, folder)
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    held = scored.where("held_out").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held)
    assert auc >= 0.65
    assert scored.select("customerid").distinct().count() == scored.count()


def test_demand_forecast_error(spark, folder):
    fc = jobs.category_demand_forecast(spark, folder).collect()
    quarter = {}
    for r in fc:
        quarter[r.category] = quarter.get(r.category, 0) + r.actual
    errors = [abs(r.forecast - r.actual) / r.actual for r in fc if quarter[r.category] >= 1000]
    assert errors and sum(errors) / len(errors) <= 0.25
    assert {r.month.isoformat() for r in fc} == {"2023-04-01", "2023-05-01", "2023-06-01"}


def test_segments_cover_customers(spark, folder):
    seg = jobs.customer_segments(spark, folder)
    assert seg.select("segment").distinct().count() == 5
    assert seg.select("customerid").distinct().count() == seg.count()


def test_recommendations_are_unbought(spark, folder):
    recs = jobs.product_recommendations(spark, folder)
    t = load_tables(spark, folder, [])
    bought = (catalogued_lines(t.order_items, t.products)
              .join(distinct_orders(t.store_orders, ["customerid"]), "orderid")
              .select("customerid", "sku").distinct())
    assert recs.join(bought, ["customerid", "sku"]).count() == 0
    per_user = recs.groupBy("customerid").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m"))
    assert per_user.where((F.col("n") != F.col("m")) | (F.col("n") > 5)).count() == 0
    assert recs.count() > 0


def test_price_anomalies_are_far_from_the_median(spark, folder):
    out = jobs.price_anomaly_detection(spark, folder)
    assert out.count() > 0
    assert out.where(F.col("score") <= 5.0).count() == 0


def test_price_anomalies_catch_below_cost_sales(spark, folder):
    # Clearance lines sold below wholesale cost are the clearest pricing anomalies.
    t = load_tables(spark, folder, [])
    flagged = jobs.price_anomaly_detection(spark, folder).select("orderid", "sku", "unit_price").distinct()
    below = (t.order_items.join(t.products.select("sku", "wholesale_cost"), "sku")
             .where(F.col("unit_price") < F.col("wholesale_cost")).select("orderid", "sku", "unit_price").distinct())
    hits = flagged.join(below, ["orderid", "sku", "unit_price"]).count()
    assert hits / below.count() >= 0.8
    assert hits / flagged.count() >= 0.6


def test_segments_are_separated(spark, folder):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    seg = jobs.customer_segments(spark, folder)
    shares = [c for c in seg.columns if c.startswith("share_")]
    logged = seg.select("segment", *shares, F.log1p("recency_days").alias("r"), F.log1p("n_orders").alias("f"),
                        (F.signum("spend") * F.log1p(F.abs("spend"))).alias("m"))
    raw = VectorAssembler(inputCols=["r", "f", "m", *shares], outputCol="raw").transform(logged)
    feats = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    assert ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(feats) >= 0.2


def test_segments_read_the_orders_once(spark, data_root, capsys):
    from tests.helpers import plan_text
    plan = plan_text(jobs.customer_segments(spark, str(data_root / "sf0.001")), capsys)
    assert "unit_price" not in plan and "segment" in plan


def test_recommendations_read_the_orders_once(spark, data_root, capsys):
    from tests.helpers import plan_text
    plan = plan_text(jobs.product_recommendations(spark, str(data_root / "sf0.001")), capsys)
    assert "orderid" not in plan and "recommendations" in plan
