"""Physical plans stay in the JVM, avoid cross products and push filters down."""

import pytest

from shoplens import jobs

BATCH = [
    "vanity_phone_match", "buyers_by_initials", "birth_cohort_neighbors", "repeat_window_buyers",
    "top_segment_buyers", "below_cost_buyers", "shared_day_timeline", "top_collectors",
    "variant_catalog", "top_window_buyers", "customer_ages", "namesake_pairs", "order_baskets",
    "product_colors", "customer_lifetime_summary", "category_daily_revenue", "product_sales_rank",
    "product_margin", "first_name_vocabulary", "baskets_with_all", "first_buyers_of_day",
    "customer_margin", "nearest_variant_purchase", "complete_set_owners", "name_term_list",
    "keypad_numbers", "customer_initials", "retail_integrity_report", "order_total_reconcile",
    "approx_distinct_buyers_per_sku", "approx_order_total_quantiles", "below_cost_line_report",
    "basket_pairs", "association_rules", "city_summary", "repeat_purchase_gaps", "order_sessions",
    "same_day_co_shoppers", "duplicate_customer_candidates", "shipping_delay_monthly",
    "late_shipments", "order_hour_heatmap", "first_purchase_cohorts", "age_band_category_sales",
    "top_products_per_city", "running_customer_spend", "category_year_pivot", "sales_rollup",
    "price_change_history", "unmatched_skus", "stratified_customer_sample", "collection_progress",
    "shared_shopping_days", "customer_profile", "birthday_buyers", "lapsed_regulars", "retail_table_load",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(jobs.buyers_by_initials(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(ordered), GreaterThanOrEqual(ordered" in plan


def test_projection_is_pruned(spark, data_root):
    plan = plan_text(jobs.below_cost_buyers(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<orderid:bigint,sku:string,unit_price:decimal(12,2)>" in plan
