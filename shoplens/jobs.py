"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

Each job opens the tables it needs from ``data_dir`` (``<name>.parquet``)
and runs its analysis with the parameters of the standing investigation.
The analyses themselves live in :mod:`shoplens.plans` and take the
parameters as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (
    baskets, behavior, cases, customers, identity, models, orders, quality, sales, sketches, variants, webshop)
from shoplens.session import job_dir, run_output, shared_dir
from shoplens.sources.tables import RETAIL_TABLES, load_tables, table_load_report
from shoplens.streaming import lines as line_streams
from shoplens.streaming import orders as order_streams

#: Standing parameters of the investigation.
ANCHOR_PHONE = "929-555-0143"
ANCHOR_NAME = "Lorna Quistgaard"
ANCHOR_ID = 1002
AS_OF_AGE = "2023-12-15"
AS_OF_RFM = "2023-07-01"
#: Names the published runs over the tables as they stand.
NIGHT = "2023-06-30"


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir, [])


def retail_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the four retail tables with fixed schemas, register them as views
    and report their column and row counts."""
    return table_load_report(load_tables(spark, data_dir, list(RETAIL_TABLES)))


# --- identity ---------------------------------------------------------------

def vanity_phone_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose surname, spelled on a phone keypad, is their phone number."""
    return identity.vanity_phone_match(_t(spark, data_dir).customers)


def keypad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's surname and its keypad spelling."""
    return identity.keypad_numbers(_t(spark, data_dir).customers)


def customer_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's initials from every token of the name."""
    return identity.customer_initials(_t(spark, data_dir).customers)


def first_name_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct first names in use, exactly as stored."""
    return identity.first_name_vocabulary(_t(spark, data_dir).customers)


def name_term_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screening word list, trimmed and de-duplicated."""
    return identity.name_term_list(_t(spark, data_dir).name_terms)


def customers_without_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose name contains none of the screening terms."""
    t = _t(spark, data_dir)
    return identity.customers_without_terms(t.customers, t.name_terms)


def customer_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's age on the standing date (days / 365.25, rounded)."""
    return identity.customer_ages(_t(spark, data_dir).customers, AS_OF_AGE)


def anchor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one customer holding the anchor phone; fails unless exactly one does."""
    return identity.anchor_lookup(_t(spark, data_dir).customers, ANCHOR_PHONE)


def birth_cohort_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchor's neighbours born in the cohort years inside the summer window."""
    return identity.birth_cohort_neighbors(_t(spark, data_dir).customers, ANCHOR_PHONE)


def namesake_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customers with identical names, both sides' columns kept apart."""
    return identity.namesake_pairs(_t(spark, data_dir).customers)


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's three nearest other customers."""
    return identity.nearest_neighbors(_t(spark, data_dir).customers, k=3)


def buyers_by_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coffee lines of 2017 deli orders bought by customers with initials DS."""
    return identity.buyers_by_initials(_t(spark, data_dir), "DS", 2017, "DLI", "Coffee")


def birthday_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed on the buyer's birthday."""
    return identity.birthday_buyers(_t(spark, data_dir))


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer record pairs that look like one person (name and birthdate, or phone)."""
    return identity.duplicate_customer_candidates(_t(spark, data_dir).customers)


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into households linked by phone or address, transitively."""
    return identity.household_groups(_t(spark, data_dir).customers)


def stratified_customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten percent of the customers of every city."""
    return identity.stratified_customer_sample(_t(spark, data_dir).customers, 0.1)


# --- behaviour ----------------------------------------------------------------

def repeat_window_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened customers with repeated early-morning pastry orders, under the age limit."""
    t = _t(spark, data_dir)
    return behavior.repeat_window_buyers(t, t.name_terms, as_of=AS_OF_AGE)


def top_window_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the most early-morning pastry orders."""
    return behavior.top_window_buyers(_t(spark, data_dir), k=1)


def top_segment_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest Staten Island buyer of senior cat food, by lines times lifetime units."""
    return behavior.top_segment_buyers(_t(spark, data_dir), "PET", ("Senior", "Cat"),
                                       "Staten Island", weighted=True, k=1)


def below_cost_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer on whom the store lost most through below-cost lines."""
    return behavior.below_cost_buyers(_t(spark, data_dir), k=1)


def baskets_with_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose basket holds both a coffee and a bagel."""
    return behavior.baskets_with_all(_t(spark, data_dir), ("Coffee", "Bagel"))


def first_buyers_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the days on which they placed the day's first pastry order."""
    return behavior.first_buyers_of_day(_t(spark, data_dir), "BKY", "Bagel")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying customer: orders, lines per order, favourite category, usual hour."""
    return behavior.customer_profile(_t(spark, data_dir))


def customer_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, loss-making orders and net margin over cost."""
    return behavior.customer_margin(_t(spark, data_dir))


# --- variants -----------------------------------------------------------------

def product_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's item name and bracketed colour."""
    return variants.product_colors(_t(spark, data_dir).products)


def variant_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand's collectible items with their colours and skus."""
    return variants.variant_catalog(_t(spark, data_dir).products, "COL", "Harbor's ")


def shared_day_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All coloured-goods purchases on the days the anchor bought coloured goods."""
    return variants.shared_day_timeline(_t(spark, data_dir), ANCHOR_NAME)


def top_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of collectibles with their number of collectible lines."""
    return variants.top_collectors(_t(spark, data_dir), "COL")


def collector_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collectible bought, with its item, colour and the buyer's name and phone."""
    return variants.collector_purchases(_t(spark, data_dir), "COL", "Harbor's ")


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, the share of the brand's collectible variants owned."""
    return variants.collection_progress(_t(spark, data_dir), "COL", "Harbor's ")


def shared_shopping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other customers with the number of days they shopped on the same day as the anchor."""
    return variants.shared_shopping_days(_t(spark, data_dir), ANCHOR_ID)


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's product descriptions, total units and line count."""
    return variants.order_baskets(_t(spark, data_dir))


def nearest_variant_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase of the anchor's item in another colour, same day, nearest in time."""
    return variants.nearest_variant_purchase(_t(spark, data_dir), ANCHOR_ID, k=1)


def complete_set_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers owning every variant of the brand's collectibles."""
    return variants.complete_set_owners(_t(spark, data_dir), "COL", "Harbor's ")


# --- sales reports --------------------------------------------------------------

def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: orders, first and last order, lines, units and spend."""
    return sales.customer_lifetime_summary(_t(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores as of the standing date."""
    return sales.customer_rfm(_t(spark, data_dir), AS_OF_RFM)


def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per day and product category."""
    return sales.category_daily_revenue(_t(spark, data_dir))


def product_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product ranked by revenue within its category."""
    return sales.product_sales_rank(_t(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost, margin and below-cost lines per product sold."""
    return sales.product_margin(_t(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, buyers, orders and revenue per city."""
    return sales.city_summary(_t(spark, data_dir))


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products by units in each city."""
    return sales.top_products_per_city(_t(spark, data_dir), k=3)


def running_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's order number and cumulative spend."""
    return sales.running_customer_spend(_t(spark, data_dir))


def category_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category with one column per year."""
    return sales.category_year_pivot(_t(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by year and category with year subtotals and a grand total."""
    return sales.sales_rollup(_t(spark, data_dir))


def age_band_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, units and revenue by age band and category."""
    return sales.age_band_category_sales(_t(spark, data_dir), AS_OF_AGE)


def below_cost_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line sold below wholesale cost, with the store's loss."""
    return sales.below_cost_line_report(_t(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's selling-price changes over time."""
    return sales.price_change_history(_t(spark, data_dir))


# --- data quality -------------------------------------------------------------

def retail_integrity_report(spark: SparkSession, data_dir: str,
                            thresholds: dict[tuple[str, str], int] = quality.INTEGRITY_THRESHOLDS,
                            alerts_path: str | None = None, fail: bool = False) -> DataFrame:
    """Violation counts of every data-quality rule, with an alert for each breach.

    Rules that exceed their threshold are written to the ``integrity_alerts``
    table; with ``fail`` reading the report raises instead of returning them."""
    shared_dir(spark)
    report = quality.retail_integrity_report(_t(spark, data_dir)).checkpoint()
    quality.breached_rules(report, thresholds).write.parquet(alerts_path or run_output(spark, "integrity_alerts"))
    return quality.integrity_gate(report, thresholds) if fail else report


def order_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes clean and quarantined order lines; returns all lines labelled."""
    return quality.order_lines_quarantine(_t(spark, data_dir))


def orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes store_orders with one row per orderid; returns the written table."""
    return quality.orders_dedup(_t(spark, data_dir))


def order_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose recorded total or line count disagrees with their lines."""
    return quality.order_total_reconcile(_t(spark, data_dir))


def unmatched_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line skus matching no product, with the product they likely mean."""
    return quality.unmatched_skus(_t(spark, data_dir))


def sales_lines_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the joined sales-line table; returns the written table."""
    return quality.sales_lines_build(_t(spark, data_dir))


# --- order timing ---------------------------------------------------------------

def shipping_delay_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shipping performance and delay statistics."""
    return orders.shipping_delay_monthly(_t(spark, data_dir))


def late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shipped late, dated before ordering, or not shipped."""
    return orders.late_shipments(_t(spark, data_dir), max_hours=72)


def order_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by weekday and hour of day."""
    return orders.order_hour_heatmap(_t(spark, data_dir))


def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention by first-order month."""
    return orders.first_purchase_cohorts(_t(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeat customer, the gaps between consecutive orders in days."""
    return orders.repeat_purchase_gaps(_t(spark, data_dir))


def lapsed_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who ordered every month for half a year, then stopped for three months or more."""
    return orders.lapsed_regulars(_t(spark, data_dir), steady_months=6, gap_months=3)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and items waiting to be shipped at every hour."""
    return orders.open_order_backlog(_t(spark, data_dir))


def order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders grouped into sessions split by 30-minute gaps."""
    return orders.order_sessions(_t(spark, data_dir), gap_minutes=30)


# --- baskets --------------------------------------------------------------------

def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    return baskets.basket_pairs(_t(spark, data_dir).order_items, min_orders=5)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product association rules with support, confidence and lift."""
    return baskets.association_rules(_t(spark, data_dir).order_items, min_orders=5, min_confidence=0.1)


def same_day_co_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer pairs repeatedly buying the same product within ten minutes."""
    return baskets.same_day_co_shoppers(_t(spark, data_dir), window_minutes=10, min_times=2)


# --- sketches -------------------------------------------------------------------

def approx_distinct_buyers_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per sku from HLL sketches."""
    return sketches.approx_distinct_buyers_per_sku(_t(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order totals per year."""
    return sketches.approx_order_total_quantiles(_t(spark, data_dir))


def heavy_hitter_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skus taking a large share of all order lines, in one bounded pass."""
    return sketches.heavy_hitter_skus(_t(spark, data_dir).order_items)


def rolling_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers of the last 28 days, from stored daily summaries."""
    return sketches.rolling_distinct_buyers(_t(spark, data_dir), days=28)


# --- customer updates -------------------------------------------------------------

def customer_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the customer update files into typed rows and a quarantine."""
    return customers.customer_csv_ingest(_t(spark, data_dir))


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the latest customer updates into customers and writes the result."""
    return customers.customer_upsert(_t(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every version of each customer's record."""
    return customers.customer_history(_t(spark, data_dir))


def customer_update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that the update files added or changed, before and after."""
    return customers.customer_update_diff(_t(spark, data_dir))


# --- learned analyses -------------------------------------------------------------

def repeat_buyer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each customer orders again in the first half of 2023."""
    return models.repeat_buyer_model(_t(spark, data_dir), "2023-01-01", "2023-06-30")


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per category for April to June 2023."""
    return models.category_demand_forecast(_t(spark, data_dir), "2023-04-01", months=3)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments from recency, frequency, spend and category mix."""
    return models.customer_segments(_t(spark, data_dir), k=5)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unbought products per customer from implicit ALS."""
    return models.product_recommendations(_t(spark, data_dir), k=5)


def price_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose price is far from the product's monthly median."""
    return models.price_anomaly_detection(_t(spark, data_dir))


# --- streams ----------------------------------------------------------------------
# Each run gets a fresh folder below the shared checkpoint folder for its
# output table and its stream checkpoint.

def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams store_orders into an orders table, each order exactly once."""
    root = job_dir(spark, "order_stream_ingest")
    return order_streams.order_stream_ingest(spark, f"{data_dir}/store_orders.parquet",
                                             f"{root}/orders", f"{root}/checkpoint")


def hourly_order_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams store_orders into distinct-order counts per hour."""
    root = job_dir(spark, "hourly_order_counts_stream")
    return order_streams.hourly_order_counts_stream(spark, f"{data_dir}/store_orders.parquet",
                                                    f"{root}/counts", f"{root}/checkpoint")


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams store_orders into customer sessions."""
    root = job_dir(spark, "stream_order_sessions")
    return order_streams.stream_order_sessions(spark, f"{data_dir}/store_orders.parquet",
                                               f"{root}/sessions", f"{root}/checkpoint", gap_minutes=30)


def stream_line_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams order lines into a table enriched with catalogue data."""
    root = job_dir(spark, "stream_line_enrichment")
    return line_streams.stream_line_enrichment(spark, f"{data_dir}/order_items.parquet",
                                               _t(spark, data_dir).products, f"{root}/lines",
                                               f"{root}/checkpoint")


def early_pastry_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins the order and line streams into early-pastry repeat alerts."""
    root = job_dir(spark, "early_pastry_alerts_stream")
    return line_streams.early_pastry_alerts_stream(
        spark, f"{data_dir}/store_orders.parquet", f"{data_dir}/order_items.parquet",
        _t(spark, data_dir).products, f"{root}/alerts", f"{root}/checkpoint")


# --- both shops -------------------------------------------------------------------

def web_purchase_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web purchase at the price the store last charged for the product."""
    return webshop.web_purchase_values(_t(spark, data_dir))


def joint_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web purchases and store orders that could have shared a parcel."""
    return webshop.joint_shipments(_t(spark, data_dir), web_wait_hours=24)


def sales_ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the sales of both shops as one priced table."""
    return webshop.sales_ledger_build(_t(spark, data_dir), run_output(spark, "sales_ledger"), NIGHT)


def nightly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes current customers and clean sales lines in one repeatable run."""
    return customers.nightly_sales_refresh(_t(spark, data_dir), run_output(spark, "nightly_sales"), NIGHT)


def case_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the eight investigations and lists everyone they point to."""
    steps = (vanity_phone_match, buyers_by_initials, birth_cohort_neighbors, repeat_window_buyers,
             top_segment_buyers, below_cost_buyers, nearest_variant_purchase, complete_set_owners)
    return cases.case_report(_t(spark, data_dir).customers, [(s.__name__, s(spark, data_dir)) for s in steps],
                             run_output(spark, "case_report"))
