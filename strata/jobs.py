"""Entry points: one function per job, each taking a SparkSession and the folder of
source extracts and returning the job's result as a DataFrame.

Jobs that publish tables write them into a warehouse under the session's shared
state folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import audits, changes, gold, reports, runs, silver
from strata.schemas import HISTORY_TABLES, SILVER, SILVER_SOURCE, SILVER_TABLES, SOURCE_TABLES
from strata.session import apply_runtime_conf, size_shuffles
from strata.sources.tables import Sources
from strata.sources.warehouse import Warehouse


def _src(spark: SparkSession, source_dir: str) -> Sources:
    apply_runtime_conf(spark)
    size_shuffles(spark, source_dir, SOURCE_TABLES)
    return Sources(spark, source_dir)


# --- silver --------------------------------------------------------------------------------

def _silver_job(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Build a silver table from every load, write the loads that keep its rules, and return all rows.

    A history takes nothing from the first bad load on. Sales, locations and categories have rules
    that fail the job."""
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, f"silver_{table}")
    stage = runs.stage_silver(src, table)
    rejected = [runs.LoadRejected(d, rule) for d, rule in sorted(stage.broken.items())]
    if rejected and table in ("sales", "customer_location", "category"):
        raise rejected[0]
    for exc in rejected:
        runs.record_rejection(spark, wh, exc)
    dates = [d for d in src.load_dates(SILVER_SOURCE[table]) if d not in stage.broken]
    if rejected and table == "customer":
        dates = [d for d in dates if d < rejected[0].load_date]
    runs.write_silver_stage(wh, stage, dates)
    return stage.rows


def silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of CRM customers over every load, written as the silver customer table."""
    return _silver_job(spark, source_dir, "customer")


def silver_customer_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of customer countries over every ERP location load."""
    return _silver_job(spark, source_dir, "customer_location")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open CRM product versions of every load, split and decoded, appended per load."""
    return _silver_job(spark, source_dir, "products")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned line per order number and load, appended per load."""
    return _silver_job(spark, source_dir, "sales")


def silver_customer_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ERP customer-detail row with conformed id and standardized gender."""
    return _silver_job(spark, source_dir, "customer_details")


def silver_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ERP category row under silver names."""
    return _silver_job(spark, source_dir, "category")


def silver_products_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of product cost and line per product sales key, written as a silver table."""
    from strata.operators.history import history_violations
    from strata.operators.quality import fail_if_any

    path = Warehouse.fresh(spark, "silver_products_history").path("silver", "products_history")
    silver.product_cost_history(_src(spark, source_dir).crm_prd_info).write.parquet(path)
    history = spark.read.parquet(path)
    fail_if_any(history_violations(history, ["product_sales_key"]), "the product history is broken")
    return history


def silver_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CRM sales line of every load, cleaned, keeping all lines of an order."""
    from strata.operators.surrogate import assign_surrogate_keys

    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "silver_sales_lines")
    lines = silver.sales_lines(src.crm_sales_details)
    keyed = assign_surrogate_keys(lines, "sale_sk", 1, grows_with="source_load_date")
    path = wh.path("silver", "sales_lines")
    keyed.select(*SILVER["sales"].names).write.mode("overwrite").partitionBy("source_load_date").parquet(path)
    return spark.read.parquet(path).select(*SILVER["sales"].names)


# --- gold ----------------------------------------------------------------------------------

def _gold_job(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    src = _src(spark, source_dir)
    g = gold.Gold(src, reuse=False)
    wh = Warehouse.fresh(spark, f"gold_{name}")
    df = build(g)
    path = wh.path("gold", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current customer, written as the gold customer dimension."""
    return _gold_job(spark, source_dir, "dim_customer", lambda g: g.dim_customer)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product sales key, written as the gold product dimension."""
    return _gold_job(spark, source_dir, "dim_product", lambda g: g.dim_product)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current order line with dimension keys, written as the gold fact table."""
    return _gold_job(spark, source_dir, "fact_sales", lambda g: g.fact_sales)


def customer_behavior(spark: SparkSession, source_dir: str, reference_date=gold.REFERENCE_DATE) -> DataFrame:
    """Per-customer purchase behaviour, written as a gold table."""
    return _gold_job(spark, source_dir, "customer_behavior", lambda g: g.customer_behavior(reference_date))


def sales_trends_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue trend, written as a gold table."""
    return _gold_job(spark, source_dir, "sales_trends_monthly", lambda g: g.sales_trends_monthly())


# --- warehouse runs ------------------------------------------------------------------------

def load_bronze(spark: SparkSession, source_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Refresh the six bronze tables from one load date (default: the latest)."""
    src = _src(spark, source_dir)
    return runs.load_bronze(spark, src, Warehouse.for_source(spark, source_dir), load_date)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every load to a new silver layer in date order; rows inserted and closed per table and load."""
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "load_silver")
    return runs.replay_silver(spark, src, wh)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the warehouse from scratch and report the silver table sizes."""
    src = _src(spark, source_dir)
    return runs.full_refresh(spark, src, Warehouse.fresh(spark, "full_refresh"))


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild, reconcile and publish the five gold tables together, from the silver rows of every load."""
    src = _src(spark, source_dir)
    return runs.gold_refresh(spark, Warehouse.fresh(spark, "gold_refresh"), gold.Silver(src), src.crm_sales_details)


def incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scheduled run on a warehouse that has had one for every load but the latest.

    The earlier loads are replayed in one pass and gold is built from them, then the scheduled run
    takes the next load date, refreshes bronze, applies the load to silver, rebuilds gold, and reports
    the table sizes after the run.
    """
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "incremental_run")
    earlier = src.before(runs.load_dates(src)[-1])
    runs.replay_silver(spark, earlier, wh)
    if any(wh.applied_loads(t) for t in SILVER_TABLES):
        runs.gold_refresh(spark, wh, runs.WarehouseSilver(wh), earlier.crm_sales_details)
    return runs.incremental_run(spark, src, wh)


def resume_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rerun the latest load after a run stopped partway through it.

    The stop is reproduced first: every earlier load is applied, then the latest load
    is written to some of the silver tables only. The rerun completes the others.
    """
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "resume_after_stop")
    last = runs.load_dates(src)[-1]
    runs.replay_silver(spark, src.before(last), wh)
    if runs.next_load_date(src, wh) == last:
        try:
            runs.apply_silver_load(wh, runs.source_rows_for(src, last), last, ["customer", "products", "sales"])
        except runs.LoadRejected as exc:
            runs.record_rejection(spark, wh, exc)
    return runs.resume_after_stop(spark, src, wh)


def backfill_missed_load(spark: SparkSession, source_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Put a customer and location load that was missed (default: the second latest) into histories that
    hold all others, and list the versions that this changes."""
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "backfill_missed_load")
    missed = load_date or (runs.load_dates(src, ["crm_cust_info", "erp_loc_a101"])[-2:] or [None])[0]
    others = src.without(missed)
    for table in HISTORY_TABLES:
        runs.write_silver_stage(wh, runs.stage_silver(others, table), others.load_dates(SILVER_SOURCE[table]))
    return runs.backfill_load(spark, src, wh, missed, enforce=False)


def load_next_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the next delivery's CSV lines through bronze into a warehouse that holds all earlier loads, and
    return the customers as they stand afterwards."""
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "load_next_delivery")
    for stage in runs.stage_tables(src, ["customer", "customer_location", "products"]):
        runs.write_silver_stage(wh, stage, src.load_dates(SILVER_SOURCE[stage.table]))
    runs.load_deliveries(spark, wh, src.extract_lines(), enforce=False)
    return runs.current_customers(wh)


def withdraw_load(spark: SparkSession, source_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Take a load (default: the second latest) back out of a warehouse that holds all loads, and list the
    orders that this removes or sets back."""
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "withdraw_load")
    for stage in runs.stage_tables(src):
        runs.write_silver_stage(wh, stage, src.load_dates(SILVER_SOURCE[stage.table]))
    runs.gold_refresh(spark, wh, runs.WarehouseSilver(wh), src.crm_sales_details)
    return runs.withdraw_load(spark, src, wh, load_date or runs.load_dates(src)[-2:][0])


def warehouse_tables_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a warehouse, name its tables in Spark's catalog, and list each with its columns and row count."""
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "by_name")
    runs.full_refresh(spark, src, wh)
    runs.gold_refresh(spark, wh, gold.Silver(src), src.crm_sales_details)
    return runs.tables_by_name(spark, wh)


# --- reports -------------------------------------------------------------------------------

def _report(spark: SparkSession, source_dir: str, build) -> DataFrame:
    return build(gold.Gold(_src(spark, source_dir), keyed=False))


def _audit(spark: SparkSession, source_dir: str, build) -> DataFrame:
    return build(_src(spark, source_dir))


def top_customers_by_revenue(spark, source_dir, k: int = 10):
    """Top-k customers by revenue, ties at the cut-off kept."""
    return _report(spark, source_dir, lambda g: reports.top_customers_by_revenue(g, k))


def top_products_per_category(spark, source_dir, k: int = 5):
    """Top-k products by revenue within each category, ties kept."""
    return _report(spark, source_dir, lambda g: reports.top_products_per_category(g, k))


def revenue_rollup_category(spark, source_dir):
    """Revenue and orders by product, subcategory and category with subtotals and a grand total."""
    return _report(spark, source_dir, reports.revenue_rollup_category)


def revenue_cube_country_category_year(spark, source_dir):
    """Revenue over every combination of year, country and category, with all subtotals."""
    return _report(spark, source_dir, reports.revenue_cube_country_category_year)


def customer_rfm_scores(spark, source_dir):
    """Recency, frequency and monetary quintile scores per customer."""
    return _report(spark, source_dir, reports.customer_rfm_scores)


def cohort_retention(spark, source_dir):
    """Monthly cohort retention by first order month."""
    return _report(spark, source_dir, reports.cohort_retention)


def repeat_purchase_rate(spark, source_dir):
    """New and returning ordering customers per month."""
    return _report(spark, source_dir, reports.repeat_purchase_rate)


def shipping_lead_times(spark, source_dir):
    """Days from order to shipment per order month."""
    return _report(spark, source_dir, reports.shipping_lead_times)


def late_shipments(spark, source_dir):
    """Orders shipped after their due date, per order month."""
    return _report(spark, source_dir, reports.late_shipments)


def sales_by_age_band(spark, source_dir):
    """Revenue and customers per order year by age band at the time of the order."""
    return _report(spark, source_dir, reports.sales_by_age_band)


def product_margin_by_month(spark, source_dir):
    """Monthly revenue, cost and margin with the product cost in force on each order date."""
    return _report(spark, source_dir, reports.product_margin_by_month)


def yoy_growth_by_category(spark, source_dir):
    """Year-over-year revenue growth per category."""
    return _report(spark, source_dir, reports.yoy_growth_by_category)


def moving_average_daily_revenue(spark, source_dir):
    """Daily revenue with a trailing seven-day average over calendar days."""
    return _report(spark, source_dir, reports.moving_average_daily_revenue)


def basket_product_pairs(spark, source_dir, min_orders: int = 2):
    """Product pairs bought in the same order, with support and confidence."""
    return _report(spark, source_dir, lambda g: reports.basket_product_pairs(g, min_orders))


def country_moves(spark, source_dir):
    """Customer moves between countries per load, from the location history."""
    return _report(spark, source_dir, reports.country_moves)


def inactive_customers(spark, source_dir):
    """Current customers with no order in the year before the reference date."""
    return _report(spark, source_dir, reports.inactive_customers)


def order_value_percentiles(spark, source_dir):
    """Exact nearest-rank median and 90th percentile of order value per month."""
    return _report(spark, source_dir, reports.order_value_percentiles)


def category_revenue_share(spark, source_dir):
    """Each category's share of yearly revenue and its rank."""
    return _report(spark, source_dir, reports.category_revenue_share)


def customer_360(spark, source_dir):
    """One wide row per current customer: profile, behaviour, RFM and favourite category."""
    return _report(spark, source_dir, reports.customer_360)


def sales_by_marital_gender(spark, source_dir):
    """Revenue per year by marital status and gender as recorded when the order was placed."""
    return _report(spark, source_dir, reports.sales_by_marital_gender)


def sales_customer_as_of(spark, source_dir):
    """Each order line with the customer version valid on its order date."""
    return _report(spark, source_dir, reports.sales_customer_as_of)


def sales_country_as_of(spark, source_dir):
    """Revenue per year by the country the customer lived in on the order date."""
    return _report(spark, source_dir, reports.sales_country_as_of)


def sales_trends_by_category(spark, source_dir):
    """Monthly revenue and orders per category with running revenue and monthly change."""
    return _report(spark, source_dir, reports.sales_trends_by_category)


def sales_by_country_year(spark, source_dir):
    """Revenue, orders and customers per order year and current country."""
    return _report(spark, source_dir, reports.sales_by_country_year)


def customers_as_of(spark, source_dir):
    """The customer dimension as it stood on a given date."""
    return _report(spark, source_dir, reports.customers_as_of)


def gender_conflicts(spark, source_dir):
    """Current customers whose CRM and latest ERP genders disagree."""
    return _report(spark, source_dir, reports.gender_conflicts)


def history_integrity_check(spark, source_dir):
    """Violations of the customer and location history rules; empty when correct."""
    return _report(spark, source_dir, audits.history_integrity_check)


def sales_reconciliation_by_load(spark, source_dir):
    """Per sales load: revenue delivered, kept by silver sales, kept in the fact, and superseded."""
    return _report(spark, source_dir, audits.sales_reconciliation_by_load)


def orphan_sales_customers(spark, source_dir):
    """Customer ids on order lines that no CRM extract ever delivered."""
    return _report(spark, source_dir, audits.orphan_sales_customers)


def orphan_sales_products(spark, source_dir):
    """Product keys on order lines that match no CRM product sales key."""
    return _report(spark, source_dir, audits.orphan_sales_products)


def sales_change_feed(spark, source_dir):
    """Per sales load, the order lines that enter or leave the fact, stored so that one load can be read alone."""
    path = Warehouse.fresh(spark, "sales_change_feed").path("gold", "sales_change_feed")
    feed = changes.sales_change_feed(_src(spark, source_dir).crm_sales_details)
    feed.sortWithinPartitions("load_date").write.partitionBy("load_date").parquet(path)
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)


def revenue_restatements(spark, source_dir):
    """Monthly revenue as it stood after each sales load, and how much each load restated it."""
    return changes.revenue_restatements(_src(spark, source_dir).crm_sales_details)


def revenue_change_drivers(spark, source_dir):
    """Each month's change of revenue by new, returned, kept and lost customers."""
    return changes.revenue_change_drivers(gold.order_lines(_src(spark, source_dir).crm_sales_details))


def late_dimension_members(spark, source_dir):
    """Order lines whose customer or product appears in a later extract than the order, with the delay in loads."""
    src = _src(spark, source_dir)
    return changes.late_dimension_members(gold.order_lines(src.crm_sales_details), src.crm_cust_info, src.crm_prd_info)


# --- audits --------------------------------------------------------------------------------

def duplicate_keys_report(spark, source_dir):
    """Business keys repeated within one load of an extract."""
    return _audit(spark, source_dir, audits.duplicate_keys_report)


def column_profile(spark, source_dir):
    """Row, NULL, distinct and length profile of every extract column."""
    return _audit(spark, source_dir, audits.column_profile)


def column_contract_violations(spark, source_dir):
    """Per load, table and column: values breaking the column contracts."""
    return _audit(spark, source_dir, audits.column_contract_violations)


def customer_extract_diff(spark, source_dir):
    """Customers added, removed or changed between consecutive CRM extracts."""
    return _audit(spark, source_dir, audits.customer_extract_diff)


def customer_changes_by_load(spark, source_dir):
    """Per load, customers whose tracked attributes changed and which ones."""
    return _audit(spark, source_dir, audits.customer_changes_by_load)


def new_customers_by_load(spark, source_dir):
    """Per load, the customer ids it delivers for the first time."""
    return _audit(spark, source_dir, audits.new_customers_by_load)


def order_date_repairs(spark, source_dir):
    """Per sales load, order lines whose order date needs repair, by kind of bad value."""
    return _audit(spark, source_dir, audits.order_date_repairs)


def sales_amount_checks(spark, source_dir):
    """Per sales load, lines with missing, negative or inconsistent amounts."""
    return _audit(spark, source_dir, audits.sales_amount_checks)


def sales_lines_lost(spark, source_dir):
    """Per sales load, lines the one-line-per-order silver rule discards."""
    return _audit(spark, source_dir, audits.sales_lines_lost)


def resent_orders(spark, source_dir):
    """Order numbers delivered in more than one load and whether the copies agree."""
    return _audit(spark, source_dir, audits.resent_orders)


def late_arriving_orders(spark, source_dir):
    """Per sales load, orders that arrived later than their order date called for."""
    return _audit(spark, source_dir, audits.late_arriving_orders)


def erp_id_conformance(spark, source_dir):
    """How ERP customer ids parse and match CRM ids, per load."""
    return _audit(spark, source_dir, audits.erp_id_conformance)


def country_standardization(spark, source_dir):
    """Every raw country spelling with its standardized country and row count."""
    return _audit(spark, source_dir, audits.country_standardization)


def birth_date_anomalies(spark, source_dir):
    """Missing, future and implausibly old ERP birth dates per load."""
    return _audit(spark, source_dir, audits.birth_date_anomalies)


def product_category_coverage(spark, source_dir):
    """Per load, product categories in CRM keys and whether the category extract has them."""
    return _audit(spark, source_dir, audits.product_category_coverage)


def product_version_anomalies(spark, source_dir):
    """Per product load, keys with inconsistent versions."""
    return _audit(spark, source_dir, audits.product_version_anomalies)


def load_audit(spark, source_dir):
    """Rows and keys delivered per extract and load, and the seconds that landing each load took.

    Loads are landed as delivered, so values that a bronze refresh would reject are audited too."""
    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "load_audit")
    seconds = []
    for table in SOURCE_TABLES:
        for date in src.load_dates(table):
            began = time.perf_counter()
            src.table(table).filter(F.col("_load_date") == F.lit(date)).write.parquet(wh.path("landed", f"{table}_{date}"))
            seconds.append((table, date, time.perf_counter() - began))
    times = spark.createDataFrame(seconds, "table_name string, _load_date date, seconds double")
    path = wh.path("audit", "load_audit")
    audits.load_audit(src).join(F.broadcast(times), ["table_name", "_load_date"], "left").write.parquet(path)
    return spark.read.parquet(path)


# --- delivered CSV text --------------------------------------------------------------------

def _ingest(spark: SparkSession, source_dir: str, spec, strict: bool = False) -> DataFrame:
    from strata.operators.quality import ValidationError
    from strata.sources import csv_lines

    src = _src(spark, source_dir)
    good, bad = csv_lines.parse_extract(src.extract_lines(), spec)
    wh = Warehouse.fresh(spark, "ingest")
    name = spec.file_prefix.replace("/", "_")
    bad.write.mode("overwrite").parquet(wh.path("quarantine", name))
    if strict:
        bad_files = spark.read.parquet(wh.path("quarantine", name)).select("file_name").distinct().limit(5).collect()
        if bad_files:
            raise ValidationError(f"rejected lines in {[r[0] for r in bad_files]}")
    good.write.mode("overwrite").parquet(wh.path("bronze", name))
    return spark.read.parquet(wh.path("bronze", name))


def ingest_customer_extract(spark, source_dir, strict: bool = False):
    """Typed CRM customer rows from delivered CSV lines; rejected lines go to quarantine."""
    from strata.sources.csv_lines import CUSTOMER_EXTRACT

    return _ingest(spark, source_dir, CUSTOMER_EXTRACT, strict)


def ingest_product_extract(spark, source_dir, strict: bool = False):
    """Typed CRM product-version rows from delivered CSV lines; rejected lines go to quarantine."""
    from strata.sources.csv_lines import PRODUCT_EXTRACT

    return _ingest(spark, source_dir, PRODUCT_EXTRACT, strict)


def ingest_location_extract(spark, source_dir, strict: bool = False):
    """Typed ERP location rows from delivered CSV lines; rejected lines go to quarantine."""
    from strata.sources.csv_lines import LOCATION_EXTRACT

    return _ingest(spark, source_dir, LOCATION_EXTRACT, strict)


def extract_quarantine(spark, source_dir):
    """Every delivered line the three ingests reject, with the rule it breaks."""
    from strata.sources import csv_lines

    src = _src(spark, source_dir)
    return csv_lines.quarantine(src.extract_lines())


# --- streams -------------------------------------------------------------------------------

def stream_sales_ingest(spark, source_dir):
    """Sales extracts streamed into an append-only bronze history; rows per load read back."""
    from strata.streaming import sales as streams

    return streams.stream_sales_ingest(spark, _src(spark, source_dir))


def stream_daily_revenue(spark, source_dir):
    """Daily revenue kept current as sales lines stream in."""
    from strata.streaming import sales as streams

    return streams.stream_daily_revenue(spark, _src(spark, source_dir))


def stream_monthly_revenue_watermark(spark, source_dir):
    """Monthly revenue under a watermark trailing the loads; late lines dropped and counted."""
    from strata.streaming import sales as streams

    return streams.stream_monthly_revenue_watermark(spark, _src(spark, source_dir))


def stream_order_dedup(spark, source_dir):
    """Each distinct sales line once, on its first arrival."""
    from strata.streaming import sales as streams

    return streams.stream_order_dedup(spark, _src(spark, source_dir))


def stream_customer_history(spark, source_dir):
    """Customer loads merged into the type 2 history as micro-batch upserts."""
    from strata.streaming import sales as streams

    return streams.stream_customer_history(spark, _src(spark, source_dir))


# --- approximate reports and models --------------------------------------------------------

def approx_distinct_customers_monthly(spark, source_dir):
    """Approximate distinct ordering customers per month (HyperLogLog++)."""
    from strata.plans import approx

    return _report(spark, source_dir, approx.approx_distinct_customers_monthly)


def approx_order_value_quantiles(spark, source_dir):
    """Approximate median and 90th percentile of order value per month, bounded rank error."""
    from strata.plans import approx

    return _report(spark, source_dir, approx.approx_order_value_quantiles)


def approx_top_products(spark, source_dir):
    """Products with at least one percent of order lines, from mergeable Misra-Gries summaries."""
    from strata.plans import approx

    return _report(spark, source_dir, approx.approx_top_products)


def customer_segments_kmeans(spark, source_dir):
    """Behaviour segments of customers from k-means on recency, frequency and spend."""
    from strata.plans import models

    return _report(spark, source_dir, models.customer_segments_kmeans)


def revenue_forecast(spark, source_dir):
    """Six-month revenue forecast per category from the monthly trend."""
    from strata.plans import models

    return _report(spark, source_dir, models.revenue_forecast)


def churn_propensity(spark, source_dir):
    """Probability that each current customer places no order in the next six months."""
    from strata.plans import models

    return _report(spark, source_dir, models.churn_propensity)


def product_recommendations(spark, source_dir):
    """Products each customer has not bought but is likely to, from implicit-feedback ALS."""
    from strata.plans import models

    return models.product_recommendations(gold.Gold(_src(spark, source_dir), reuse=False))


def assign_surrogate_keys(spark, source_dir):
    """Key ERP customer-detail rows load by load into silver; report the key range of each load."""
    from pyspark.sql import functions as F

    src = _src(spark, source_dir)
    wh = Warehouse.fresh(spark, "surrogate_keys")
    for d in runs.load_dates(src, ["erp_cust_az12"]):
        runs.apply_silver_load(wh, runs.source_rows_for(src, d), d, ["customer_details"])
    keyed = wh.read_silver("customer_details")
    return keyed.groupBy("source_load_date").agg(
        F.count("*").alias("rows_keyed"), F.min("customer_sk").alias("min_sk"), F.max("customer_sk").alias("max_sk")
    )
