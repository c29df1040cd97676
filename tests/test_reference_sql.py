"""Each job against DuckDB SQL that states its result, on the smallest tables and on the odd copy."""

import os

import pytest

from tests.oracle import compare
from strata import jobs
from strata.plans import gold, runs, silver
from strata.sources import csv_lines
from strata.streaming import sales as streams

CASES = {
    "silver_customer": (jobs.silver_customer, silver.SILVER_CUSTOMER_SQL),
    "silver_customer_location": (jobs.silver_customer_location, silver.SILVER_CUSTOMER_LOCATION_SQL),
    "silver_products": (jobs.silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver_sales": (jobs.silver_sales, silver.SILVER_SALES_SQL),
    "silver_sales_lines": (jobs.silver_sales_lines, silver.SILVER_SALES_LINES_SQL),
    "silver_customer_details": (jobs.silver_customer_details, silver.SILVER_CUSTOMER_DETAILS_SQL),
    "silver_category": (jobs.silver_category, silver.SILVER_CATEGORY_SQL),
    "dim_customer": (jobs.dim_customer, gold.DIM_CUSTOMER_SQL),
    "dim_product": (jobs.dim_product, gold.DIM_PRODUCT_SQL),
    "fact_sales": (jobs.fact_sales, gold.FACT_SALES_SQL),
    "customer_behavior": (jobs.customer_behavior, gold.CUSTOMER_BEHAVIOR_SQL),
    "sales_trends_monthly": (jobs.sales_trends_monthly, gold.SALES_TRENDS_MONTHLY_SQL),
    "withdraw_load": (jobs.withdraw_load, runs.WITHDRAW_LOAD_SQL),
    "load_bronze": (jobs.load_bronze, runs.LOAD_BRONZE_SQL),
    "load_silver": (jobs.load_silver, runs.LOAD_SILVER_SQL),
    "full_refresh": (jobs.full_refresh, runs.FULL_REFRESH_SQL),
    "gold_refresh": (jobs.gold_refresh, runs.GOLD_REFRESH_SQL),
    "resume_after_stop": (jobs.resume_after_stop, runs.RESUME_AFTER_STOP_SQL),
    "ingest_customer_extract": (jobs.ingest_customer_extract, csv_lines.INGEST_CUSTOMER_EXTRACT_SQL),
    "ingest_product_extract": (jobs.ingest_product_extract, csv_lines.INGEST_PRODUCT_EXTRACT_SQL),
    "ingest_location_extract": (jobs.ingest_location_extract, csv_lines.INGEST_LOCATION_EXTRACT_SQL),
    "extract_quarantine": (jobs.extract_quarantine, csv_lines.EXTRACT_QUARANTINE_SQL),
    "stream_sales_ingest": (jobs.stream_sales_ingest, streams.STREAM_SALES_INGEST_SQL),
    "stream_daily_revenue": (jobs.stream_daily_revenue, streams.STREAM_DAILY_REVENUE_SQL),
    "stream_monthly_revenue_watermark": (jobs.stream_monthly_revenue_watermark, streams.STREAM_MONTHLY_REVENUE_WATERMARK_SQL),
    "stream_order_dedup": (jobs.stream_order_dedup, streams.STREAM_ORDER_DEDUP_SQL),
    "stream_customer_history": (jobs.stream_customer_history, streams.STREAM_CUSTOMER_HISTORY_SQL),
}
CASES["silver_products_history"] = (jobs.silver_products_history, silver.SILVER_PRODUCTS_HISTORY_SQL)

# The runs behave differently where every load keeps its rules, so they are compared there as well.
RUNS = ["silver_customer", "silver_products", "silver_customer_details", "stream_customer_history", "load_silver", "full_refresh",
        "resume_after_stop", "gold_refresh"]


@pytest.mark.parametrize("name", RUNS)
def test_matches_reference_sql_tiny(spark, tiny, name):
    job, sql = CASES[name]
    compare(job(spark, tiny), sql, tiny)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    compare(job(spark, odd), sql, odd)


def test_sf001_when_requested(spark, data_root):
    scale = os.environ.get("STRATA_TEST_SCALE")
    if not scale:
        pytest.skip("set STRATA_TEST_SCALE=sf0.01 to compare every job on a larger scale")
    src = os.path.join(data_root, scale)
    for name, (job, sql) in sorted(CASES.items()):
        compare(job(spark, src), sql, src)
