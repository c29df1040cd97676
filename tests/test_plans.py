"""Plan checks: no Python in the hot path of reports, no cartesian products, and filters and
column selection reaching the Parquet scan."""

import pytest

from strata.plans import audits, reports
from strata.plans.gold import Gold
from strata.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    reports.top_customers_by_revenue, reports.sales_trends_by_category, reports.revenue_cube_country_category_year,
    reports.sales_customer_as_of, reports.cohort_retention, reports.moving_average_daily_revenue,
    reports.product_margin_by_month, reports.basket_product_pairs,
])
def test_reports_stay_in_the_jvm(spark, tiny, build):
    plan = _plan(build(Gold(Sources(spark, tiny), keyed=False)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_audits_have_no_cartesian_products(spark, tiny):
    src = Sources(spark, tiny)
    for build in (audits.duplicate_keys_report, audits.late_arriving_orders, audits.erp_id_conformance,
                  audits.product_category_coverage, audits.customer_extract_diff):
        plan = _plan(build(src))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, tiny):
    from pyspark.sql import functions as F

    df = Sources(spark, tiny).crm_sales_details.filter(F.col("_load_date") == "2024-07-01").select("sls_ord_num")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(_load_date), EqualTo(_load_date" in plan
    assert "ReadSchema: struct<sls_ord_num:string,_load_date:date>" in plan


def test_lines_are_counted_before_their_loads_are_compared(spark, tiny):
    plan = _plan(audits.sales_reconciliation_by_load(Gold(Sources(spark, tiny), keyed=False)))
    below = plan[plan.index("Window [max(_load_date"):]
    assert "HashAggregate" in below[:below.index("FileScan")]
