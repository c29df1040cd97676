"""Approximate reports against exact answers, and models against held-out data."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import approx
from strata.plans.gold import Gold
from strata.sources.tables import Sources


@pytest.fixture(scope="module")
def g(spark, data_root):
    import os

    return Gold(Sources(spark, os.path.join(data_root, "sf0.01")), keyed=True)


def test_distinct_customers_within_five_percent(g):
    est = {r.month: r for r in approx.approx_distinct_customers_monthly(g).collect()}
    exact = g.lines.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        F.trunc("order_date", "month").alias("month")).agg(F.countDistinct("customer_id").alias("n"), F.count("*").alias("lines"))
    for r in exact.collect():
        assert est[r.month].lines == r.lines
        assert abs(est[r.month].customers_approx - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_error(g):
    orders = g.lines.filter(F.col("order_date").isNotNull()).groupBy(
        "sales_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales_amount").alias("v")).filter("v IS NOT NULL")
    values = {}
    for r in orders.collect():
        values.setdefault(r.month, []).append(r.v)
    for r in approx.approx_order_value_quantiles(g).collect():
        vs = sorted(values[r.month])
        n = len(vs)
        assert r.orders == n
        for p, got in ((0.5, r.p50_approx), (0.9, r.p90_approx)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + (0 if n >= 100 else 0)


def test_top_products_bounds(g):
    raw = g.src.crm_sales_details.filter(F.col("sls_prd_key").isNotNull())
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("sls_prd_key").count().collect()}
    got = {r.product_key: r.lines_approx for r in approx.approx_top_products(g).collect()}
    assert {k for k, f in exact.items() if f >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.009 * n and abs(est - exact[k]) <= 0.001 * n
