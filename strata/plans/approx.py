"""Approximate reports for dashboards: bounded-error answers in one pass over the lines.

* Distinct customers per month use HyperLogLog++ (``approx_count_distinct``).
* Order-value quantiles use Greenwald-Khanna summaries (``percentile_approx``).
* Frequent products use Misra-Gries summaries: each partition keeps at most ``k``
  counters, the summaries are merged by summing, and every count is at most N/(k+1)
  below the true one, so the memory per task is fixed however large the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.gold import REVENUE, Gold, month_of
from strata.session import ship_package

DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count estimate
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_COUNTERS = 1_000  # count error at most N / (k + 1), i.e. below 0.001 N


def approx_distinct_customers_monthly(g: Gold) -> DataFrame:
    lines = g.lines.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return lines.groupBy(month_of("order_date").alias("month")).agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_approx"),
    )


def approx_order_value_quantiles(g: Gold) -> DataFrame:
    orders = g.lines.filter(F.col("order_date").isNotNull()).groupBy(
        "sales_id", month_of("order_date").alias("month")
    ).agg(F.sum("sales_amount").cast(REVENUE).alias("value")).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return orders.groupBy("month").agg(F.count("*").alias("orders"), q.alias("_q")).select(
        "month", "orders", F.col("_q")[0].cast(REVENUE).alias("p50_approx"), F.col("_q")[1].cast(REVENUE).alias("p90_approx")
    )


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf["key"]
            total += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all counters and keep the positive ones.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"key": counters.index.astype(str), "count": counters.values.astype("int64"),
                            "seen": np.zeros(len(counters), dtype="int64")})
        # One row with no key carries the partition's row count.
        yield pd.DataFrame({"key": [None], "count": [0], "seen": [total]})

    return summarize


def heavy_hitters(keys: DataFrame, share: float = HEAVY_HITTER_SHARE, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with counts at most N/(k+1) below the truth.

    ``keys`` has one column ``key`` (non-NULL). Keys below ``share - 1/(k+1)`` of the
    rows are never reported.
    """
    ship_package(keys.sparkSession)
    summaries = keys.mapInPandas(_misra_gries(k), "key string, count long, seen long")
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))
    # The summaries hold at most k keys per task, so one task can tell each of them the number of all rows.
    total = F.sum("seen").over(Window.partitionBy())
    threshold = (F.lit(share) - F.lit(1.0 / (k + 1))) * total
    return merged.withColumn("_least", threshold).filter(F.col("key").isNotNull() & (F.col("count") >= F.col("_least"))).select("key", "count")


def approx_top_products(g: Gold) -> DataFrame:
    keys = g.src.crm_sales_details.filter(F.col("sls_prd_key").isNotNull()).select(F.col("sls_prd_key").alias("key"))
    return heavy_hitters(keys).select(F.col("key").alias("product_key"), F.col("count").cast("double").alias("lines_approx"))
