"""Streaming jobs over arriving sales and customer extracts.

* ``stream_sales_ingest``: append-only bronze sales history (file sink, exactly once).
* ``stream_daily_revenue``: running daily revenue; late lines update their own day.
* ``stream_monthly_revenue_watermark``: monthly revenue with an event-time watermark
  that trails the previous load by 31 days; months close once it passes them and
  lines for closed months are dropped and counted.
* ``stream_order_dedup``: each distinct sales line once, on its first arrival.
* ``stream_customer_history``: each customer load merged into the type 2 history.
"""

from __future__ import annotations

import calendar
import datetime as dt
import decimal
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.plans import runs, silver
from strata.plans.silver import SILVER_CUSTOMER_SQL, sales_lines_cte
from strata.schemas import BRONZE
from strata.session import ship_package
from strata.sources.tables import Sources
from strata.sources.warehouse import Warehouse
from strata.streaming.feed import LoadFeed, run_per_arrival, use_rocksdb_state

WATERMARK_DELAY = "31 days"
MONTH_PARTS = 32  # into which each month's lines are dealt, so that a busy month is no single task
SALES_COLUMNS = [c for c in BRONZE["crm_sales_details"].names if c != "_load_date"]


def _updates_sink(path: str):
    """A foreachBatch writer that stores each micro-batch's rows under its batch id.

    Rewriting a batch after a restart replaces the same folder, so replays are harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _read_updates(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception:
        return None


# --- append-only ingest --------------------------------------------------------------------

def stream_sales_ingest(spark: SparkSession, src: Sources) -> DataFrame:
    feed = LoadFeed(spark, src.crm_sales_details, "sales_ingest")
    history = f"{feed.run_dir}/bronze_sales_history"

    def start():
        return (
            feed.stream().writeStream.format("parquet").option("path", history)
            .option("checkpointLocation", feed.checkpoint).trigger(availableNow=True).start()
        )

    run_per_arrival(feed, start)
    return spark.read.schema(BRONZE["crm_sales_details"]).parquet(history).groupBy("_load_date").agg(
        F.count("*").alias("rows")
    )


# --- running daily revenue -----------------------------------------------------------------

def stream_daily_revenue(spark: SparkSession, src: Sources) -> DataFrame:
    feed = LoadFeed(spark, src.crm_sales_details, "daily_revenue")
    updates = f"{feed.run_dir}/daily_revenue_updates"

    def start():
        lines = silver.sales_lines(feed.stream()).filter(F.col("order_date").isNotNull())
        daily = lines.groupBy("order_date").agg(
            F.count("*").alias("lines"), F.sum("sales_amount").cast("decimal(28,4)").alias("revenue")
        )
        return (
            daily.writeStream.outputMode("update").foreachBatch(_updates_sink(updates))
            .option("checkpointLocation", feed.checkpoint).trigger(availableNow=True).start()
        )

    run_per_arrival(feed, start)
    log = spark.read.parquet(updates)
    latest = Window.partitionBy("order_date").orderBy(F.col("batch_id").desc())
    return log.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").select("order_date", "lines", "revenue")


# --- monthly revenue with a watermark ------------------------------------------------------

MONTH_OUTPUT = "month date, event string, lines_accepted long, revenue decimal(28,4), lines_dropped long"
MONTH_STATE = "accepted long, revenue string, dropped long"


def _month_end(month: dt.date) -> dt.date:
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])


def _epoch_ms(d: dt.date) -> int:
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _month_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per part of a month: accept lines while the month is open, drop lines once the watermark passed its end.

    Emits one 'update' row per part and micro-batch with that batch's accepted and
    dropped lines, and one 'closed' row with the totals when the watermark passes the
    month end.
    """
    month = key[0]
    if isinstance(month, pd.Timestamp):
        month = month.date()
    if state.hasTimedOut:
        acc, rev, drop = state.get
        state.remove()
        yield pd.DataFrame([{"month": month, "event": "closed", "lines_accepted": acc,
                             "revenue": decimal.Decimal(rev) if rev is not None else None, "lines_dropped": drop}])
        return
    end_ms = _epoch_ms(_month_end(month))
    watermark = state.getCurrentWatermarkMs()
    late = watermark > 0 and end_ms < watermark
    n, amount, seen_amount = 0, decimal.Decimal(0), False
    for pdf in batches:
        n += len(pdf)
        values = [v for v in pdf["sales_amount"] if v is not None and not (isinstance(v, float) and pd.isna(v))]
        if values:
            seen_amount = True
            amount += sum(decimal.Decimal(v) for v in values)
    batch_rev = amount if seen_amount else None
    if late:
        yield pd.DataFrame([{"month": month, "event": "update", "lines_accepted": 0, "revenue": None, "lines_dropped": n}])
        return
    acc, rev, drop = state.get if state.exists else (0, None, 0)
    if batch_rev is not None:
        rev = str((decimal.Decimal(rev) if rev is not None else decimal.Decimal(0)) + batch_rev)
    state.update((acc + n, rev, drop))
    state.setTimeoutTimestamp(max(end_ms, 1))  # months before 1970 end at a time that Spark refuses
    yield pd.DataFrame([{"month": month, "event": "update", "lines_accepted": n, "revenue": batch_rev, "lines_dropped": 0}])


def stream_monthly_revenue_watermark(spark: SparkSession, src: Sources) -> DataFrame:
    """The watermark is the latest load seen before the current batch, minus 31 days."""
    ship_package(spark)
    feed = LoadFeed(spark, src.crm_sales_details, "monthly_watermark")
    updates = f"{feed.run_dir}/monthly_updates"

    def start():
        lines = silver.sales_lines(feed.stream()).filter(F.col("order_date").isNotNull()).select(
            F.trunc("order_date", "month").alias("month"), "sales_amount",
            F.pmod(F.xxhash64("sales_id", "product_key", "order_date"), F.lit(MONTH_PARTS)).alias("part"),
            F.col("source_load_date").cast("timestamp").alias("arrived"),
        )
        monthly = lines.withWatermark("arrived", WATERMARK_DELAY).groupBy("month", "part").applyInPandasWithState(
            _month_state, MONTH_OUTPUT, MONTH_STATE, "update", GroupStateTimeout.EventTimeTimeout
        )
        return (
            monthly.writeStream.outputMode("update").foreachBatch(_updates_sink(updates))
            .option("checkpointLocation", feed.checkpoint).trigger(availableNow=True).start()
        )

    run_per_arrival(feed, start)
    log = spark.read.parquet(updates).filter(F.col("event") == "update")
    return log.groupBy("month").agg(
        F.sum("lines_accepted").cast("bigint").alias("lines_accepted"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        F.sum("lines_dropped").cast("bigint").alias("lines_dropped"),
    )


# --- exact deduplication -------------------------------------------------------------------

def stream_order_dedup(spark: SparkSession, src: Sources) -> DataFrame:
    """Distinct lines are tracked in the state store (RocksDB), which keeps every line seen."""
    use_rocksdb_state(spark)
    feed = LoadFeed(spark, src.crm_sales_details, "order_dedup")
    out = f"{feed.run_dir}/distinct_sales_lines"

    def start():
        distinct = feed.stream().dropDuplicates(SALES_COLUMNS).withColumnRenamed("_load_date", "first_load_date")
        return (
            distinct.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", feed.checkpoint).trigger(availableNow=True).start()
        )

    run_per_arrival(feed, start)
    return spark.read.parquet(out).select(*SALES_COLUMNS, "first_load_date")


# --- type 2 history as micro-batch upserts -------------------------------------------------

def merge_customer_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Apply every load in a micro-batch to the customer history, oldest first.

    A load the history already holds is skipped, so replaying a batch changes nothing.
    """
    batch = batch.persist()
    try:
        for d in sorted(r[0] for r in batch.select("_load_date").distinct().collect()):
            rows = batch.filter(F.col("_load_date") == F.lit(d))
            runs.apply_silver_load(wh, {"crm_cust_info": rows}, d, ["customer"], enforce=False)
    finally:
        batch.unpersist()


def stream_customer_history(spark: SparkSession, src: Sources) -> DataFrame:
    feed = LoadFeed(spark, src.crm_cust_info, "customer_history")
    wh = Warehouse(spark, f"{feed.run_dir}/warehouse")

    def start():
        return (
            feed.stream().writeStream.foreachBatch(lambda df, _id: merge_customer_batch(wh, df))
            .option("checkpointLocation", feed.checkpoint).trigger(availableNow=True).start()
        )

    run_per_arrival(feed, start)
    return wh.read_silver("customer")


# --- reference SQL (DuckDB) ----------------------------------------------------------------
# What each stream holds once the whole extract has arrived, stated as batch SQL.


STREAM_SALES_INGEST_SQL = "SELECT _load_date, count(*) AS rows FROM crm_sales_details GROUP BY _load_date"

STREAM_DAILY_REVENUE_SQL = f"""WITH {sales_lines_cte('lines', 'crm_sales_details')}
SELECT order_date, count(*) AS lines, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue
FROM lines WHERE order_date IS NOT NULL GROUP BY order_date"""

STREAM_MONTHLY_REVENUE_WATERMARK_SQL = f"""WITH {sales_lines_cte('lines', 'crm_sales_details')},
loads AS (SELECT DISTINCT _load_date FROM crm_sales_details),
lp AS (SELECT _load_date, lag(_load_date) OVER (ORDER BY _load_date) AS prev FROM loads),
j AS (SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, l.sales_amount,
             (lp.prev IS NULL OR last_day(l.order_date) >= lp.prev - INTERVAL 31 DAY) AS accepted
      FROM lines l JOIN lp ON l.source_load_date = lp._load_date WHERE l.order_date IS NOT NULL)
SELECT month, count(*) FILTER (WHERE accepted) AS lines_accepted,
       CAST(sum(sales_amount) FILTER (WHERE accepted) AS DECIMAL(28,4)) AS revenue,
       count(*) FILTER (WHERE NOT accepted) AS lines_dropped
FROM j GROUP BY month"""

STREAM_ORDER_DEDUP_SQL = f"""
SELECT {', '.join(SALES_COLUMNS)}, min(_load_date) AS first_load_date
FROM crm_sales_details GROUP BY ALL"""

STREAM_CUSTOMER_HISTORY_SQL = SILVER_CUSTOMER_SQL
