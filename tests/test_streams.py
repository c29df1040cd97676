"""Streaming merge of customer loads: a batch replayed after a restart changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from strata.schemas import BRONZE, SILVER
from strata.sources.tables import Sources
from strata.sources.warehouse import Warehouse
from strata.streaming.sales import merge_customer_batch, stream_monthly_revenue_watermark


def test_replayed_batch_changes_nothing(spark, tiny):
    raw = Sources(spark, tiny).crm_cust_info
    wh = Warehouse.fresh(spark, "test_stream_replay")
    dates = sorted(r[0] for r in raw.select("_load_date").distinct().collect())
    for d in dates[:2]:
        merge_customer_batch(wh, raw.filter(F.col("_load_date") == d))
    before = sorted(map(tuple, wh.read_silver("customer").collect()), key=str)
    merge_customer_batch(wh, raw.filter(F.col("_load_date") == dates[1]))
    after = sorted(map(tuple, wh.read_silver("customer").collect()), key=str)
    assert before == after
    assert wh.read_silver("customer").columns == SILVER["customer"].names


def test_months_before_1970_count(spark, tmp_path):
    def line(order, date, load):
        return order, "p", 1, date, date, None, 5, 1, None, load

    first, second = dt.date(2022, 1, 1), dt.date(2022, 7, 1)
    rows = [line(f"A{i}", 19690214, first) for i in range(40)] + [line("B", 19690214, second), line("C", 20220630, second)]
    spark.createDataFrame(rows, BRONZE["crm_sales_details"]).write.parquet(str(tmp_path / "crm_sales_details.parquet"))
    got = {tuple(r) for r in stream_monthly_revenue_watermark(spark, Sources(spark, str(tmp_path))).collect()}
    assert got == {(dt.date(1969, 2, 1), 40, 200, 1), (dt.date(2022, 6, 1), 1, 5, 0)}
