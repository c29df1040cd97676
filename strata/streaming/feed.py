"""Arrival of extracts into a landing folder, and running a stream once per arrival.

Source systems deliver one extract per load date. ``LoadFeed`` appends each load's
rows to a landing folder in load-date order; ``run_per_arrival`` starts the stream
with ``availableNow`` after every delivery, so each start is also a restart from the
checkpoint and must neither lose nor repeat anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.session import new_run_dir

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LoadFeed:
    """Delivers the loads of one extract, in ascending load date, into a landing folder."""

    def __init__(self, spark: SparkSession, extract: DataFrame, name: str):
        self.spark = spark
        self.extract = extract
        self.run_dir = new_run_dir(spark, f"streams/{name}")
        self.landing = f"{self.run_dir}/landing"
        self.checkpoint = f"{self.run_dir}/checkpoint"

    def load_dates(self) -> list[dt.date]:
        """One value per load date."""
        return sorted(r[0] for r in self.extract.select("_load_date").distinct().collect())

    def deliver(self, load_date: dt.date) -> None:
        self.extract.filter(F.col("_load_date") == F.lit(load_date)).write.mode("append").parquet(self.landing)

    def stream(self) -> DataFrame:
        """The landing folder as a stream with the extract's declared schema."""
        return self.spark.readStream.schema(self.extract.schema).parquet(self.landing)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on local disk with checkpointed snapshots, unless set otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_per_arrival(feed: LoadFeed, start: Callable[[], StreamingQuery]) -> None:
    """Deliver each load, then run the stream until it has processed everything that arrived."""
    for d in feed.load_dates():
        feed.deliver(d)
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
