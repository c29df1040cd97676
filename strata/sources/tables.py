"""Read the source extracts with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE, EXTRACT_LINES


def read_parquet_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read one Parquet table, projecting and casting to ``schema`` when given.

    Columns are selected by name, so a file with extra columns still reads, and
    the scan only fetches the columns a query goes on to use.
    """
    df = spark.read.parquet(path)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All loads of one source extract, stacked, with the declared bronze schema."""
    return read_parquet_table(spark, f"{source_dir.rstrip('/')}/{table}.parquet", BRONZE[table])


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw delivered CSV lines: one row per physical line of a delivered file."""
    return read_parquet_table(spark, f"{source_dir.rstrip('/')}/extract_lines.parquet", EXTRACT_LINES)


class Sources:
    """Lazy access to every source extract of one folder.

    ``before`` and ``without`` give views that hold only some of the loads, as the extracts
    stood at an earlier point or would stand had a load been missed.
    """

    def __init__(self, spark: SparkSession, source_dir: str, loads: Column | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.loads = loads
        self._dates: dict[str, list] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table in BRONZE:
            return self.table(table)
        raise AttributeError(table)

    def table(self, name: str) -> DataFrame:
        df = read_source(self.spark, self.source_dir, name)
        return df if self.loads is None else df.filter(self.loads)

    def load_dates(self, name: str) -> list:
        """Distinct load dates of one extract, ascending; one value per load, read once."""
        if name not in self._dates:
            rows = self.table(name).select("_load_date").distinct().collect()
            self._dates[name] = sorted(r[0] for r in rows if r[0] is not None)
        return self._dates[name]

    def before(self, date) -> "Sources":
        return Sources(self.spark, self.source_dir, F.col("_load_date") < F.lit(date))

    def without(self, date) -> "Sources":
        return Sources(self.spark, self.source_dir, F.col("_load_date") != F.lit(date))

    def extract_lines(self) -> DataFrame:
        return read_extract_lines(self.spark, self.source_dir)
