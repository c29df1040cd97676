"""Warehouse storage: Parquet tables in bronze, silver, gold and audit folders under one root.

* A table's rows lie in a folder of their own. Which folder counts is published: one
  appended row can switch any number of tables at once, so readers see all of them
  before or all of them after. Bronze and gold tables get new folders with every load;
  silver tables only when they are rebuilt or corrected.
* Silver append tables are partitioned by ``source_load_date``; writing a load replaces
  only that load's partition, so rerunning a load never duplicates it.
* Silver history tables keep closed versions in an append-only folder partitioned by
  the load that closed them (``valid_to``), and current versions as one snapshot per
  applied load (``as_of``). A load reads and rewrites only current versions.
* Audit tables are append-only logs; the silver log also records which load each
  table has applied, so a stopped run can resume.

Superseded folders stay for readers that still use them; ``superseded_folders`` lists them
for whoever cleans up the storage.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BRONZE, HISTORY_TABLES, SILVER
from strata.session import state_root, source_tag

SILVER_LOG = ("table_name STRING, source_load_date DATE, rows_inserted BIGINT, rows_closed BIGINT, max_sk BIGINT, "
              "applied_at TIMESTAMP, folder STRING")
PUBLICATIONS = "version BIGINT, published_at TIMESTAMP, folders MAP<STRING, STRING>"
LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """Parquet tables of one warehouse, addressed by layer and name.

    An object keeps what it has read of the logs; make a new one to see what other runs have published.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.unpublished: dict[str, str] = {}  # folders of tables that are being rewritten
        self._forget()

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, name: str = "warehouse") -> "Warehouse":
        """The warehouse fed from ``source_dir``, under the session's shared state folder."""
        return cls(spark, f"{state_root(spark)}/{name}/{source_tag(source_dir)}")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the shared state folder."""
        return cls(spark, f"{state_root(spark)}/{name}/{uuid.uuid4().hex[:12]}")

    # -- generic -------------------------------------------------------------------------

    def _forget(self) -> None:
        self._log_rows: list | None = None
        self._publications: list | None = None

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _read(self, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _append(self, rows: list[tuple], schema: str, name: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.path("audit", name))

    # -- published folders ---------------------------------------------------------------

    def publications(self) -> list:
        """The publication log, oldest first: one small row per publication."""
        if self._publications is None:
            log = self._read(self.path("audit", "publications"), PUBLICATIONS)
            self._publications = sorted(log.collect(), key=lambda r: r["version"]) if log is not None else []
        return self._publications

    def published(self) -> dict[str, str]:
        """The folder of each published table, by 'layer.table'."""
        return {name: folder for p in self.publications() for name, folder in p["folders"].items()}

    def place(self, layer: str, table: str) -> str:
        """A table's folder, with a mark after '#' if only some of the loads in it count.

        The silver log tells which loads count for each place."""
        name = f"{layer}.{table}"
        return self.unpublished.get(name) or self.published().get(name) or f"{self.path(layer, table)}/first"

    def folder(self, layer: str, table: str) -> str:
        return self.place(layer, table).partition("#")[0]

    def new_folder(self, layer: str, table: str) -> str:
        return f"{self.path(layer, table)}/{uuid.uuid4().hex[:12]}"

    def publish(self, folders: dict[str, str]) -> None:
        """Switch the tables named 'layer.table' to their new folders, all at once."""
        version = max((p["version"] for p in self.publications()), default=0) + 1
        self._append([(version, dt.datetime.now(), folders)], PUBLICATIONS, "publications")
        self._forget()

    def write_tables(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write whole tables to new folders, which are returned for ``publish``."""
        folders = {f"{layer}.{t}": self.new_folder(layer, t) for t in tables}
        # The writes are independent Spark jobs; submitting them together keeps executors busy.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(lambda t: tables[t].write.parquet(folders[f"{layer}.{t}"]), tables))
        return folders

    def replace(self, layer: str, tables: dict[str, DataFrame]) -> None:
        """Write whole tables, then publish them together."""
        self.publish(self.write_tables(layer, tables))

    def rewriting(self, tables: Iterable[str], relisting: Iterable[str] = ()) -> "Warehouse":
        """This warehouse with new, empty folders for some silver tables.

        The tables ``relisting`` keep their folders, but hold only the loads that are logged anew.
        Readers see the old state until ``publish(copy.unpublished)``."""
        copy = Warehouse(self.spark, self.root)
        copy.unpublished = {f"silver.{t}": self.new_folder("silver", t) for t in tables} | {
            f"silver.{t}": f"{self.folder('silver', t)}#{uuid.uuid4().hex[:12]}" for t in relisting}
        return copy

    def superseded_folders(self) -> list[str]:
        """Folders that were published and have been replaced since."""
        folders = [{place.partition("#")[0] for place in p["folders"].values()} for p in self.publications()]
        return sorted(set().union(*folders) - {place.partition("#")[0] for place in self.published().values()})

    def _parts(self, layer: str, table: str) -> list[tuple[str, str]]:
        """The folders that hold a table's rows, each with the condition for those that count."""
        folder = self.folder(layer, table)
        if layer != "silver":
            return [(folder, "TRUE")]
        loads = self.applied_loads(table)
        if not loads:
            return []
        if table in HISTORY_TABLES:
            as_of = loads[-1].isoformat()
            return [(f"{folder}/current/as_of={as_of}", "TRUE"), (f"{folder}/closed", f"valid_to <= DATE '{as_of}'")]
        # Only loads recorded as applied count; a partition left by a stopped run is ignored.
        return [(folder, f"source_load_date IN ({', '.join(f'''DATE '{d.isoformat()}' ''' for d in loads)})")]

    def read(self, layer: str, table: str) -> DataFrame | None:
        """A table as published; None for a gold table that never was."""
        schema = {"bronze": BRONZE, "silver": SILVER}.get(layer, {}).get(table)
        found = [df.where(condition) for folder, condition in self._parts(layer, table)
                 if (df := self._read(folder, schema)) is not None]
        if schema is None:
            return found[0] if found else None
        found = [df.select(*schema.names) for df in found]
        return functools.reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], schema)

    def register_tables(self, layer: str, tables: list[str]) -> None:
        """Make tables readable in SQL as ``layer.table``.

        The names lead to what is published now; register again after the next publication."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for table in tables:
            fields = self.read(layer, table).schema.fields

            def columns(value: str) -> str:
                return ", ".join(f"CAST({value.format(f.name)} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)

            parts = [f"SELECT {columns('`{}`')} FROM parquet.`{folder}` WHERE {condition}"
                     for folder, condition in self._parts(layer, table) if self._read(folder) is not None]
            rows = " UNION ALL ".join(parts) or f"SELECT {columns('NULL')} WHERE FALSE"
            self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {rows}")

    # -- bronze and silver ---------------------------------------------------------------

    def read_bronze(self, table: str) -> DataFrame:
        return self.read("bronze", table)

    def read_silver(self, table: str) -> DataFrame:
        return self.read("silver", table)

    def silver_log(self) -> DataFrame:
        df = self._read(self.path("audit", "silver_loads"), SILVER_LOG)
        return df if df is not None else self.spark.createDataFrame([], SILVER_LOG)

    def _log(self, table: str) -> list:
        """A table's part of the silver load log (one small row per load), read once and kept until the next entry."""
        if self._log_rows is None:
            self._log_rows = self.silver_log().select("table_name", "source_load_date", "max_sk", "folder").collect()
        place = self.place("silver", table)
        return [r for r in self._log_rows if r["table_name"] == table and r["folder"] == place]

    def applied_loads(self, table: str) -> list[dt.date]:
        return sorted({r["source_load_date"] for r in self._log(table)})

    def last_applied(self, table: str) -> dt.date | None:
        return max(self.applied_loads(table), default=None)

    def max_sk(self, table: str) -> int:
        return max((int(r["max_sk"] or 0) for r in self._log(table)), default=0)

    def log_silver(self, rows: list[tuple]) -> None:
        """Record loads as applied: (table_name, source_load_date, rows_inserted, rows_closed, max_sk)."""
        if rows:
            now = dt.datetime.now()
            self._append([(*row, now, self.place("silver", row[0])) for row in rows], SILVER_LOG, "silver_loads")
            self._log_rows = None

    def write_append_partition(self, df: DataFrame, table: str) -> None:
        """Write the rows of one or more loads, replacing exactly those loads' partitions.

        Rows are not shuffled by load date, which would put a whole load in one task; each
        task sorts its rows by load date and writes one file per load it holds.
        """
        (
            df.select(*SILVER[table].names)
            .sortWithinPartitions("source_load_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_load_date")
            .parquet(self.folder("silver", table))
        )

    def current_versions(self, table: str) -> DataFrame:
        """The current versions of a history after its last load, without reading closed ones."""
        as_of, schema = self.last_applied(table), SILVER[table]
        df = self._read(f"{self.folder('silver', table)}/current/as_of={as_of}", schema) if as_of else None
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write_history_load(self, current: DataFrame, closed: DataFrame, table: str, load_date: dt.date) -> None:
        """Store the versions a load closed and the current versions after it."""
        names, folder = SILVER[table].names, self.folder("silver", table)
        (
            closed.select(*names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("valid_to")
            .parquet(f"{folder}/closed")
        )
        current.select(*names).write.mode("overwrite").parquet(f"{folder}/current/as_of={load_date.isoformat()}")

    # -- gold and audit logs -------------------------------------------------------------

    def read_gold(self, table: str) -> DataFrame | None:
        return self.read("gold", table) if f"gold.{table}" in self.published() else None

    def append_audit(self, df: DataFrame, name: str) -> None:
        df.coalesce(1).write.mode("append").parquet(self.path("audit", name))

    def read_audit(self, name: str) -> DataFrame | None:
        return self._read(self.path("audit", name))
