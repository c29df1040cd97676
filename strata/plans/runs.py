"""Warehouse runs: bronze refresh, silver loads (one load or a whole replay), gold
publication, full rebuild, resume after a stop, late loads and the scheduled incremental run.
Whole runs hold a lease on the warehouse, so that only one writes at a time.

Every run judges before it writes. A silver load stages all six tables, looks for rows that
break a rule, and only then writes; the silver load log is appended per table after its write,
so a stopped run knows which tables already hold the load and redoes only the others. A load that
breaks a rule is rejected and recorded. Any other failure ends the run as the failure it is.
"""

from __future__ import annotations

import datetime as dt
import functools
import inspect
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import history_before, history_violations, insert_load, scd2_build, scd2_merge, with_changes
from strata.operators.quality import ValidationError, check_unique, fail_if_any, length_over
from strata.operators.surrogate import assign_surrogate_keys_counted
from strata.plans import gold, silver
from strata.plans.gold import STAR_SCHEMA_CTES
from strata.plans.silver import sales_lines_cte
from strata.schemas import BRONZE, HISTORY_TABLES, SILVER, SILVER_SOURCE, SILVER_TABLES, SOURCE_TABLES, SURROGATE_KEYS, TEXT_LIMIT
from strata.sources import csv_lines
from strata.sources.csv_files import read_csv_extract, stamp_load_date
from strata.sources.lease import writer_lease
from strata.sources.tables import Sources
from strata.sources.warehouse import Warehouse

TRACKED = {"customer": silver.CUSTOMER_TRACKED, "customer_location": silver.LOCATION_TRACKED}


def _text_cols(table: str) -> list[str]:
    return [f.name for f in BRONZE[table].fields if f.dataType.simpleString() == "string"]


def _at_once(work: Callable, items: Iterable) -> list:
    """``work`` on each item, as Spark jobs submitted together, which keeps executors busy."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(work, items))


def writing(run: Callable) -> Callable:
    """Let a run hold the lease on its warehouse, the argument ``wh``, so that only one writes at a time."""
    place = list(inspect.signature(run).parameters).index("wh")

    @functools.wraps(run)
    def held(spark: SparkSession, *args, **options):
        with writer_lease(spark, args[place - 1].root):
            return run(spark, *args, **options)

    return held


def load_dates(src: Sources, tables: Iterable[str] = SOURCE_TABLES) -> list[dt.date]:
    """Distinct load dates over the given extracts, ascending (one value per load)."""
    dates: set[dt.date] = set()
    for t in tables:
        dates.update(src.load_dates(t))
    return sorted(d for d in dates if d is not None)


# --- bronze --------------------------------------------------------------------------------

def text_limit_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table and text column with values over the text limit (trailing spaces not counted)."""
    parts = []
    for table, df in frames.items():
        cols = _text_cols(table)
        aggs = [F.count_if(length_over(c, TEXT_LIMIT)).alias(c) for c in cols]
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            df.agg(*aggs)
            .selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, violations)")
            .withColumn("table_name", F.lit(table))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)


def load_bronze(spark: SparkSession, src: Sources, wh: Warehouse, load_date: dt.date | None = None) -> DataFrame:
    """Replace the six bronze tables with the extracts of one load date.

    Text limits are checked on all six before anything is written; a violation fails
    the run and leaves bronze as it was.
    """
    d = load_date or load_dates(src)[-1]
    frames = {t: src.table(t).filter(F.col("_load_date") == F.lit(d)) for t in SOURCE_TABLES}
    fail_if_any(text_limit_violations(frames), f"bronze load {d} breaks the {TEXT_LIMIT}-character limit")
    start = time.monotonic()
    wh.replace("bronze", frames)
    seconds = time.monotonic() - start
    report = [(t, wh.read_bronze(t).count()) for t in frames]
    wh.append_audit(
        spark.createDataFrame([(t, d, rows, seconds) for t, rows in report],
                              "table_name STRING, _load_date DATE, rows_loaded BIGINT, seconds DOUBLE"),
        "bronze_loads",
    )
    return spark.createDataFrame(report, "table_name STRING, rows_loaded BIGINT")


def load_bronze_files(spark: SparkSession, wh: Warehouse, folder: str, load_date: dt.date) -> None:
    """Replace the six bronze tables with the CSV files of one delivery, named like the tables.

    All six are parsed while they are written to new folders. A field count, type or length that is
    wrong in any of them fails the load before the tables are switched, so bronze stays as it was.
    """
    wh.replace("bronze", {t: stamp_load_date(read_csv_extract(spark, f"{folder}/{t}.csv", t), load_date).select(*BRONZE[t].names)
                          for t in SOURCE_TABLES})


# --- silver: what a load brings ------------------------------------------------------------

class LoadRejected(ValidationError):
    """A load broke a silver rule; none of its tables were written."""

    def __init__(self, load_date: dt.date, reason: str):
        super().__init__(f"load {load_date} rejected: {reason}")
        self.load_date = load_date


def record_rejection(spark: SparkSession, wh: Warehouse, exc: LoadRejected) -> None:
    wh.append_audit(
        spark.createDataFrame([(exc.load_date, str(exc), dt.datetime.now())],
                              "load_date DATE, reason STRING, rejected_at TIMESTAMP"),
        "rejected_loads",
    )


LOAD_REPORT_SCHEMA = "table_name STRING, source_load_date DATE, rows_inserted BIGINT, rows_closed BIGINT"


def silver_rows(table: str, raw: DataFrame) -> DataFrame:
    """The cleaned rows that a silver table takes from one or more loads; those of history tables keep ``_load_date``."""
    return {
        "customer": lambda: silver.customer_rows(raw).drop("cst_create_date"),
        "customer_location": lambda: silver.location_rows(raw),
        "products": lambda: silver.product_rows(raw),
        "sales": lambda: silver.sales_one_line_per_order(raw),
        "customer_details": lambda: silver.customer_detail_rows(raw),
        "category": lambda: silver.category_rows(raw),
    }[table]()


def source_rows_for(src: Sources, load_date: dt.date) -> dict[str, DataFrame]:
    return {t: src.table(t).filter(F.col("_load_date") == F.lit(load_date)) for t in SOURCE_TABLES}


def tables_with_rows(src: Sources, load_date: dt.date) -> list[str]:
    """Silver tables whose extract delivered rows on ``load_date``."""
    return [t for t in SILVER_TABLES if load_date in src.load_dates(SILVER_SOURCE[t])]


# --- silver: one load ----------------------------------------------------------------------

def _stage(wh: Warehouse, table: str, raw: DataFrame, load_date: dt.date) -> dict:
    """One table's share of a load, computed once and keyed from above the table's highest key."""
    sk, names, start = SURROGATE_KEYS[table], SILVER[table].names, wh.max_sk(table) + 1
    rows = silver_rows(table, raw)
    if table not in HISTORY_TABLES:
        new, n = assign_surrogate_keys_counted(rows, sk, start)
        return {"rows": new.select(*names), "new": new, "inserted": n, "closed_rows": 0, "max_sk": start + n - 1}
    merged = scd2_merge(wh.current_versions(table), rows.drop("_load_date"), ["customer_id"], TRACKED[table], load_date, sk)
    merged = merged.checkpoint(eager=True)
    new, n = assign_surrogate_keys_counted(merged.filter("change = 'opened'").drop(sk), sk, start)
    closed = merged.filter("change = 'closed'").select(*names)
    current = merged.filter("change = 'kept'").select(*names).unionByName(new.select(*names))
    return {"current": current, "closed": closed, "new": new, "inserted": n, "closed_rows": closed.count(), "max_sk": start + n - 1}


def apply_silver_load(wh: Warehouse, raw_by_source: dict[str, DataFrame], load_date: dt.date,
                      tables: Iterable[str] = SILVER_TABLES, enforce: bool = True) -> list[tuple]:
    """Apply one load to the silver tables that do not hold it yet.

    Stages and judges every table first; writes only if all keep their rules, else raises
    ``LoadRejected``. Without ``enforce`` rows are taken as they are. Returns the audit rows
    (table_name, source_load_date, rows_inserted, rows_closed).
    """
    todo = [t for t in tables if load_date not in wh.applied_loads(t)]
    raw = {t: raw_by_source[SILVER_SOURCE[t]] for t in todo}
    staged = dict(zip(todo, _at_once(lambda t: _stage(wh, t, raw[t], load_date), todo)))
    if enforce:
        for t, broken in zip(todo, _at_once(lambda t: silver.broken_loads(t, raw[t], staged[t]["new"]), todo)):
            if broken:
                raise LoadRejected(load_date, "; ".join(broken.values()))
    for t in todo:
        if t in HISTORY_TABLES:
            fail_if_any(check_unique(staged[t]["current"], ["customer_id"]), f"{t}: more than one current version")
    report = []
    for t in todo:
        st = staged[t]
        if t in HISTORY_TABLES:
            wh.write_history_load(st["current"], st["closed"], t, load_date)
        else:
            wh.write_append_partition(st["rows"], t)
        report.append((t, load_date, int(st["inserted"]), int(st["closed_rows"])))
        wh.log_silver([(*report[-1], max(st["max_sk"], wh.max_sk(t)))])
    return report


def load_silver(spark: SparkSession, src: Sources, wh: Warehouse) -> DataFrame:
    """Apply every load date of the extracts to silver in ascending order.

    Loads already applied are skipped. A load failing any table's rules writes none
    of the six, and no later one is applied; both are reported with no rows. Earlier loads stay.
    """
    report, stopped = [], False
    for d in load_dates(src):
        tables = tables_with_rows(src, d)
        if not stopped:
            try:
                report += apply_silver_load(wh, source_rows_for(src, d), d, tables)
                continue
            except LoadRejected as exc:
                record_rejection(spark, wh, exc)
                stopped = True
        report += [(t, d, 0, 0) for t in tables]
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


# --- silver: every load at once ------------------------------------------------------------

@dataclass
class SilverStage:
    """One silver table built from every load: its keyed rows, and the loads that break its rules."""

    table: str
    rows: DataFrame
    broken: dict[dt.date, str] = field(default_factory=dict)


def stage_silver(src: Sources, table: str) -> SilverStage:
    """Build, key and judge one silver table over all loads; keys grow with the load date."""
    raw = src.table(SILVER_SOURCE[table])
    builders = {"customer": silver.customer_history, "customer_location": silver.location_history}
    built = builders[table](raw) if table in builders else silver_rows(table, raw)
    grows_with = "valid_from" if table in HISTORY_TABLES else "source_load_date"
    rows, _ = assign_surrogate_keys_counted(built, SURROGATE_KEYS[table], 1, grows_with=grows_with)
    rows = rows.select(*SILVER[table].names)
    return SilverStage(table, rows, silver.broken_loads(table, raw, rows))


def stage_tables(src: Sources, tables: Iterable[str] = SILVER_TABLES) -> list[SilverStage]:
    """``stage_silver`` for several tables at once."""
    return _at_once(lambda t: stage_silver(src, t), tables)


def write_silver_stage(wh: Warehouse, stage: SilverStage, dates: list[dt.date]) -> list[tuple]:
    """Write the loads ``dates``, the earliest ones of a history, into an empty silver table; returns its log rows."""
    t, rows, sk = stage.table, stage.rows, SURROGATE_KEYS[stage.table]
    if not dates:
        return []
    if t in HISTORY_TABLES:
        rows = history_before(rows, dates[-1] + dt.timedelta(days=1))
        fail_if_any(check_unique(rows.filter("is_current"), ["customer_id"]), f"{t}: more than one current version")
        wh.write_history_load(rows.filter("is_current"), rows.filter("NOT is_current"), t, dates[-1])
        closed = {r[0]: r[1] for r in rows.filter("NOT is_current").groupBy("valid_to").count().collect()}
        inserted = rows.groupBy("valid_from")
    else:
        rows, closed = rows.filter(F.col("source_load_date").isin(dates)), {}
        wh.write_append_partition(rows, t)
        inserted = rows.groupBy("source_load_date")
    inserted = {r[0]: (r[1], r[2]) for r in inserted.agg(F.count("*"), F.max(sk)).collect()}
    log, highest = [], 0
    for d in dates:
        n, key = inserted.get(d, (0, 0))
        highest = max(highest, key)
        log.append((t, d, n, closed.get(d, 0), highest))
    wh.log_silver(log)
    return log


def replay_silver(spark: SparkSession, src: Sources, wh: Warehouse) -> DataFrame:
    """Apply every load to silver: at once into an empty warehouse, else load by load.

    At once takes one job per table instead of one per table and load. The first load that breaks
    a rule of any table is rejected: all six then hold just the loads before it.
    """
    if any(wh.applied_loads(t) for t in SILVER_TABLES):
        return load_silver(spark, src, wh)
    stages = stage_tables(src)
    broken = sorted((d, rule) for stage in stages for d, rule in stage.broken.items())
    dates = {t: src.load_dates(SILVER_SOURCE[t]) for t in SILVER_TABLES}
    if broken:
        first = broken[0][0]
        record_rejection(spark, wh, LoadRejected(first, "; ".join(rule for d, rule in broken if d == first)))
        accepted = {t: [d for d in dates[t] if d < first] for t in SILVER_TABLES}
    else:
        accepted = dates
    # The load log is one table, so its rows are appended one table after the other.
    report = {(t, d): (0, 0) for t in SILVER_TABLES for d in dates[t]}
    for stage in stages:
        report |= {(t, d): (int(n), int(closed)) for t, d, n, closed, _ in write_silver_stage(wh, stage, accepted[stage.table])}
    return spark.createDataFrame([(*key, *counts) for key, counts in report.items()], LOAD_REPORT_SCHEMA)


# --- silver: a load that comes late --------------------------------------------------------

@writing
def backfill_load(spark: SparkSession, src: Sources, wh: Warehouse, load_date: dt.date, enforce: bool = True) -> DataFrame:
    """Put a missed customer and location load in at its own date, after later ones.

    Both histories are corrected and published together; versions that stay keep their surrogate
    keys, new ones get keys above all others. Returns the versions that this changes, with their end
    before and after: table_name, customer_id, valid_from, old_valid_to, new_valid_to. A table that
    already holds the load stays as it is. A load that breaks a rule is rejected, unless ``enforce`` is off.
    """
    tables = [t for t in HISTORY_TABLES if load_date in src.load_dates(SILVER_SOURCE[t]) and load_date not in wh.applied_loads(t)]
    copy, report = wh.rewriting(tables), []
    changed = spark.createDataFrame([], "table_name STRING, customer_id BIGINT, valid_from DATE, old_valid_to DATE, new_valid_to DATE")

    def correct(t: str) -> tuple[DataFrame, int]:
        sk, names = SURROGATE_KEYS[t], SILVER[t].names
        raw, history = src.table(SILVER_SOURCE[t]), wh.read_silver(t)
        known = raw.filter(F.col("_load_date").isin(wh.applied_loads(t)))
        batch = silver_rows(t, raw.filter(F.col("_load_date") == F.lit(load_date))).drop("_load_date")
        changes = insert_load(history, batch, silver_rows(t, known.filter(F.col("_load_date") > F.lit(load_date))),
                              ["customer_id"], TRACKED[t], load_date, sk).checkpoint(eager=True)
        new = changes.filter(F.col(sk).isNull())
        broken = silver.broken_loads(t, raw.filter(F.col("_load_date") == F.lit(load_date)), new)
        if broken and enforce:
            raise LoadRejected(load_date, "; ".join(broken.values()))
        new, n = assign_surrogate_keys_counted(new.drop(sk), sk, wh.max_sk(t) + 1)
        changes = changes.filter(F.col(sk).isNotNull()).unionByName(new.select(*names, "change"))
        return changes, n

    for t, (changes, n) in zip(tables, _at_once(correct, tables)):
        loads = sorted([*wh.applied_loads(t), load_date])
        history = with_changes(wh.read_silver(t), changes, ["customer_id"])
        fail_if_any(check_unique(history.filter("is_current"), ["customer_id"]), f"{t}: more than one current version")
        copy.write_history_load(history.filter("is_current"), history.filter("NOT is_current"), t, loads[-1])
        copy.log_silver([(t, d, n if d == load_date else None, None, wh.max_sk(t) + n) for d in loads])
        ends = changes.groupBy("customer_id", "valid_from").agg(
            F.max(F.when(F.col("change") == "removed", F.col("valid_to"))).alias("old_valid_to"),
            F.max(F.when(F.col("change") == "added", F.col("valid_to"))).alias("new_valid_to"))
        report.append(ends.filter(~F.col("old_valid_to").eqNullSafe(F.col("new_valid_to"))).select(F.lit(t).alias("table_name"), "*"))
    if tables:
        wh.publish(copy.unpublished)
    for part in report:
        changed = changed.unionByName(part)
    return changed


# --- from delivered files to silver --------------------------------------------------------

DELIVERED = {"crm_cust_info": csv_lines.CUSTOMER_EXTRACT, "erp_loc_a101": csv_lines.LOCATION_EXTRACT,
             "crm_prd_info": csv_lines.PRODUCT_EXTRACT}


@writing
def load_deliveries(spark: SparkSession, wh: Warehouse, lines: DataFrame, enforce: bool = True) -> list[dt.date]:
    """Take delivered CSV lines through bronze into silver: one load per delivery date, in ascending order.

    Lines that break the format go to the audit table quarantined_lines with the reason. Files are
    recorded once their load is applied, and recorded files are left out, so delivering them again
    changes nothing. Returns the dates of the loads applied.
    """
    known = wh.read_audit("delivered_files")
    if known is not None:
        lines = lines.join(known.select("file_name", "delivery_date"), ["file_name", "delivery_date"], "left_anti")
    applied = []
    for d in sorted(r[0] for r in lines.select("delivery_date").distinct().collect()):
        delivery = lines.filter(F.col("delivery_date") == F.lit(d))
        parsed = {t: csv_lines.parse_extract(delivery, spec) for t, spec in DELIVERED.items()}
        wh.replace("bronze", {t: good.select(*BRONZE[t].names) for t, (good, _) in parsed.items()})
        for _, bad in parsed.values():
            wh.append_audit(bad.withColumn("delivery_date", F.lit(d)), "quarantined_lines")
        apply_silver_load(wh, {t: wh.read_bronze(t) for t in DELIVERED}, d, ["customer", "customer_location", "products"], enforce)
        wh.append_audit(delivery.select("file_name", "delivery_date").distinct(), "delivered_files")
        applied.append(d)
    return applied


def current_customers(wh: Warehouse) -> DataFrame:
    """Every customer with a current version, and the country of the current location version."""
    country = wh.current_versions("customer_location").select("customer_id", "country")
    return wh.current_versions("customer").join(country, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "marital_status", "country", "valid_from")


# --- silver: reading back ------------------------------------------------------------------

class WarehouseSilver:
    """Silver tables read from a warehouse, in the shape gold expects."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def __getattr__(self, table: str) -> DataFrame:
        if table in SILVER:
            return self.wh.read_silver(table)
        raise AttributeError(table)


def silver_table_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    rows = []
    for t in SILVER_TABLES:
        df = wh.read_silver(t)
        if t in HISTORY_TABLES:
            r = df.agg(F.count("*"), F.count_if(F.col("is_current"))).first()
            rows.append((t, int(r[0]), int(r[1])))
        else:
            rows.append((t, int(df.count()), None))
    return spark.createDataFrame(rows, "table_name STRING, total_rows BIGINT, current_rows BIGINT")


# --- gold ----------------------------------------------------------------------------------

def build_gold(wh: Warehouse, tables, lines: DataFrame, reference_date=gold.REFERENCE_DATE) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """The five gold tables from silver ``tables`` (``WarehouseSilver`` or ``gold.Silver``) and the current order lines.

    Each is written once, to a new folder, and read from there by the tables built on it. Returns
    the tables and the folders, which are still to be published."""
    built, folders = {}, {}

    def store(**new: DataFrame) -> None:
        folders.update(wh.write_tables("gold", new))
        built.update({t: wh.spark.read.schema(df.schema).parquet(folders[f"gold.{t}"]) for t, df in new.items()})

    store(dim_customer=gold.dim_customer(tables.customer, tables.customer_details, tables.customer_location),
          dim_product=gold.dim_product(tables.products, tables.category))
    store(fact_sales=gold.fact_sales(lines, built["dim_customer"], built["dim_product"]))
    store(customer_behavior=gold.customer_behavior(built["fact_sales"], built["dim_customer"], reference_date),
          sales_trends_monthly=gold.sales_trends_monthly(built["fact_sales"]))
    return built, folders


def reconcile_gold(tables: dict[str, DataFrame], lines: DataFrame) -> dict[str, tuple[int, bool]]:
    """Row counts and checks, one aggregation per table: fact totals equal the order lines'
    (as they were before the dimension joins), dimension keys are unique, and
    the two reports' revenue equals the fact's."""
    lines_total, lines_rows = lines.agg(F.sum("sales_amount"), F.count("*")).first()
    fact_rows, fact_total, with_cust, with_date = tables["fact_sales"].agg(
        F.count("*"), F.sum("sales_amount"),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("sales_amount"))),
        F.sum(F.when(F.col("order_date").isNotNull(), F.col("sales_amount"))),
    ).first()
    out = {"fact_sales": (int(fact_rows), fact_total == lines_total and fact_rows == lines_rows)}
    for dim, key in (("dim_customer", "customer_id"), ("dim_product", "product_sales_key")):
        rows, most = tables[dim].groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
        out[dim] = (int(rows or 0), (most or 0) <= 1)
    for report, expected in (("customer_behavior", with_cust), ("sales_trends_monthly", with_date)):
        rows, total = tables[report].agg(F.count("*"), F.sum("revenue")).first()
        out[report] = (int(rows), total == expected)
    return out


def gold_refresh(spark: SparkSession, wh: Warehouse, tables, raw_sales: DataFrame) -> DataFrame:
    """Rebuild the five gold tables from silver ``tables``, reconcile, and publish them together.

    Nothing is published, and the run fails, if a check fails or the histories behind the
    customer dimension break their rules.
    """
    for name in HISTORY_TABLES:
        fail_if_any(history_violations(getattr(tables, name), ["customer_id"]), f"{name} history is broken")
    lines = gold.order_lines(raw_sales).persist()  # read for the fact and for its check
    built, folders = build_gold(wh, tables, lines)
    checks = reconcile_gold(built, lines)
    lines.unpersist()
    rows = [(name, checks[name][0], checks[name][1]) for name in built]
    if not all(ok for _, _, ok in rows):
        raise ValidationError(f"gold reconciliation failed: {rows}")
    wh.publish(folders)
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT, reconciled BOOLEAN")


# --- taking a load back out ----------------------------------------------------------------

def _without_load(src: Sources, wh: Warehouse, table: str, load_date: dt.date) -> tuple[DataFrame, int]:
    """A history as if a load had never come, and its highest key.

    Only customers that the load holds are built anew; versions that stay as they were keep their keys."""
    sk, names = SURROGATE_KEYS[table], SILVER[table].names
    raw, history = src.table(SILVER_SOURCE[table]), wh.read_silver(table)
    touched = silver_rows(table, raw.filter(F.col("_load_date") == F.lit(load_date))).select("customer_id").distinct()
    others = raw.filter(F.col("_load_date").isin([d for d in wh.applied_loads(table) if d != load_date]))
    rebuilt = scd2_build(silver_rows(table, others).join(touched, "customer_id", "left_semi"), ["customer_id"], TRACKED[table])
    known = history.select("customer_id", "valid_from", sk)
    rebuilt = rebuilt.join(known, ["customer_id", "valid_from"], "left").checkpoint(eager=True)
    new, n = assign_surrogate_keys_counted(rebuilt.filter(F.col(sk).isNull()).drop(sk), sk, wh.max_sk(table) + 1)
    stays = history.join(touched, "customer_id", "left_anti")
    return (stays.select(*names).unionByName(rebuilt.filter(F.col(sk).isNotNull()).select(*names)).unionByName(new.select(*names)),
            wh.max_sk(table) + n)


WITHDRAWN_ORDERS = "sales_id STRING, restored_load DATE, revenue_before DECIMAL(28,4), revenue_after DECIMAL(28,4)"


@writing
def withdraw_load(spark: SparkSession, src: Sources, wh: Warehouse, load_date: dt.date) -> DataFrame:
    """Take a faulty load back out of silver and gold, as if it had never come.

    All silver and gold tables switch together. Append tables keep their files and no longer list the
    load. Returns the orders whose lines came from it: sales_id, restored_load (the delivery that counts
    again, if any), revenue_before and revenue_after. A load that silver does not hold changes nothing.
    """
    held = [t for t in SILVER_TABLES if load_date in wh.applied_loads(t)]
    if not held:
        return spark.createDataFrame([], WITHDRAWN_ORDERS)
    histories = [t for t in held if t in HISTORY_TABLES]
    copy = wh.rewriting(histories, relisting=[t for t in held if t not in histories])
    for t in held:
        loads, highest = [d for d in wh.applied_loads(t) if d != load_date], wh.max_sk(t)
        if t in histories:
            history, highest = _without_load(src, wh, t, load_date)
            fail_if_any(history_violations(history, ["customer_id"]), f"{t} history is broken")
            if loads:
                copy.write_history_load(history.filter("is_current"), history.filter("NOT is_current"), t, loads[-1])
        copy.log_silver([(t, d, None, None, highest) for d in loads])
    date, sales = F.col("_load_date"), src.crm_sales_details
    _, folders = build_gold(copy, WarehouseSilver(copy), gold.order_lines(sales.filter(date != F.lit(load_date))))
    wh.publish(copy.unpublished | folders)

    def revenue(lines: DataFrame, name: str) -> DataFrame:
        return lines.groupBy("sales_id").agg(
            F.max("source_load_date").alias("restored_load"), F.sum("sales_amount").cast(gold.REVENUE).alias(name))

    # Only the load's own lines are cleaned again; what counts now is in the new fact.
    later = sales.filter(date > F.lit(load_date)).select("sls_ord_num")
    latest = sales.filter(date == F.lit(load_date)).join(later, "sls_ord_num", "left_anti")
    before = revenue(gold.order_lines(latest), "revenue_before").drop("restored_load")
    return before.join(revenue(wh.read_gold("fact_sales"), "revenue_after"), "sales_id", "left").select(
        "sales_id", "restored_load", "revenue_before", "revenue_after")


# --- whole runs ----------------------------------------------------------------------------

@writing
def full_refresh(spark: SparkSession, src: Sources, wh: Warehouse) -> DataFrame:
    """Rebuild from scratch: every load replayed into new silver tables, bronze at the latest load.

    History and keys start over. Readers keep the old silver tables until the new ones are complete."""
    copy = wh.rewriting(SILVER_TABLES)
    replay_silver(spark, src, copy)
    wh.publish(copy.unpublished)
    load_bronze(spark, src, wh)
    return silver_table_counts(spark, wh)


def tables_by_name(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Name every table of the warehouse in Spark's catalog, as ``layer.table``, and query each by its name."""
    counts = []
    for layer, tables in (("bronze", SOURCE_TABLES), ("silver", SILVER_TABLES), ("gold", gold.GOLD_TABLE_NAMES)):
        wh.register_tables(layer, tables)
        for t in tables:
            named = spark.table(f"{layer}.{t}")
            counts.append((layer, t, named.columns, named.count()))
    return spark.createDataFrame(counts, "layer STRING, table_name STRING, column_names ARRAY<STRING>, rows BIGINT")


def next_load_date(src: Sources, wh: Warehouse) -> dt.date | None:
    """The earliest load that some silver table lacks although its extract has rows of it."""
    pending = {d for t in SILVER_TABLES for d in set(src.load_dates(SILVER_SOURCE[t])) - set(wh.applied_loads(t))}
    return min(pending, default=None)


@writing
def incremental_run(spark: SparkSession, src: Sources, wh: Warehouse, load_date: dt.date | None = None) -> DataFrame:
    """The scheduled run: bronze for the next load date, that load into silver, gold rebuilt.

    A load date silver already holds changes nothing, and a rejected load leaves silver and gold as
    they are. The report shows every table as it is after the run.
    """
    d = load_date or next_load_date(src, wh)
    tables = tables_with_rows(src, d) if d else []
    if any(d not in wh.applied_loads(t) for t in tables):
        load_bronze(spark, src, wh, d)
        try:
            apply_silver_load(wh, {t: wh.read_bronze(t) for t in SOURCE_TABLES}, d, tables)
            gold_refresh(spark, wh, WarehouseSilver(wh), src.crm_sales_details.filter(F.col("_load_date") <= F.lit(d)))
        except LoadRejected as exc:
            record_rejection(spark, wh, exc)
        wh.append_audit(spark.createDataFrame([(d, dt.datetime.now())], "load_date DATE, finished_at TIMESTAMP"), "runs")
    rows = [("bronze", t, wh.read_bronze(t).count()) for t in SOURCE_TABLES]
    rows += [("silver", t, wh.read_silver(t).count()) for t in SILVER_TABLES]
    rows += [("gold", t, df.count() if (df := wh.read_gold(t)) is not None else 0) for t in gold.GOLD_TABLE_NAMES]
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, rows_after BIGINT")


@writing
def resume_after_stop(spark: SparkSession, src: Sources, wh: Warehouse) -> DataFrame:
    """Rerun the latest load: tables already holding it are skipped, the others are written.

    Append tables replace that load's partition, so nothing is duplicated. After a rejected load
    there is nothing to resume.
    """
    d = load_dates(src)[-1]
    if next_load_date(src, wh) == d:
        try:
            apply_silver_load(wh, source_rows_for(src, d), d, tables_with_rows(src, d))
        except LoadRejected as exc:
            record_rejection(spark, wh, exc)
    return silver_table_counts(spark, wh)


# --- reference SQL (DuckDB) ----------------------------------------------------------------
# Row counts the runs must report, stated over views named after the extracts.


_ALL_DATES = " UNION ALL ".join(f"SELECT _load_date FROM {t}" for t in SOURCE_TABLES)

LOAD_BRONZE_SQL = f"WITH d AS (SELECT max(_load_date) AS d FROM ({_ALL_DATES}))\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE _load_date = (SELECT d FROM d)) AS rows_loaded FROM {t}"
    for t in SOURCE_TABLES
)

# The first load that breaks a rule; silver holds only what came before it.
_STOP = f"""stop AS (SELECT coalesce(min(d), DATE '9999-12-31') AS d FROM (
  SELECT valid_from AS d FROM customer_hist WHERE customer_key IS NULL
  UNION ALL SELECT source_load_date FROM product_rows WHERE product_id IS NULL OR length(rtrim(product_number)) > 30
  UNION ALL SELECT source_load_date FROM details_rows WHERE customer_id IS NULL
  UNION ALL SELECT _load_date FROM erp_loc_a101 WHERE cid IS NOT NULL AND NOT regexp_full_match(substr(cid, 7), '[0-9]+')
  UNION ALL SELECT source_load_date FROM category_rows WHERE length(rtrim(category_id)) > 30))"""

_PER_LOAD = """
SELECT '{table}' AS table_name, l._load_date AS source_load_date,
       CASE WHEN l._load_date < (SELECT d FROM stop) THEN (SELECT count(*) FROM {rows} r WHERE r.{date} = l._load_date) ELSE 0 END AS rows_inserted,
       CASE WHEN l._load_date < (SELECT d FROM stop) THEN {closed} ELSE 0 END AS rows_closed
FROM (SELECT DISTINCT _load_date FROM {source}) l"""


def _load_silver_sql() -> str:
    parts = []
    specs = [
        ("customer", "customer_hist", "valid_from", "crm_cust_info",
         "(SELECT count(*) FROM customer_hist h WHERE h.valid_to = l._load_date AND NOT h.is_current)"),
        ("products", "product_rows", "source_load_date", "crm_prd_info", "0"),
        ("sales", "silver_sales", "source_load_date", "crm_sales_details", "0"),
        ("customer_details", "details_rows", "source_load_date", "erp_cust_az12", "0"),
        ("customer_location", "location_hist", "valid_from", "erp_loc_a101",
         "(SELECT count(*) FROM location_hist h WHERE h.valid_to = l._load_date AND NOT h.is_current)"),
        ("category", "category_rows", "source_load_date", "erp_px_cat_g1v2", "0"),
    ]
    for table, rows, date, source, closed in specs:
        parts.append(_PER_LOAD.format(table=table, rows=rows, date=date, source=source, closed=closed))
    ctes = f"""WITH {STAR_SCHEMA_CTES},
{sales_lines_cte('all_lines', 'crm_sales_details')},
silver_sales AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_id, source_load_date) AS rn
                                FROM all_lines) WHERE rn = 1),
{_STOP}"""
    return ctes + "\n" + "\nUNION ALL\n".join(parts)


def _table_counts_sql() -> str:
    ctes = f"""WITH {STAR_SCHEMA_CTES},
{sales_lines_cte('all_lines', 'crm_sales_details')},
silver_sales AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_id, source_load_date) AS rn
                                FROM all_lines) WHERE rn = 1),
{_STOP}"""
    rows = [
        "SELECT 'customer' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE valid_to >= stop.d) AS current_rows "
        "FROM customer_hist, stop WHERE valid_from < stop.d",
        "SELECT 'products', count(*), CAST(NULL AS BIGINT) FROM product_rows, stop WHERE source_load_date < stop.d",
        "SELECT 'sales', count(*), CAST(NULL AS BIGINT) FROM silver_sales, stop WHERE source_load_date < stop.d",
        "SELECT 'customer_details', count(*), CAST(NULL AS BIGINT) FROM details_rows, stop WHERE source_load_date < stop.d",
        "SELECT 'customer_location', count(*), count(*) FILTER (WHERE valid_to >= stop.d) FROM location_hist, stop WHERE valid_from < stop.d",
        "SELECT 'category', count(*), CAST(NULL AS BIGINT) FROM category_rows, stop WHERE source_load_date < stop.d",
    ]
    return ctes + "\n" + "\nUNION ALL\n".join(rows)


def _gold_refresh_sql() -> str:
    return f"""WITH {STAR_SCHEMA_CTES},
beh AS (SELECT DISTINCT customer_id FROM fact_sales WHERE customer_id IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', order_date) FROM fact_sales WHERE order_date IS NOT NULL)
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS rows, TRUE AS reconciled
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), TRUE
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), TRUE
UNION ALL SELECT 'customer_behavior', (SELECT count(*) FROM beh), TRUE
UNION ALL SELECT 'sales_trends_monthly', (SELECT count(*) FROM months), TRUE"""


LOAD_SILVER_SQL = _load_silver_sql()
FULL_REFRESH_SQL = _table_counts_sql()
RESUME_AFTER_STOP_SQL = FULL_REFRESH_SQL
GOLD_REFRESH_SQL = _gold_refresh_sql()

# The second latest load is taken out.
WITHDRAW_LOAD_SQL = f"""WITH w AS (SELECT DISTINCT _load_date AS d FROM ({_ALL_DATES}) ORDER BY d DESC LIMIT 1 OFFSET 1),
{sales_lines_cte('cleaned', '(SELECT DISTINCT * FROM crm_sales_details WHERE sls_ord_num IS NOT NULL)')},
deliveries AS (SELECT sales_id, source_load_date AS load, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue FROM cleaned GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY load DESC) AS k FROM deliveries)
SELECT a.sales_id, b.load AS restored_load, a.revenue AS revenue_before, b.revenue AS revenue_after
FROM ranked a LEFT JOIN ranked b ON b.sales_id = a.sales_id AND b.k = 2 WHERE a.k = 1 AND a.load = (SELECT d FROM w)"""
