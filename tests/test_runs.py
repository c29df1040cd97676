"""Warehouse runs: replays change nothing, rejected loads write nothing, load-by-load equals
one-pass replay, keys stay fixed and grow, gold publishes all or nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import runs
from strata.schemas import BRONZE, HISTORY_TABLES, SILVER, SILVER_SOURCE, SILVER_TABLES, SOURCE_TABLES, SURROGATE_KEYS
from strata.sources.tables import Sources
from strata.sources.warehouse import Warehouse


def _snapshot(wh):
    out = {}
    for t in SILVER_TABLES:
        cols = [c for c in SILVER[t].names if c != SURROGATE_KEYS[t]]
        out[t] = sorted(map(tuple, wh.read_silver(t).select(*cols).collect()), key=str)
    return out


@pytest.fixture(scope="module")
def loaded(spark, tiny):
    src = Sources(spark, tiny)
    wh = Warehouse.fresh(spark, "test_runs")
    runs.load_silver(spark, src, wh)
    return src, wh


def test_load_by_load_equals_one_pass(spark, loaded):
    src, wh = loaded
    other = Warehouse.fresh(spark, "test_runs_backfill")
    runs.replay_silver(spark, src, other)
    assert _snapshot(wh) == _snapshot(other)


def test_replaying_a_load_changes_nothing(spark, loaded):
    src, wh = loaded
    before = _snapshot(wh)
    last = runs.load_dates(src)[-1]
    assert runs.apply_silver_load(wh, runs.source_rows_for(src, last), last) == []
    assert _snapshot(wh) == before


def test_keys_are_unique_and_grow_with_loads(spark, loaded):
    src, wh = loaded
    details = wh.read_silver("customer_details")
    assert details.select("customer_sk").distinct().count() == details.count()
    ranges = sorted((r[0], r[1], r[2]) for r in details.groupBy("source_load_date").agg(
        F.min("customer_sk"), F.max("customer_sk")).collect())
    for (_, _, hi), (_, lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_rejected_load_writes_nothing(spark, loaded):
    src, wh = loaded
    before = _snapshot(wh)
    log_before = wh.silver_log().count()
    bad_day = dt.date(2030, 1, 1)
    rows = runs.source_rows_for(src, runs.load_dates(src)[-1])
    rows = {t: df.withColumn("_load_date", F.lit(bad_day)) for t, df in rows.items()}
    # A made-up new customer without a customer key: the whole load must be rejected.
    extra = spark.createDataFrame(
        [(99999999, None, "New", "Person", "S", "F", dt.date(2029, 12, 1), bad_day)], rows["crm_cust_info"].schema)
    rows["crm_cust_info"] = rows["crm_cust_info"].unionByName(extra)
    with pytest.raises(runs.LoadRejected):
        runs.apply_silver_load(wh, rows, bad_day)
    assert _snapshot(wh) == before
    assert wh.silver_log().count() == log_before


def test_gold_publishes_all_or_nothing(spark, tiny, loaded, monkeypatch):
    src, wh = loaded
    real = runs.reconcile_gold

    def failing(tables, raw):
        checks = real(tables, raw)
        checks["dim_product"] = (checks["dim_product"][0], False)
        return checks

    monkeypatch.setattr(runs, "reconcile_gold", failing)
    with pytest.raises(runs.ValidationError):
        runs.gold_refresh(spark, wh, runs.WarehouseSilver(wh), src.crm_sales_details)
    assert wh.read_gold("fact_sales") is None
    monkeypatch.setattr(runs, "reconcile_gold", real)
    result = {r.table_name: r.reconciled for r in runs.gold_refresh(
        spark, wh, runs.WarehouseSilver(wh), src.crm_sales_details).collect()}
    assert all(result.values()) and len(result) == 5
    assert wh.read_gold("fact_sales").count() > 0


@pytest.fixture
def small(spark, tmp_path):
    """Sources of a few made-up rows per load; tables left out are empty."""
    def write(**tables):
        for name in SOURCE_TABLES:
            spark.createDataFrame(tables.get(name, []), BRONZE[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return Sources(spark, str(tmp_path))

    return write


DAYS = [dt.date(2024, m, 1) for m in (1, 2, 3)]


def customer(i, name, load, key="CK"):
    return i, key, name, "Doe", "S", "F", DAYS[0], load


def test_an_extract_that_skips_a_load_blocks_no_later_one(spark, small):
    src = small(crm_cust_info=[customer(1, "Ann", d) for d in DAYS],
                erp_px_cat_g1v2=[("AB-CD", "Bikes", "Road", "Yes", d) for d in (DAYS[0], DAYS[2])])
    wh = Warehouse.fresh(spark, "skipping")
    taken = []
    for _ in range(4):
        taken.append(runs.next_load_date(src, wh))
        report = {(r.layer, r.table_name): r.rows_after for r in runs.incremental_run(spark, src, wh).collect()}
    assert taken == [*DAYS, None]
    assert (report["silver", "customer"], report["silver", "category"], report["gold", "dim_customer"]) == (1, 2, 1)


def test_a_rejected_load_stops_later_ones_and_is_taken_again(spark, small):
    src = small(crm_cust_info=[customer(1, "Ann", DAYS[0]), customer(2, "Bo", DAYS[1], key=None), customer(1, "Eve", DAYS[2])],
                erp_cust_az12=[("ERPCUST-0001", None, "F", d) for d in DAYS])
    want = {("customer", DAYS[0], 1, 0), ("customer", DAYS[1], 0, 0), ("customer", DAYS[2], 0, 0),
            ("customer_details", DAYS[0], 1, 0), ("customer_details", DAYS[1], 0, 0), ("customer_details", DAYS[2], 0, 0)}
    for apply in (runs.replay_silver, runs.load_silver):
        wh = Warehouse.fresh(spark, "rejecting")
        assert {tuple(r) for r in apply(spark, src, wh).collect()} == want
        assert wh.read_silver("customer").select("first_name", "is_current").collect() == [("Ann", True)]
        assert [r.load_date for r in wh.read_audit("rejected_loads").collect()] == [DAYS[1]]
        assert runs.next_load_date(src, wh) == DAYS[1]


def test_other_failures_are_no_rejections(spark, small, monkeypatch):
    src = small(crm_cust_info=[customer(1, "Ann", DAYS[0])])
    wh = Warehouse.fresh(spark, "failing")
    lost = F.raise_error(F.lit("executor lost")).cast("string")  # stands for any failure of a task
    monkeypatch.setattr(runs.silver, "customer_rows", lambda raw: raw.select(
        F.col("cst_id").alias("customer_id"), lost.alias("first_name"), "_load_date"))
    with pytest.raises(Exception) as failure:
        runs.incremental_run(spark, src, wh)
    assert not isinstance(failure.value, runs.LoadRejected)
    assert wh.read_audit("rejected_loads") is None and wh.applied_loads("customer") == []


def test_a_rebuild_starts_history_and_keys_over(spark, loaded, small):
    src = small(crm_cust_info=[customer(1, "Ann", DAYS[0]), customer(2, "Bo", DAYS[0])])
    wh = Warehouse.fresh(spark, "used")
    runs.replay_silver(spark, loaded[0], wh)
    for _ in range(2):
        counts = {r.table_name: (r.total_rows, r.current_rows) for r in runs.full_refresh(spark, src, wh).collect()}
        assert counts["customer"] == (2, 2) and counts["products"] == (0, None)
        assert sorted(r.customer_sk for r in wh.read_silver("customer").collect()) == [1, 2]


def test_a_load_that_comes_late_is_put_in_at_its_date(spark, tiny):
    src, keys = Sources(spark, tiny), {}
    missed = runs.load_dates(src)[-2]
    wh, whole = Warehouse.fresh(spark, "late"), Warehouse.fresh(spark, "in_order")
    others = src.without(missed)
    for t in HISTORY_TABLES:
        runs.write_silver_stage(wh, runs.stage_silver(others, t), others.load_dates(SILVER_SOURCE[t]))
        runs.write_silver_stage(whole, runs.stage_silver(src, t), src.load_dates(SILVER_SOURCE[t]))
        keys[t] = {(r.customer_id, r.valid_from): r.customer_sk for r in wh.read_silver(t).collect()}
    changes = runs.backfill_load(spark, src, wh, missed)
    assert {r.table_name for r in changes.collect()} == set(HISTORY_TABLES)
    for t in HISTORY_TABLES:
        rows = wh.read_silver(t).collect()
        assert {r[1:] for r in rows} == {r[1:] for r in whole.read_silver(t).collect()}
        assert len({r.customer_sk for r in rows}) == len(rows)
        moved = [r for r in rows if keys[t].get((r.customer_id, r.valid_from), r.customer_sk) != r.customer_sk]
        assert all(r.customer_sk > max(keys[t].values()) and r.valid_from == missed for r in moved)
    assert runs.backfill_load(spark, src, wh, missed).isEmpty()


ODD_TEXT = ['a "b", c', "two\nlines\r\nthree", "", None, "  x  ", "\\", "'", "ä\t;"]


def test_tables_answer_by_name(spark, small):
    src = small(crm_cust_info=[customer(1, "Ann", DAYS[0]), customer(1, "Eve", DAYS[1])])
    wh = Warehouse.fresh(spark, "named")
    runs.full_refresh(spark, src, wh)
    runs.gold_refresh(spark, wh, runs.WarehouseSilver(wh), src.crm_sales_details)
    for _ in range(2):
        tables = {f"{r.layer}.{r.table_name}": r for r in runs.tables_by_name(spark, wh).collect()}
        assert len(tables) == 17
        assert (tables["bronze.crm_cust_info"].rows, tables["silver.customer"].rows, tables["gold.dim_customer"].rows) == (1, 2, 1)
        assert tables["silver.sales"].column_names == SILVER["sales"].names and tables["silver.sales"].rows == 0
    assert spark.sql("SELECT first_name FROM SILVER.Customer WHERE is_current").collect() == [("Eve",)]


def test_delivering_the_same_files_again_changes_nothing(spark, small):
    src = small(crm_cust_info=[customer(1, "Ann", DAYS[0]), customer(3, "Cy", DAYS[0])], erp_loc_a101=[("LOCID-1", "DE", DAYS[0])])
    wh = Warehouse.fresh(spark, "delivered")
    runs.replay_silver(spark, src, wh)
    # Made-up lines: one is repeated, one lacks fields.
    files = {"source_crm/cust_info_1.csv": ["head", "1,CK1, Eve ,Doe,M,F,2024-01-01", "1,CK1, Eve ,Doe,M,F,2024-01-01", "2,CK2,Bo,Ek,S,M,2024-01-01", "9,CK"],
             "source_erp/LOC_A101_1.csv": ["head", "LOCID-01,us", "LOCID-02,"]}
    lines = spark.createDataFrame([(name, no, line, DAYS[1]) for name, content in files.items() for no, line in enumerate(content, 1)],
                                  "file_name STRING, line_no BIGINT, line STRING, delivery_date DATE")
    want = {(1, "Eve", "Doe", "Married", "United States", DAYS[1]), (2, "Bo", "Ek", "Single", None, DAYS[1]),
            (3, "Cy", "Doe", "Single", None, DAYS[0])}
    assert runs.load_deliveries(spark, wh, lines) == [DAYS[1]]
    assert {tuple(r) for r in runs.current_customers(wh).collect()} == want
    assert [(r.line, r.delivery_date) for r in wh.read_audit("quarantined_lines").collect()] == [("9,CK", DAYS[1])]
    before = _snapshot(wh)
    assert runs.load_deliveries(spark, wh, lines) == [] and _snapshot(wh) == before


def test_gold_forms_the_order_lines_once(spark, small, monkeypatch):
    src = small(crm_cust_info=[customer(1, "Ann", DAYS[0])],
                crm_sales_details=[("A", "p", 1, 20240101, 20240105, None, amount, 1, None, DAYS[0]) for amount in (1, 2)])
    wh, formed, order_lines = Warehouse.fresh(spark, "gold_once"), [], runs.gold.order_lines
    monkeypatch.setattr(runs.gold, "order_lines", lambda raw: formed.append(raw) or order_lines(raw))
    runs.replay_silver(spark, src, wh)
    report = {r.table_name: (r.rows, r.reconciled) for r in runs.gold_refresh(
        spark, wh, runs.WarehouseSilver(wh), src.crm_sales_details).collect()}
    assert len(formed) == 1
    assert report["fact_sales"] == (2, True) and report["customer_behavior"] == (1, True)


def test_a_load_taken_out_and_put_in_again(spark, small):
    def line(order, amount, load):
        return order, "p", 1, 20240101, 20240105, None, amount, 1, None, load

    names = {1: ["Ann", "Eve", "Ann"], 2: [None, "Bo", "Bo"], 3: ["Cy", "Cy", None]}
    src = small(crm_cust_info=[customer(i, n, d) for i, of in names.items() for n, d in zip(of, DAYS) if n],
                crm_sales_details=[line("A", 1, DAYS[0]), line("A", 2, DAYS[1]), line("B", 3, DAYS[1]), line("C", 4, DAYS[1]), line("C", 5, DAYS[2])])
    wh, never = Warehouse.fresh(spark, "withdrawn"), Warehouse.fresh(spark, "never_came")
    runs.replay_silver(spark, src, wh)
    runs.replay_silver(spark, src.without(DAYS[1]), never)
    before, keys = _snapshot(wh), {(r.customer_id, r.valid_from): r.customer_sk for r in wh.read_silver("customer").collect()}
    orders = {tuple(r) for r in runs.withdraw_load(spark, src, wh, DAYS[1]).collect()}
    assert orders == {("A", DAYS[0], 2, 1), ("B", None, 3, None)}
    assert _snapshot(wh) == _snapshot(never)
    assert wh.read_gold("fact_sales").count() == 2
    after = {(r.customer_id, r.valid_from): r.customer_sk for r in wh.read_silver("customer").collect()}
    assert all(after[k] == keys[k] for k in after.keys() & keys.keys()) and len(set(after.values())) == len(after)
    assert runs.withdraw_load(spark, src, wh, DAYS[1]).isEmpty()
    runs.backfill_load(spark, src, wh, DAYS[1])
    runs.apply_silver_load(wh, runs.source_rows_for(src, DAYS[1]), DAYS[1], ["sales"])
    assert _snapshot(wh) == before
