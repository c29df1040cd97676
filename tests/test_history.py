"""Type 2 history: a hand-written customer scenario, and the incremental merge against the
one-pass rebuild."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.asof import as_of_join
from strata.operators.history import (detect_changes, detect_new_keys, history_before, history_violations, insert_load, scd2_build,
                                      scd2_merge, with_changes)
from strata.plans import silver
from strata.schemas import SILVER

D = dt.date
RAW = "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, cst_marital_status STRING, " \
      "cst_gndr STRING, cst_create_date DATE, _load_date DATE"

# Loads of one made-up customer, applied in order (two loads share 2024-03-01).
LOADS = [
    (D(2024, 1, 1), ("Lee", "S", "F")),
    (D(2024, 1, 1), ("Lee", "S", "F")),
    (D(2024, 2, 1), ("Lee", "S", "M")),
    (D(2024, 3, 1), ("Lee", "M", "M")),
    (D(2024, 3, 1), (None, "M", "M")),
    (D(2024, 4, 1), None),
    (D(2024, 5, 1), ("  ", "M", "M")),
]


def _batch(spark, load, values):
    last, marital, gender = values
    raw = spark.createDataFrame([(7, "CK7", "Ann", last, marital, gender, D(2020, 1, 1), load)], RAW)
    return silver.customer_rows(raw).drop("cst_create_date", "_load_date")


def _merged(history, batch, load):
    merged = scd2_merge(history, batch, ["customer_id"], silver.CUSTOMER_TRACKED, load, "customer_sk")
    return merged.filter("change <> 'closed'").drop("change"), merged.filter("change = 'closed'").drop("change")


def _apply_all(spark):
    schema = SILVER["customer"]
    history = spark.createDataFrame([], schema)
    next_sk = 1
    for load, values in LOADS:
        if values is None:
            continue
        batch = _batch(spark, load, values)
        current, closed = _merged(history, batch, load)
        current = current.withColumn("customer_sk", F.coalesce("customer_sk", F.lit(next_sk).cast("bigint")))
        next_sk += 1
        old = history.filter(~F.col("is_current"))
        merged = old.unionByName(closed).unionByName(current.select(*schema.names))
        history = spark.createDataFrame(merged.collect(), schema)
    return history


def test_customer_scenario(spark):
    rows = sorted(_apply_all(spark).collect(), key=lambda r: (r.valid_from, r.valid_to))
    got = [(r.last_name, r.marital_status, r.gender, r.valid_from, r.valid_to, r.is_current) for r in rows]
    end = D(9999, 12, 31)
    assert got == [
        ("Lee", "Single", "Female", D(2024, 1, 1), D(2024, 3, 1), False),
        ("Lee", "Married", "Male", D(2024, 3, 1), D(2024, 3, 1), False),
        (None, "Married", "Male", D(2024, 3, 1), D(2024, 5, 1), False),
        ("", "Married", "Male", D(2024, 5, 1), end, True),
    ]


def test_point_in_time_lookup(spark):
    history = _apply_all(spark)
    facts = spark.createDataFrame(
        [(7, D(2024, 2, 29)), (7, D(2024, 3, 1)), (7, D(2023, 12, 31))], "customer_id BIGINT, d DATE"
    )
    got = {r.d: r.last_name if r.valid_from else "none"
           for r in as_of_join(facts, history, "customer_id", "customer_id", "d", ["last_name", "valid_from"]).collect()}
    assert got == {D(2024, 2, 29): "Lee", D(2024, 3, 1): None, D(2023, 12, 31): "none"}


def test_rebuild_matches_incremental_on_distinct_dates(spark, tiny):
    from strata.sources.tables import Sources

    raw = Sources(spark, tiny).crm_cust_info
    rows = silver.customer_rows(raw).drop("cst_create_date")
    bulk = scd2_build(rows, ["customer_id"], silver.CUSTOMER_TRACKED)
    schema = SILVER["customer"]
    history = spark.createDataFrame([], schema)
    dates = sorted(r[0] for r in raw.select("_load_date").distinct().collect())
    for d in dates:
        batch = rows.filter(F.col("_load_date") == F.lit(d)).drop("_load_date")
        current, closed = _merged(history, batch, d)
        current = current.withColumn("customer_sk", F.lit(0).cast("bigint"))
        history = history.filter(~F.col("is_current")).unionByName(closed).unionByName(current.select(*schema.names))
        history = spark.createDataFrame(history.collect(), schema)
    cols = [c for c in schema.names if c != "customer_sk"]
    assert sorted(map(tuple, bulk.select(*cols).collect()), key=str) == sorted(
        map(tuple, history.select(*cols).collect()), key=str)


def test_change_and_new_key_detection(spark):
    schema = SILVER["customer"]
    end = D(9999, 12, 31)
    history = spark.createDataFrame([
        (1, 1, "K1", "A", "B", "Single", None, D(2024, 1, 1), end, True, D(2024, 1, 1)),
        (2, 2, "K2", "C", None, "Single", None, D(2024, 1, 1), end, True, D(2024, 1, 1)),
    ], schema)
    batch = spark.createDataFrame([
        (1, "K1", "A", "B", "Single", "Male"),  # gender alone: no change
        (2, "K2", "C", None, "Single", None),  # NULL equals NULL: no change
        (3, "K3", "E", "F", "Married", None),  # new id
    ], "customer_id BIGINT, customer_key STRING, first_name STRING, last_name STRING, marital_status STRING, gender STRING")
    assert detect_changes(history, batch, ["customer_id"], silver.CUSTOMER_TRACKED).count() == 0
    assert [r.customer_id for r in detect_new_keys(history, batch, ["customer_id"]).collect()] == [3]


def _versions(history):
    return sorted((r.key, r.valid_from, r.valid_to, r.is_current, r.value, r.other) for r in history.collect())


def test_putting_in_a_load_equals_applying_all_in_order(spark):
    pick = random.Random(4)
    loads = [D(2024, m, 1) for m in range(1, 8)]
    # Few values, so that versions split, merge and shift; keys come and go.
    rows = [(key, pick.choice(["a", "b", None]), f"{key}/{d.month}", d) for key in range(400) for d in loads if pick.random() < 0.7]
    rows = spark.createDataFrame(rows, "key BIGINT, value STRING, other STRING, _load_date DATE").persist()
    want = scd2_build(rows, ["key"], ["value"])
    for missed in (loads[0], loads[3], loads[6]):
        history = scd2_build(rows.filter(F.col("_load_date") != F.lit(missed)), ["key"], ["value"])
        history = history.withColumn("sk", F.xxhash64("key", "valid_from")).persist()
        batch, later = rows.filter(F.col("_load_date") == F.lit(missed)).drop("_load_date"), rows.filter(F.col("_load_date") > F.lit(missed))
        changes = insert_load(history, batch, later, ["key"], ["value"], missed, "sk").persist()
        after = with_changes(history, changes, ["key"]).persist()
        assert _versions(after) == _versions(want)
        # Versions that stay keep their keys, and only new ones have none.
        assert after.filter(F.col("sk") != F.xxhash64("key", "valid_from")).isEmpty()
        kept = after.filter("sk IS NULL").join(history, ["key", "valid_from"], "left_semi").select("valid_from").distinct().collect()
        assert not kept
        assert insert_load(after, batch, later, ["key"], ["value"], missed, "sk").isEmpty()


def test_history_as_it_stood_before_a_load(spark):
    rows = spark.createDataFrame([(1, "a", D(2024, 1, 1)), (1, "b", D(2024, 3, 1)), (2, "a", D(2024, 3, 1))], "key BIGINT, value STRING, _load_date DATE")
    whole = scd2_build(rows, ["key"], ["value"])
    assert [(r.value, r.valid_to, r.is_current) for r in history_before(whole, D(2024, 3, 1)).collect()] == [("a", D(9999, 12, 31), True)]
    assert history_before(whole, D(2024, 3, 2)).count() == 3
    assert history_violations(whole, ["key"]).isEmpty()
    broken = whole.filter("value = 'a'").withColumn("is_current", F.lit(False))
    assert {r.rule for r in history_violations(broken, ["key"]).collect()} == {"not exactly one current version", "last version closed"}
