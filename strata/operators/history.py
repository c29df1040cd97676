"""Type 2 history (slowly changing dimension): versions with ``[valid_from, valid_to)``.

Two ways to the same history:

* ``scd2_merge`` applies one load to an existing history, as a scheduled run does. Only
  current versions meet the batch, in one full outer join on the business key; closed
  versions are never read or rewritten.
* ``scd2_build`` rebuilds the whole history from every load at once: per key, a load
  opens a version when it is the key's first or its tracked values differ from the
  key's previous load. One shuffle on the key, then two window functions.

A load that comes after later ones is put in with ``insert_load``, and a history is cut
back to an earlier point with ``history_before``.

All compare tracked values NULL-safely: NULL differs from a value and equals NULL.
Keys missing from a load keep their current version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.schemas import OPEN_END


def _differs(left: str, right: str, tracked: Sequence[str]) -> Column:
    cond = None
    for c in tracked:
        d = ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = d if cond is None else cond | d
    return cond


def current_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current"))


def detect_changes(history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Current versions whose tracked values differ from the batch row of the same key."""
    h = current_versions(history).alias("h")
    b = batch.alias("b")
    cond = [F.col(f"h.{k}") == F.col(f"b.{k}") for k in keys]
    return h.join(b, cond + [_differs("h", "b", tracked)], "left_semi")


def detect_new_keys(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key has no current version."""
    return batch.join(current_versions(history).select(*keys), list(keys), "left_anti")


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    load_date,
    sk: str,
) -> DataFrame:
    """Apply one load to the current versions of a history.

    ``history`` holds at least the current versions; ``batch`` one cleaned row per key
    with the version columns (all history columns except the surrogate key and the
    validity columns). Returns the versions that this concerns, with a column ``change``:
    'kept' current ones, those 'closed' by the load, and those it 'opened', whose surrogate
    key is NULL for the caller to assign. Versions closed earlier are untouched.
    """
    load = F.lit(load_date).cast("date")
    value_cols = [c for c in batch.columns if c not in keys]
    h = current_versions(history).alias("h")
    b = batch.alias("b")
    joined = h.join(b, [F.col(f"h.{k}") == F.col(f"b.{k}") for k in keys], "full_outer")
    has_h = F.col(f"h.{keys[0]}").isNotNull()
    has_b = F.col(f"b.{keys[0]}").isNotNull()
    changed = has_h & has_b & _differs("h", "b", tracked)

    hist_cols = history.columns

    def version_from_h(valid_to: Column, is_current: Column) -> Column:
        fields = []
        for c in hist_cols:
            if c == "valid_to":
                fields.append(valid_to.alias(c))
            elif c == "is_current":
                fields.append(is_current.alias(c))
            else:
                fields.append(F.col(f"h.{c}").alias(c))
        return F.struct(*fields)

    def version_from_b() -> Column:
        fields = []
        for c in hist_cols:
            if c == sk:
                fields.append(F.lit(None).cast("bigint").alias(c))
            elif c in keys:
                fields.append(F.col(f"b.{c}").alias(c))
            elif c == "valid_from":
                fields.append(load.alias(c))
            elif c == "valid_to":
                fields.append(F.lit(OPEN_END).cast("date").alias(c))
            elif c == "is_current":
                fields.append(F.lit(True).alias(c))
            elif c == "source_load_date":
                fields.append(load.alias(c))
            elif c in value_cols:
                fields.append(F.col(f"b.{c}").alias(c))
            else:
                raise ValueError(f"batch lacks history column {c}")
        return F.struct(*fields)

    kept = F.when(has_h & ~changed, version_from_h(F.col("h.valid_to"), F.lit(True)))
    closed = F.when(changed, version_from_h(load, F.lit(False)))
    opened = F.when(has_b & (~has_h | changed), version_from_b())
    changes = F.array(*(F.struct(F.lit(name).alias("change"), version.alias("version"))
                        for name, version in (("kept", kept), ("closed", closed), ("opened", opened))))
    return joined.select(F.inline(F.filter(changes, lambda x: x["version"].isNotNull()))).select("version.*", "change")


def scd2_build(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    load_col: str = "_load_date",
) -> DataFrame:
    """Whole history from stacked loads holding one cleaned row per key and load.

    Returns the version columns plus ``valid_from``, ``valid_to``, ``is_current`` and
    ``source_load_date``; surrogate keys are left to the caller.
    """
    by_key = Window.partitionBy(*keys).orderBy(load_col)
    prev = [F.lag(c).over(by_key) for c in tracked]
    first = F.lag(F.lit(1)).over(by_key).isNull()
    diff = None
    for c, p in zip(tracked, prev):
        d = ~F.col(c).eqNullSafe(p)
        diff = d if diff is None else diff | d
    versions = snapshots.withColumn("_opens", first | diff).filter("_opens").drop("_opens")
    nxt = F.lead(load_col).over(by_key)
    return (
        versions.withColumn("valid_from", F.col(load_col))
        .withColumn("valid_to", F.coalesce(nxt, F.lit(OPEN_END).cast("date")))
        .withColumn("is_current", nxt.isNull())
        .withColumn("source_load_date", F.col(load_col))
        .drop(load_col)
    )


def history_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose versions break a rule of type 2 history, each with the rule; empty on correct histories."""
    of_key = Window.partitionBy(*keys)
    versions = history.select(
        *keys, "valid_from", "valid_to", "is_current",
        F.lead("valid_from").over(of_key.orderBy("valid_from", "valid_to")).alias("_next_from"),
        F.count_if("is_current").over(of_key).alias("_currents"),
        F.count("*").over(Window.partitionBy(*keys, "valid_from")).alias("_same_from"),
    )
    is_last, ended = F.col("_next_from").isNull(), ~F.col("is_current")
    rules = F.array(
        F.when(F.col("_currents") != 1, "not exactly one current version"),
        F.when(F.col("is_current") & (F.col("valid_to") != F.lit(OPEN_END).cast("date")), "current version not open"),
        F.when(ended & ~is_last & (F.col("valid_to") != F.col("_next_from")), "gap or overlap with next version"),
        F.when(ended & is_last, "last version closed"),
        F.when(F.col("valid_to") < F.col("valid_from"), "ends before it starts"),
        F.when(F.col("_same_from") > 1, "two versions start together"),
    )
    return versions.select(*keys, F.explode(F.filter(rules, lambda rule: rule.isNotNull())).alias("rule")).distinct()


def history_before(history: DataFrame, load_date) -> DataFrame:
    """The history as it stood before the loads from ``load_date`` on."""
    load = F.lit(load_date).cast("date")
    reopened = F.col("valid_to") >= load
    return history.filter(F.col("valid_from") < load).withColumns({
        "valid_to": F.when(reopened, F.lit(OPEN_END).cast("date")).otherwise(F.col("valid_to")), "is_current": reopened})


def insert_load(history: DataFrame, batch: DataFrame, later: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                load_date, sk: str) -> DataFrame:
    """What changes in a history when a load is put in between others that it already holds.

    ``batch`` has one cleaned row per key of the missed load, and ``later`` those of all later loads,
    with their date in ``_load_date``. A key's next row there matters even if it opened no version:
    it may open one now, or no longer. Versions further away stay as they are.

    Returns versions with a column ``change``: 'removed' ones, as they stand in ``history``, and 'added'
    ones. A version whose end moves is removed and added, keeping its surrogate key; new versions
    have none yet. Putting in a load that the history holds changes nothing.
    """
    load, end = F.lit(load_date).cast("date"), F.lit(OPEN_END).cast("date")
    names = history.columns
    values = [c for c in names if c not in (*keys, sk, "valid_from", "valid_to", "is_current", "source_load_date")]

    def version(source: str, since: Column, until: Column, current: Column) -> Column:
        own = {sk: F.lit(None).cast("bigint"), "valid_from": since, "valid_to": until, "is_current": current, "source_load_date": since}
        return F.struct(*((own[c] if c in own else F.col(c) if c in keys else F.col(f"{source}.{c}")).alias(c) for c in names))

    in_force = history.filter((F.col("valid_from") <= load) & (F.col("valid_to") > load))
    here = batch.select(*keys, F.struct(*values).alias("here")).join(
        in_force.select(*keys, F.struct(*names).alias("before")), list(keys), "left")
    here = here.filter(F.col("before").isNull() | _differs("before", "here", tracked))
    after = later.join(here.select(*keys), list(keys), "left_semi").groupBy(*keys).agg(
        F.min_by(F.struct("_load_date", *values), "_load_date").alias("after"))
    opened = history.select(*keys, F.col("valid_from").alias("_since"), F.struct(*names).alias("opened"))
    found = here.join(after, list(keys), "left").withColumn("_since", F.col("after._load_date")).join(
        opened, [*keys, "_since"], "left")

    seen, goes_on = F.col("after").isNotNull(), ~_differs("after", "here", tracked)
    last_end = F.coalesce("opened.valid_to", "before.valid_to", end)  # of what now ends with the key's next row
    moved = F.struct(*((load if c == "valid_to" else F.lit(False) if c == "is_current" else F.col(f"before.{c}")).alias(c) for c in names))
    until = F.when(seen & ~goes_on, F.col("_since")).otherwise(last_end)
    changes = {
        "removed": [F.col("before"), F.when(seen & goes_on, F.col("opened"))],
        "added": [F.when(F.col("before").isNotNull(), moved), version("here", load, until, until == end),
                  F.when(seen & ~goes_on & F.col("opened").isNull(), version("after", F.col("_since"), last_end, last_end == end))],
    }
    rows = F.array(*(F.struct(F.lit(name).alias("change"), v.alias("version")) for name, versions in changes.items() for v in versions))
    return found.select(F.inline(F.filter(rows, lambda x: x["version"].isNotNull()))).select("version.*", "change")


def with_changes(history: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The history after ``changes``, whose new versions have their surrogate keys by now."""
    removed = changes.filter("change = 'removed'").select(*keys, "valid_from")
    return history.join(removed, [*keys, "valid_from"], "left_anti").select(*history.columns).unionByName(
        changes.filter("change = 'added'").select(*history.columns))
