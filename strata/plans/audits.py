"""Data-quality reports over the raw extracts and the silver histories.

Each report is one aggregation (or a few joined on their keys) over the stacked
loads; nothing is collected to the driver. Rules mirror the checks the silver and
gold jobs apply, so stewards can see what a load would break before it is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import is_eight_digits
from strata.functions.keys import ERP_DETAIL_ID_START, ERP_LOCATION_ID_START, parsed_id
from strata.functions.text import standardize_country
from strata.operators.history import history_violations
from strata.operators.quality import length_over
from strata.plans import silver
from strata.plans.gold import STAR_SCHEMA_CTES, Gold, order_lines
from strata.plans.silver import CUSTOMER_HISTORY_CTE, SILVER_SALES_SQL, country_sql, sales_lines_cte
from strata.schemas import BRONZE, BUSINESS_KEYS, KEY_LIMIT, SOURCE_TABLES, TEXT_LIMIT
from strata.sources.tables import Sources


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _string_cols(table: str) -> list[str]:
    return [f.name for f in BRONZE[table].fields if f.dataType.simpleString() == "string"]


def _key_text(table: str) -> Column:
    if table == "crm_sales_details":
        return F.when(
            F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull(),
            F.concat_ws("|", "sls_ord_num", "sls_prd_key"),
        )
    return F.col(BUSINESS_KEYS[table][0]).cast("string")


def _row_hash(table: str) -> Column:
    """A struct of every column: equal rows (NULL equal to NULL) compare equal."""
    return F.struct(*[F.col(c) for c in BRONZE[table].names])


# --- loads ---------------------------------------------------------------------------------

def load_audit(src: Sources, seconds: dict | None = None) -> DataFrame:
    """Rows, distinct business keys and NULL keys per extract and load date."""
    parts = []
    for t in SOURCE_TABLES:
        key = F.col(BUSINESS_KEYS[t][0]).cast("string")
        parts.append(
            src.table(t).groupBy("_load_date").agg(
                F.count("*").alias("rows_loaded"), F.countDistinct(key).alias("distinct_keys"),
                F.count_if(key.isNull()).alias("null_keys"),
            ).withColumn("table_name", F.lit(t))
        )
    return _union(parts).select("table_name", "_load_date", "rows_loaded", "distinct_keys", "null_keys")


def duplicate_keys_report(src: Sources) -> DataFrame:
    parts = []
    for t in SOURCE_TABLES:
        key = _key_text(t)
        parts.append(
            src.table(t).withColumn("_key", key).filter(F.col("_key").isNotNull()).groupBy("_load_date", "_key").agg(
                F.count("*").alias("occurrences"), F.countDistinct(_row_hash(t)).alias("distinct_rows")
            ).filter(F.col("occurrences") > 1).select(
                F.lit(t).alias("table_name"), "_load_date", F.col("_key").alias("key_value"), "occurrences", "distinct_rows"
            )
        )
    return _union(parts)


def _column_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact totals of every column, from the counts of its distinct values.

    Each column is read and shuffled by itself, combined before the shuffle, so that no row is ever
    copied once per column."""
    parts = []
    for table, df in tables.items():
        for column in df.schema.fields:
            value, n = F.col("value"), F.col("n")
            size = F.length("value") if column.dataType.simpleString() == "string" else F.lit(None).cast("int")
            counts = df.groupBy(F.col(column.name).alias("value")).agg(F.count("*").alias("n"))
            parts.append(counts.agg(
                F.coalesce(F.sum(n), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("nulls"),
                F.count(value).alias("distinct_values"), F.min(size).alias("min_length"), F.max(size).alias("max_length"),
                F.sum(size * n).cast("bigint").alias("characters"),
            ).select(F.lit(table).alias("table_name"), F.lit(column.name).alias("column_name"),
                     F.lit(column.dataType.simpleString() == "string").alias("is_text"), "*"))
    return _union(parts)


def column_profile(src: Sources) -> DataFrame:
    """Rows, NULLs, exact distinct values and text length range for every column of every extract."""
    return _column_totals({t: src.table(t) for t in SOURCE_TABLES}).select(
        "table_name", "column_name", "rows", "nulls", "distinct_values", "min_length", "max_length")


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """What a sender can compare with its own figures: rows, NULLs, distinct values and characters per column."""
    return _column_totals(tables).select(
        "table_name", "column_name", F.col("rows").alias("rows_loaded"), F.col("nulls").alias("null_values"), "distinct_values",
        F.when(F.col("is_text"), F.coalesce("characters", F.lit(0))).alias("characters"))


def column_contract_violations(src: Sources) -> DataFrame:
    """Per table, load, column and rule: values breaking the bronze and silver column contracts."""
    key_long = {"crm_cust_info": ["cst_key"], "crm_prd_info": ["prd_key"],
                "crm_sales_details": ["sls_ord_num", "sls_prd_key"], "erp_px_cat_g1v2": ["id"]}
    missing = {"crm_cust_info": ["cst_id"], "crm_prd_info": ["prd_id"], "crm_sales_details": ["sls_ord_num"],
               "erp_cust_az12": ["cid"], "erp_loc_a101": ["cid"], "erp_px_cat_g1v2": ["id"]}
    bad_id = {"erp_cust_az12": ERP_DETAIL_ID_START, "erp_loc_a101": ERP_LOCATION_ID_START}
    parts = []
    for t in SOURCE_TABLES:
        rules: list[tuple[str, str, Column]] = []
        for c in _string_cols(t):
            rules.append((c, "too_long", length_over(c, TEXT_LIMIT)))
        for c in key_long.get(t, []):
            rules.append((c, "key_too_long", length_over(c, KEY_LIMIT)))
        for c in missing.get(t, []):
            rules.append((c, "missing_key", F.col(c).isNull()))
        if t in bad_id:
            rules.append(("cid", "bad_id", F.col("cid").isNotNull() & ~F.substr("cid", F.lit(bad_id[t])).rlike(r"^[0-9]+\z")))
        aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)]
        wide = src.table(t).groupBy("_load_date").agg(*aggs)
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"r{i}").alias("violations"))
                   for i, (c, r, _) in enumerate(rules)]
        parts.append(wide.select("_load_date", F.inline(F.array(*entries))).withColumn("table_name", F.lit(t)))
    return _union(parts).select("table_name", "_load_date", "column_name", "rule", "violations")


def customer_extract_diff(src: Sources) -> DataFrame:
    """Customers added, removed or changed between consecutive CRM customer extracts."""
    raw = src.crm_cust_info.filter(F.col("cst_id").isNotNull())
    content_cols = [c for c in BRONZE["crm_cust_info"].names if c != "_load_date"]
    content = raw.select("cst_id", "_load_date", F.struct(*content_cols).alias("_row")).groupBy("cst_id", "_load_date").agg(
        F.array_sort(F.collect_set("_row")).alias("_content")
    )
    dates = raw.select("_load_date").union(src.crm_cust_info.select("_load_date")).distinct()
    dw = Window.orderBy("_load_date")
    pairs = dates.select("_load_date", F.lag("_load_date").over(dw).alias("_prev"))
    # One row per load is sent out; joined by shuffling, each load would end up in one task.
    cur = content.join(F.broadcast(pairs), "_load_date")
    prev = content.select("cst_id", F.col("_load_date").alias("_prev"), F.col("_content").alias("_old"))
    both = cur.join(prev, ["cst_id", "_prev"], "full_outer")
    nxt = pairs.select(F.col("_load_date").alias("_next"), F.col("_prev").alias("_pp"))
    both = both.join(F.broadcast(nxt), both["_prev"] == nxt["_pp"], "left")
    change = (
        F.when(F.col("_content").isNotNull() & F.col("_old").isNull(), "added")
        .when(F.col("_content").isNull() & F.col("_old").isNotNull(), "removed")
        .when(F.col("_content") != F.col("_old"), "changed")
    )
    load = F.coalesce(F.col("_load_date"), F.col("_next"))
    return both.select(load.alias("_load_date"), "cst_id", change.alias("change")).filter(
        F.col("change").isNotNull() & F.col("_load_date").isNotNull()
    )


def customer_changes_by_load(src: Sources) -> DataFrame:
    """Per customer load: ids whose tracked attributes differ from their current version."""
    rows = silver.customer_rows(src.crm_cust_info)
    w = Window.partitionBy("customer_id").orderBy("_load_date")
    names = silver.CUSTOMER_TRACKED
    prev = rows.select("*", F.lag("_load_date").over(w).alias("_prev"),
                       *[F.lag(c).over(w).alias(f"_p_{c}") for c in names])
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in names]),
        lambda x: x.isNotNull(),
    )
    return prev.filter(F.col("_prev").isNotNull()).select("_load_date", "customer_id", changed.alias("changed")).filter(
        F.size("changed") > 0
    )


def new_customers_by_load(src: Sources) -> DataFrame:
    """The first load of every customer id, with the latest create date among its rows there."""
    raw = src.crm_cust_info.filter(F.col("cst_id").isNotNull())
    per = raw.groupBy("cst_id", "_load_date").agg(F.max("cst_create_date").alias("first_seen_create_date"))
    w = Window.partitionBy("cst_id").orderBy("_load_date")
    return per.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "_load_date", F.col("cst_id").alias("customer_id"), "first_seen_create_date"
    )


def history_integrity_check(g: Gold) -> DataFrame:
    """Violations of the history rules, per table and customer; empty on correct histories."""
    histories = {"customer": g.silver.customer, "customer_location": g.silver.customer_location}
    return _union([history_violations(history, ["customer_id"]).select(F.lit(name).alias("table_name"), "customer_id", "rule")
                   for name, history in histories.items()])


# --- sales ---------------------------------------------------------------------------------

def order_date_repairs(src: Sources) -> DataFrame:
    o = F.col("sls_order_dt")
    kind = (
        F.when(o.isNull(), "null").when(o == 0, "zero").when(o < 0, "negative")
        .when(F.length(o.cast("string")) < 8, "short").when(F.length(o.cast("string")) > 8, "long")
    )
    return src.crm_sales_details.filter(~F.coalesce(is_eight_digits(o), F.lit(False))).groupBy(
        "_load_date", kind.alias("kind")
    ).agg(F.count("*").alias("lines"), F.count_if(F.col("sls_ship_dt").isNull()).alias("unrepairable"))


def sales_amount_checks(src: Sources) -> DataFrame:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    gap = F.abs(s.cast("decimal(38,4)") - q.cast("decimal(38,4)") * p)
    issue = (
        F.when(s.isNull(), "missing_amount").when(p.isNull(), "missing_price").when(p < 0, "negative_price")
        .when(q.isNull() | (q <= 0), "zero_quantity").when(gap > 0.5, "mismatch")
    )
    df = src.crm_sales_details.select("_load_date", issue.alias("issue"), gap.alias("_gap")).filter(F.col("issue").isNotNull())
    return df.groupBy("_load_date", "issue").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(F.col("issue") == "mismatch", F.col("_gap"))).cast("decimal(38,4)").alias("gap"),
    )


def sales_lines_lost(src: Sources) -> DataFrame:
    per_order = src.crm_sales_details.groupBy("_load_date", "sls_ord_num").agg(
        F.count("*").alias("_n"), F.sum("sls_sales").alias("_amt")
    )
    agg = per_order.groupBy("_load_date").agg(
        F.sum("_n").cast("bigint").alias("raw_lines"), F.count("*").alias("kept_rows"),
        F.sum("_amt").cast("bigint").alias("raw_amount"),
        F.count_if(F.col("sls_ord_num").isNotNull() & (F.col("_n") >= 2)).alias("multi_line_orders"),
    )
    return agg.select("_load_date", "raw_lines", "kept_rows", (F.col("raw_lines") - F.col("kept_rows")).alias("lost_lines"),
                      "raw_amount", "multi_line_orders")


def resent_orders(src: Sources) -> DataFrame:
    raw = src.crm_sales_details.filter(F.col("sls_ord_num").isNotNull())
    cols = [c for c in BRONZE["crm_sales_details"].names if c != "_load_date"]
    per_load = raw.groupBy("sls_ord_num", "_load_date").agg(
        F.array_sort(F.collect_set(F.struct(*cols))).alias("_rows")
    )
    per = per_load.groupBy("sls_ord_num").agg(
        F.array_sort(F.collect_list("_load_date")).alias("loads"),
        F.count("*").alias("_n"),
        F.min(F.to_json(F.col("_rows"))).alias("_a"), F.max(F.to_json(F.col("_rows"))).alias("_b"),
    )
    return per.filter(F.col("_n") >= 2).select("sls_ord_num", "loads", (F.col("_a") == F.col("_b")).alias("identical"))


def late_arriving_orders(src: Sources) -> DataFrame:
    raw = src.crm_sales_details.filter(F.col("sls_ord_num").isNotNull())
    lines = silver.sales_lines(raw).select("sales_id", "order_date", "source_load_date")
    first = lines.withColumn("_first", F.min("source_load_date").over(Window.partitionBy("sales_id"))).filter(
        F.col("source_load_date") == F.col("_first")
    )
    orders = first.groupBy("sales_id", "_first").agg(F.min("order_date").alias("order_day"), F.count("*").alias("_lines"))
    # The load dates themselves: one value per load, so a literal array stays small.
    dates = sorted(r[0] for r in src.crm_sales_details.select("_load_date").distinct().collect())
    loads = F.array(*[F.lit(d) for d in dates])
    due = orders.filter(F.col("order_day").isNotNull()).withColumn(
        "due_load", F.get(F.filter(loads, lambda d: d > F.col("order_day")), 0)
    ).filter(F.col("due_load").isNotNull())
    late = due.filter(F.col("_first") > F.col("due_load"))
    return late.groupBy(F.col("_first").alias("_load_date")).agg(
        F.count("*").alias("late_orders"), F.sum("_lines").cast("bigint").alias("late_lines"),
        F.max(F.datediff("_first", "due_load")).cast("int").alias("max_days_late"),
    )


def orphan_sales_customers(g: Gold) -> DataFrame:
    lines = order_lines(g.src.crm_sales_details).filter(F.col("customer_id").isNotNull())
    known = g.src.crm_cust_info.filter(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("customer_id")).distinct()
    orphan = lines.join(known, "customer_id", "left_anti")
    return orphan.groupBy("customer_id").agg(
        F.count("*").alias("lines"), F.countDistinct("sales_id").alias("orders"),
        F.sum("sales_amount").cast("decimal(28,4)").alias("revenue"),
    )


def orphan_sales_products(g: Gold) -> DataFrame:
    lines = order_lines(g.src.crm_sales_details).filter(F.col("product_key").isNotNull())
    known = g.src.crm_prd_info.filter(F.col("prd_key").isNotNull()).select(
        F.substr("prd_key", F.lit(7)).alias("product_key")
    ).distinct()
    orphan = lines.join(known, "product_key", "left_anti")
    return orphan.groupBy("product_key").agg(
        F.count("*").alias("lines"), F.countDistinct("sales_id").alias("orders"),
        F.sum("sales_amount").cast("decimal(28,4)").alias("revenue"),
    )


def sales_reconciliation_by_load(g: Gold) -> DataFrame:
    """Per sales load: lines and revenue delivered, kept by silver sales (one line per order),
    kept in the fact (current lines of that load), and lines superseded by a later load."""
    raw = g.src.crm_sales_details
    # Counted per order and load first, so that lines without an order number are not gathered.
    orders = raw.groupBy("sls_ord_num", "_load_date").agg(F.count("*").alias("_lines"), F.sum("sls_sales").alias("_amount"))
    w = Window.partitionBy("sls_ord_num")
    delivered = orders.withColumn(
        "_superseded", F.col("sls_ord_num").isNotNull() & (F.col("_load_date") < F.max("_load_date").over(w))
    ).groupBy("_load_date").agg(
        F.sum("_lines").alias("raw_lines"), F.sum("_amount").cast("decimal(28,4)").alias("raw_amount"),
        F.sum(F.when(F.col("_superseded"), F.col("_lines")).otherwise(0)).alias("superseded_lines"),
    )
    kept = silver.sales_one_line_per_order(raw).groupBy(F.col("source_load_date").alias("_load_date")).agg(
        F.count("*").alias("silver_rows"), F.sum("sales_amount").cast("decimal(28,4)").alias("silver_amount")
    )
    fact = g.lines.groupBy(F.col("source_load_date").alias("_load_date")).agg(
        F.count("*").alias("fact_lines"), F.sum("sales_amount").cast("decimal(28,4)").alias("fact_amount")
    )
    out = delivered.join(kept, "_load_date", "left").join(fact, "_load_date", "left")
    return out.select(
        "_load_date", "raw_lines", "raw_amount", "silver_rows", "silver_amount",
        F.coalesce("fact_lines", F.lit(0)).alias("fact_lines"), "fact_amount", "superseded_lines",
    )


# --- ERP ---------------------------------------------------------------------------------

def erp_id_conformance(src: Sources) -> DataFrame:
    crm = src.crm_cust_info.filter(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").alias("_id"), F.col("_load_date").alias("_ld")
    ).distinct()
    parts = []
    for t, start in (("erp_cust_az12", ERP_DETAIL_ID_START), ("erp_loc_a101", ERP_LOCATION_ID_START)):
        df = src.table(t).select("_load_date", parsed_id("cid", start).alias("_pid"))
        j = df.join(crm, (F.col("_pid") == F.col("_id")) & (F.col("_load_date") == F.col("_ld")), "left")
        parts.append(j.groupBy("_load_date").agg(
            F.count("*").alias("rows"), F.count_if(F.col("_pid").isNull()).alias("unparsable"),
            F.count_if(F.col("_id").isNotNull()).alias("matched"),
            F.count_if(F.col("_pid").isNotNull() & F.col("_id").isNull()).alias("unmatched"),
            F.countDistinct("_pid").alias("distinct_ids"),
        ).withColumn("table_name", F.lit(t)))
    return _union(parts).select("table_name", "_load_date", "rows", "unparsable", "matched", "unmatched", "distinct_ids")


def country_standardization(src: Sources) -> DataFrame:
    per = src.erp_loc_a101.groupBy(F.col("cntry").alias("raw_country")).agg(F.count("*").alias("rows"))
    return per.select("raw_country", standardize_country("raw_country").alias("country"), "rows")


def birth_date_anomalies(src: Sources) -> DataFrame:
    b, d = F.col("bdate"), F.col("_load_date")
    issue = F.when(b.isNull(), "missing").when(b > d, "future").when(b < F.add_months(d, -1200), "too_old")
    return src.erp_cust_az12.withColumn("issue", issue).filter(F.col("issue").isNotNull()).groupBy("_load_date", "issue").agg(
        F.count("*").alias("rows"), F.countDistinct("cid").alias("distinct_ids")
    )


# --- products -------------------------------------------------------------------------------

def product_category_coverage(src: Sources) -> DataFrame:
    prods = src.crm_prd_info.filter(F.col("prd_key").isNotNull()).groupBy(
        "_load_date", F.substring("prd_key", 1, 5).alias("product_category")
    ).agg(F.countDistinct("prd_key").alias("products"))
    cats = src.erp_px_cat_g1v2.select(F.col("_load_date").alias("_ld"), F.col("id").alias("_id"), F.lit(True).alias("_m")).distinct()
    j = prods.join(cats, (F.col("_load_date") == F.col("_ld")) & (F.col("product_category") == F.col("_id")), "left")
    return j.select("_load_date", "product_category", "products", F.coalesce("_m", F.lit(False)).alias("matched"))


def product_version_anomalies(src: Sources) -> DataFrame:
    raw = src.crm_prd_info.filter(F.col("prd_key").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    flags = raw.select(
        "_row", "_load_date", "prd_key",
        F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), "end_before_start").alias("a"),
        F.when(F.col("prd_end_dt") > F.col("_load_date"), "future_end").alias("b"),
    )
    simple = flags.select("_row", "_load_date", "prd_key", F.explode(F.filter(F.array("a", "b"), lambda x: x.isNotNull())).alias("issue"))
    # Overlap: another row of the same key and load, with a different or NULL id, sharing a day.
    # Only rows with at least one day can share one; versions per key and load are few.
    iv = raw.filter(F.col("prd_start_dt").isNotNull() & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("prd_start_dt")))).select("_row", "_load_date", "prd_key", "prd_id", "prd_start_dt", "prd_end_dt")
    o = iv.alias("x").join(
        iv.alias("y"),
        (F.col("x._load_date") == F.col("y._load_date")) & (F.col("x.prd_key") == F.col("y.prd_key"))
        & (F.col("x._row") != F.col("y._row"))
        & (F.col("x.prd_id").isNull() | F.col("y.prd_id").isNull() | (F.col("x.prd_id") != F.col("y.prd_id")))
        & (F.col("y.prd_end_dt").isNull() | (F.col("x.prd_start_dt") <= F.col("y.prd_end_dt")))
        & (F.col("x.prd_end_dt").isNull() | (F.col("y.prd_start_dt") <= F.col("x.prd_end_dt"))),
        "left_semi",
    ).select("_row", "_load_date", "prd_key", F.lit("overlap").alias("issue"))
    opens = raw.filter(F.col("prd_end_dt").isNull() & F.col("prd_id").isNotNull())
    dup = opens.withColumn("_n", F.count("*").over(Window.partitionBy("_load_date", "prd_id"))).filter(
        F.col("_n") > 1
    ).select("_row", "_load_date", "prd_key", F.lit("duplicate_open").alias("issue"))
    allrows = simple.unionByName(o).unionByName(dup)
    return allrows.groupBy("_load_date", "prd_key", "issue").agg(F.count("*").alias("rows"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------
# The audits restated over views named after the extracts, for tests. Per-column
# reports are spelled out column by column from the declared schemas.


def _profile_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        strings = set(_string_cols(t))
        for c in BRONZE[t].names:
            mn = f"CAST(min(length({c})) AS INTEGER)" if c in strings else "CAST(NULL AS INTEGER)"
            mx = f"CAST(max(length({c})) AS INTEGER)" if c in strings else "CAST(NULL AS INTEGER)"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
                f"count(DISTINCT {c}) AS distinct_values, {mn} AS min_length, {mx} AS max_length FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def _contract_sql() -> str:
    key_long = {"crm_cust_info": ["cst_key"], "crm_prd_info": ["prd_key"],
                "crm_sales_details": ["sls_ord_num", "sls_prd_key"], "erp_px_cat_g1v2": ["id"]}
    missing = {"crm_cust_info": ["cst_id"], "crm_prd_info": ["prd_id"], "crm_sales_details": ["sls_ord_num"],
               "erp_cust_az12": ["cid"], "erp_loc_a101": ["cid"], "erp_px_cat_g1v2": ["id"]}
    bad_id = {"erp_cust_az12": 9, "erp_loc_a101": 7}
    parts = []
    for t in SOURCE_TABLES:
        rules = [(c, "too_long", f"length(rtrim({c}, ' ')) > {TEXT_LIMIT}") for c in _string_cols(t)]
        rules += [(c, "key_too_long", f"length(rtrim({c}, ' ')) > {KEY_LIMIT}") for c in key_long.get(t, [])]
        rules += [(c, "missing_key", f"{c} IS NULL") for c in missing.get(t, [])]
        if t in bad_id:
            rules.append(("cid", "bad_id", f"cid IS NOT NULL AND NOT regexp_full_match(substr(cid, {bad_id[t]}), '[0-9]+')"))
        for c, r, cond in rules:
            parts.append(
                f"SELECT '{t}' AS table_name, _load_date, '{c}' AS column_name, '{r}' AS rule, "
                f"count(*) FILTER (WHERE {cond}) AS violations FROM {t} GROUP BY _load_date"
            )
    return "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        key = "sls_ord_num || '|' || sls_prd_key" if t == "crm_sales_details" else f"CAST({BUSINESS_KEYS[t][0]} AS VARCHAR)"
        row = ", ".join(BRONZE[t].names)
        parts.append(
            f"SELECT '{t}' AS table_name, _load_date, {key} AS key_value, count(*) AS occurrences, "
            f"count(DISTINCT ({row})) AS distinct_rows FROM {t} WHERE {key} IS NOT NULL "
            f"GROUP BY _load_date, {key} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _load_audit_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        k = f"CAST({BUSINESS_KEYS[t][0]} AS VARCHAR)"
        parts.append(
            f"SELECT '{t}' AS table_name, _load_date, count(*) AS rows_loaded, count(DISTINCT {k}) AS distinct_keys, "
            f"count(*) - count({k}) AS null_keys FROM {t} GROUP BY _load_date"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()
COLUMN_CONTRACT_VIOLATIONS_SQL = _contract_sql()
DUPLICATE_KEYS_REPORT_SQL = _duplicates_sql()
LOAD_AUDIT_SQL = _load_audit_sql()

_CUST_ROW_TEXT = " || chr(1) || ".join(
    f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in BRONZE["crm_cust_info"].names if c != "_load_date"
)
CUSTOMER_EXTRACT_DIFF_SQL = f"""
WITH loads AS (SELECT DISTINCT _load_date FROM crm_cust_info),
pairs AS (SELECT _load_date, lag(_load_date) OVER (ORDER BY _load_date) AS prev FROM loads),
content AS (SELECT cst_id, _load_date, string_agg(DISTINCT {_CUST_ROW_TEXT}, chr(2) ORDER BY {_CUST_ROW_TEXT}) AS c
            FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY 1, 2),
cur AS (SELECT p._load_date, p.prev, k.cst_id, k.c FROM pairs p JOIN content k ON k._load_date = p._load_date),
old AS (SELECT p._load_date, k.cst_id, k.c FROM pairs p JOIN content k ON k._load_date = p.prev)
SELECT coalesce(cur._load_date, old._load_date) AS _load_date, coalesce(cur.cst_id, old.cst_id) AS cst_id,
       CASE WHEN old.cst_id IS NULL THEN 'added' WHEN cur.cst_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL OUTER JOIN old ON cur._load_date = old._load_date AND cur.cst_id = old.cst_id
WHERE old.cst_id IS NULL OR cur.cst_id IS NULL OR cur.c <> old.c"""

CUSTOMER_CHANGES_BY_LOAD_SQL = f"""WITH {CUSTOMER_HISTORY_CTE}
SELECT _load_date, customer_id,
       list_filter([CASE WHEN first_name IS DISTINCT FROM p1 THEN 'first_name' END,
                    CASE WHEN last_name IS DISTINCT FROM p2 THEN 'last_name' END,
                    CASE WHEN marital_status IS DISTINCT FROM p3 THEN 'marital_status' END], lambda x: x IS NOT NULL) AS changed
FROM cust_flag
WHERE k > 1 AND (first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2 OR marital_status IS DISTINCT FROM p3)"""

NEW_CUSTOMERS_BY_LOAD_SQL = """
WITH per AS (SELECT cst_id, _load_date, max(cst_create_date) AS d FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY 1, 2),
first AS (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY _load_date) AS k FROM per)
SELECT _load_date, cst_id AS customer_id, d AS first_seen_create_date FROM first WHERE k = 1"""

ORDER_DATE_REPAIRS_SQL = """
SELECT _load_date,
       CASE WHEN sls_order_dt IS NULL THEN 'null' WHEN sls_order_dt = 0 THEN 'zero' WHEN sls_order_dt < 0 THEN 'negative'
            WHEN length(CAST(sls_order_dt AS VARCHAR)) < 8 THEN 'short' ELSE 'long' END AS kind,
       count(*) AS lines, count(*) FILTER (WHERE sls_ship_dt IS NULL) AS unrepairable
FROM crm_sales_details
WHERE sls_order_dt IS NULL OR NOT regexp_full_match(CAST(sls_order_dt AS VARCHAR), '[0-9]{8}')
GROUP BY 1, 2"""

SALES_AMOUNT_CHECKS_SQL = """
WITH g AS (SELECT _load_date, abs(CAST(sls_sales AS DECIMAL(38,4)) - CAST(sls_quantity AS DECIMAL(38,4)) * sls_price) AS gap,
                  sls_sales, sls_price, sls_quantity FROM crm_sales_details),
i AS (SELECT _load_date, gap,
             CASE WHEN sls_sales IS NULL THEN 'missing_amount' WHEN sls_price IS NULL THEN 'missing_price'
                  WHEN sls_price < 0 THEN 'negative_price' WHEN sls_quantity IS NULL OR sls_quantity <= 0 THEN 'zero_quantity'
                  WHEN gap > 0.5 THEN 'mismatch' END AS issue FROM g)
SELECT _load_date, issue, count(*) AS lines,
       CAST(sum(CASE WHEN issue = 'mismatch' THEN gap END) AS DECIMAL(38,4)) AS gap
FROM i WHERE issue IS NOT NULL GROUP BY 1, 2"""

SALES_LINES_LOST_SQL = """
WITH o AS (SELECT _load_date, sls_ord_num, count(*) AS n, sum(sls_sales) AS amt FROM crm_sales_details GROUP BY 1, 2)
SELECT _load_date, CAST(sum(n) AS BIGINT) AS raw_lines, count(*) AS kept_rows, CAST(sum(n) - count(*) AS BIGINT) AS lost_lines,
       CAST(sum(amt) AS BIGINT) AS raw_amount, count(*) FILTER (WHERE sls_ord_num IS NOT NULL AND n >= 2) AS multi_line_orders
FROM o GROUP BY 1"""

_SALES_ROW_TEXT = " || chr(1) || ".join(
    f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in BRONZE["crm_sales_details"].names if c != "_load_date"
)
RESENT_ORDERS_SQL = f"""
WITH per AS (SELECT sls_ord_num, _load_date, string_agg(DISTINCT {_SALES_ROW_TEXT}, chr(2) ORDER BY {_SALES_ROW_TEXT}) AS c
             FROM crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY 1, 2)
SELECT sls_ord_num, list_sort(list(_load_date)) AS loads, count(DISTINCT c) = 1 AS identical
FROM per GROUP BY 1 HAVING count(*) >= 2"""

LATE_ARRIVING_ORDERS_SQL = f"""
WITH {sales_lines_cte('lines', 'crm_sales_details')},
l AS (SELECT * FROM lines WHERE sales_id IS NOT NULL),
f AS (SELECT sales_id, min(source_load_date) AS first FROM l GROUP BY 1),
o AS (SELECT l.sales_id, f.first, min(l.order_date) AS order_day, count(*) AS n
      FROM l JOIN f ON l.sales_id = f.sales_id AND l.source_load_date = f.first GROUP BY 1, 2),
loads AS (SELECT DISTINCT _load_date FROM crm_sales_details),
d AS (SELECT o.*, (SELECT min(_load_date) FROM loads WHERE _load_date > o.order_day) AS due_load FROM o WHERE order_day IS NOT NULL)
SELECT first AS _load_date, count(*) AS late_orders, CAST(sum(n) AS BIGINT) AS late_lines,
       CAST(max(datediff('day', due_load, first)) AS INTEGER) AS max_days_late
FROM d WHERE due_load IS NOT NULL AND first > due_load GROUP BY 1"""

ERP_ID_CONFORMANCE_SQL = """
WITH crm AS (SELECT DISTINCT cst_id, _load_date FROM crm_cust_info WHERE cst_id IS NOT NULL),
e AS (SELECT 'erp_cust_az12' AS table_name, _load_date,
             CASE WHEN regexp_full_match(substr(cid, 9), '[0-9]+') THEN TRY_CAST(substr(cid, 9) AS BIGINT) END AS pid
      FROM erp_cust_az12
      UNION ALL
      SELECT 'erp_loc_a101', _load_date,
             CASE WHEN regexp_full_match(substr(cid, 7), '[0-9]+') THEN TRY_CAST(substr(cid, 7) AS BIGINT) END
      FROM erp_loc_a101)
SELECT e.table_name, e._load_date, count(*) AS rows, count(*) FILTER (WHERE pid IS NULL) AS unparsable,
       count(*) FILTER (WHERE crm.cst_id IS NOT NULL) AS matched,
       count(*) FILTER (WHERE pid IS NOT NULL AND crm.cst_id IS NULL) AS unmatched, count(DISTINCT pid) AS distinct_ids
FROM e LEFT JOIN crm ON e.pid = crm.cst_id AND e._load_date = crm._load_date GROUP BY 1, 2"""

COUNTRY_STANDARDIZATION_SQL = f"""
SELECT cntry AS raw_country, {country_sql('cntry')} AS country, count(*) AS rows FROM erp_loc_a101 GROUP BY cntry"""

BIRTH_DATE_ANOMALIES_SQL = """
WITH i AS (SELECT _load_date, cid, CASE WHEN bdate IS NULL THEN 'missing' WHEN bdate > _load_date THEN 'future'
                                       WHEN bdate < _load_date - INTERVAL 100 YEAR THEN 'too_old' END AS issue
           FROM erp_cust_az12)
SELECT _load_date, issue, count(*) AS rows, count(DISTINCT cid) AS distinct_ids FROM i WHERE issue IS NOT NULL GROUP BY 1, 2"""

PRODUCT_CATEGORY_COVERAGE_SQL = """
WITH p AS (SELECT _load_date, substr(prd_key, 1, 5) AS product_category, count(DISTINCT prd_key) AS products
           FROM crm_prd_info WHERE prd_key IS NOT NULL GROUP BY 1, 2)
SELECT p._load_date, p.product_category, p.products,
       EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c WHERE c._load_date = p._load_date AND c.id = p.product_category) AS matched
FROM p"""

PRODUCT_VERSION_ANOMALIES_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM crm_prd_info WHERE prd_key IS NOT NULL),
iv AS (SELECT * FROM r WHERE prd_start_dt IS NOT NULL AND (prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt)),
issues AS (
  SELECT rid, _load_date, prd_key, 'end_before_start' AS issue FROM r WHERE prd_end_dt < prd_start_dt
  UNION ALL SELECT rid, _load_date, prd_key, 'future_end' FROM r WHERE prd_end_dt > _load_date
  UNION ALL SELECT x.rid, x._load_date, x.prd_key, 'overlap' FROM iv x WHERE EXISTS (
      SELECT 1 FROM iv y WHERE y._load_date = x._load_date AND y.prd_key = x.prd_key AND y.rid <> x.rid
        AND (x.prd_id IS NULL OR y.prd_id IS NULL OR x.prd_id <> y.prd_id)
        AND (y.prd_end_dt IS NULL OR x.prd_start_dt <= y.prd_end_dt)
        AND (x.prd_end_dt IS NULL OR y.prd_start_dt <= x.prd_end_dt))
  UNION ALL SELECT rid, _load_date, prd_key, 'duplicate_open' FROM (
      SELECT *, count(*) OVER (PARTITION BY _load_date, prd_id) AS n FROM r WHERE prd_end_dt IS NULL AND prd_id IS NOT NULL)
    WHERE n > 1)
SELECT _load_date, prd_key, issue, count(*) AS rows FROM issues GROUP BY 1, 2, 3"""

ORPHAN_SALES_CUSTOMERS_SQL = f"""WITH {STAR_SCHEMA_CTES}
SELECT customer_id, count(*) AS lines, count(DISTINCT sales_id) AS orders, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue
FROM fact_lines WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
GROUP BY 1"""

ORPHAN_SALES_PRODUCTS_SQL = f"""WITH {STAR_SCHEMA_CTES}
SELECT product_key, count(*) AS lines, count(DISTINCT sales_id) AS orders, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue
FROM fact_lines WHERE product_key IS NOT NULL
  AND product_key NOT IN (SELECT substr(prd_key, 7) FROM crm_prd_info WHERE prd_key IS NOT NULL)
GROUP BY 1"""

HISTORY_INTEGRITY_CHECK_SQL = f"""WITH {STAR_SCHEMA_CTES},
h AS (SELECT 'customer' AS table_name, customer_id, valid_from, valid_to, is_current FROM customer_hist
      UNION ALL SELECT 'customer_location', customer_id, valid_from, valid_to, is_current FROM location_hist),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY table_name, customer_id ORDER BY valid_from, valid_to) AS nxt,
             count(*) FILTER (WHERE is_current) OVER (PARTITION BY table_name, customer_id) AS currents,
             count(*) OVER (PARTITION BY table_name, customer_id, valid_from) AS same_from FROM h)
SELECT DISTINCT table_name, customer_id, 'violation' AS rule FROM v
WHERE currents <> 1 OR (is_current AND valid_to <> DATE '9999-12-31') OR (NOT is_current AND nxt IS NULL)
   OR (NOT is_current AND nxt IS NOT NULL AND valid_to <> nxt) OR valid_to < valid_from OR same_from > 1"""

SALES_RECONCILIATION_BY_LOAD_SQL = f"""WITH {STAR_SCHEMA_CTES},
silver_sales AS ({SILVER_SALES_SQL}),
d AS (SELECT _load_date, count(*) AS raw_lines, CAST(sum(sls_sales) AS DECIMAL(28,4)) AS raw_amount,
             count(*) FILTER (WHERE sls_ord_num IS NOT NULL AND _load_date < latest) AS superseded_lines
      FROM (SELECT *, max(_load_date) OVER (PARTITION BY sls_ord_num) AS latest FROM crm_sales_details) GROUP BY 1),
k AS (SELECT source_load_date AS _load_date, count(*) AS silver_rows,
             CAST(sum(sales_amount) AS DECIMAL(28,4)) AS silver_amount FROM silver_sales GROUP BY 1),
f AS (SELECT source_load_date AS _load_date, count(*) AS fact_lines,
             CAST(sum(sales_amount) AS DECIMAL(28,4)) AS fact_amount FROM fact_lines GROUP BY 1)
SELECT d._load_date, d.raw_lines, d.raw_amount, k.silver_rows, k.silver_amount, coalesce(f.fact_lines, 0) AS fact_lines,
       f.fact_amount, d.superseded_lines
FROM d LEFT JOIN k ON d._load_date = k._load_date LEFT JOIN f ON d._load_date = f._load_date"""
