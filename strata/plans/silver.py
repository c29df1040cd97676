"""Silver layer: cleaned, deduplicated and versioned forms of the six extracts.

The ``clean_*`` functions turn raw extract rows (one or many loads) into the rows a
silver table receives from them; the ``*_history``/``*_rows`` builders apply every
load at once. Loads are independent for the four append tables, so all loads are
cleaned in one job partitioned by load date; the two history tables use
``scd2_build``. Surrogate keys are added by the writer.

Builders clean rows and never judge them. ``broken_loads`` tells which loads break a rule of a
silver table; the warehouse runs keep those out of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    int_to_date,
    marital_status,
    product_line,
    repair_order_date,
    split_key_category,
    split_key_sales,
    standardize_country,
    standardize_gender,
    trim_spaces,
)
from strata.functions.dates import bad_sales_date
from strata.functions.keys import ERP_DETAIL_ID_START, ERP_LOCATION_ID_START, parsed_id
from strata.operators.dedup import drop_null_keys, keep_open_records, pick_one
from strata.operators.history import scd2_build
from strata.operators.quality import length_over
from strata.schemas import KEY_LIMIT, MONEY

CUSTOMER_TRACKED = ["first_name", "last_name", "marital_status"]
LOCATION_TRACKED = ["country"]

CUSTOMER_VERSION_COLS = ["customer_id", "customer_key", "first_name", "last_name", "marital_status", "gender"]
LOCATION_VERSION_COLS = ["customer_id", "country"]


# --- customers -------------------------------------------------------------------------

def customer_rows(raw: DataFrame) -> DataFrame:
    """One cleaned row per customer id and load: NULL ids dropped, the newest-created row kept."""
    rows = drop_null_keys(raw, ["cst_id"])
    rows = pick_one(rows, ["cst_id", "_load_date"], [F.col("cst_create_date").desc_nulls_last()])
    return rows.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        trim_spaces("cst_firstname").alias("first_name"),
        trim_spaces("cst_lastname").alias("last_name"),
        marital_status("cst_marital_status").alias("marital_status"),
        standardize_gender("cst_gndr").alias("gender"),
        "_load_date",
        F.col("cst_create_date"),
    )


def customer_history(raw: DataFrame) -> DataFrame:
    """Type 2 history of CRM customers over every load, without surrogate keys."""
    return scd2_build(customer_rows(raw).drop("cst_create_date"), ["customer_id"], CUSTOMER_TRACKED)


# --- customer locations ----------------------------------------------------------------

def location_rows(raw: DataFrame) -> DataFrame:
    """One cleaned row per conformed customer id and load: both spellings of an id merge.

    Rows whose id is not digits are left out.
    """
    rows = raw.withColumn("customer_id", parsed_id("cid", ERP_LOCATION_ID_START)).filter(F.col("customer_id").isNotNull())
    rows = pick_one(rows, ["customer_id", "_load_date"])
    return rows.select("customer_id", standardize_country("cntry").alias("country"), "_load_date")


def location_history(raw: DataFrame) -> DataFrame:
    """Type 2 history of customer countries over every load, without surrogate keys."""
    return scd2_build(location_rows(raw), ["customer_id"], LOCATION_TRACKED)


# --- products --------------------------------------------------------------------------

def product_rows(raw: DataFrame) -> DataFrame:
    """Open product versions, one per product id and load, split and decoded.

    Open rows are filtered before deduplicating; swapping the two changes the result.
    """
    rows = pick_one(keep_open_records(raw, "prd_end_dt"), ["prd_id", "_load_date"])
    return rows.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        split_key_category("prd_key").alias("product_category"),
        split_key_sales("prd_key").alias("product_sales_key"),
        F.col("prd_nm").alias("product_name"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast(MONEY).alias("product_cost"),
        product_line("prd_line").alias("product_line"),
        F.col("_load_date").alias("source_load_date"),
    )


def product_cost_history(raw: DataFrame) -> DataFrame:
    """Type 2 history of cost and line per product sales key, over every load.

    Of a key's open rows in one load the latest started counts, then the dearest, then the first line.
    """
    rows = keep_open_records(raw, "prd_end_dt").filter(F.col("prd_key").isNotNull()).select(
        split_key_sales("prd_key").alias("product_sales_key"), F.coalesce(F.col("prd_cost"), F.lit(0)).cast(MONEY).alias("product_cost"),
        product_line("prd_line").alias("product_line"), "prd_start_dt", "_load_date")
    rows = pick_one(rows, ["product_sales_key", "_load_date"],
                    [F.col("prd_start_dt").desc_nulls_last(), F.col("product_cost").desc(), F.col("product_line")]).drop("prd_start_dt")
    return scd2_build(rows, ["product_sales_key"], ["product_cost", "product_line"]).drop("source_load_date")


# --- sales -----------------------------------------------------------------------------

def sales_lines(raw: DataFrame) -> DataFrame:
    """Every sales line cleaned: dates parsed, order date repaired, price defaulted.

    A date that is neither real nor repaired fails the job.

    The ship date is computed in its own projection and referenced by the order-date
    repair, so the parse is generated once; inlined twice, the generated method grows
    too large for the JVM to compile and the stage runs several times slower.
    """
    parsed = raw.select(
        F.col("sls_ord_num").alias("sales_id"),
        F.col("sls_prd_key").alias("product_key"),
        F.col("sls_cust_id").cast("bigint").alias("customer_id"),
        "sls_order_dt",
        int_to_date("sls_ship_dt", "ship date").alias("ship_date"),
        int_to_date("sls_due_dt", "due date").alias("due_date"),
        F.col("sls_sales").cast(MONEY).alias("sales_amount"),
        F.col("sls_quantity").cast("int").alias("quantity"),
        F.coalesce(F.col("sls_price"), F.lit(0)).cast(MONEY).alias("price"),
        F.col("_load_date").alias("source_load_date"),
    )
    return parsed.select(
        "sales_id", "product_key", "customer_id",
        repair_order_date("sls_order_dt", F.col("ship_date")).alias("order_date"),
        "ship_date", "due_date", "sales_amount", "quantity", "price", "source_load_date",
    )


def sales_one_line_per_order(raw: DataFrame) -> DataFrame:
    """One cleaned line per order number and load (NULL order numbers form one group).

    Lines with a date that is not real are left out; ``broken_loads`` names their loads.
    """
    real = raw.filter(~bad_sales_date("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    return pick_one(sales_lines(real), ["sales_id", "source_load_date"])


# --- ERP customer details and categories -----------------------------------------------

def customer_detail_rows(raw: DataFrame) -> DataFrame:
    """Every ERP detail row with the id conformed to the CRM id (NULL if it has no digits) and gender standardized."""
    return raw.select(
        parsed_id("cid", ERP_DETAIL_ID_START).alias("customer_id"),
        F.col("bdate").alias("birth_date"),
        standardize_gender("gen").alias("gender"),
        F.col("_load_date").alias("source_load_date"),
    )


def category_rows(raw: DataFrame) -> DataFrame:
    """Every ERP category row under silver names, values untouched."""
    return raw.select(
        F.col("id").alias("category_id"),
        F.col("cat").alias("category_name"),
        F.col("subcat").alias("sub_category"),
        F.col("maintenance").alias("maintenance_required"),
        F.col("_load_date").alias("source_load_date"),
    )


# --- rules -----------------------------------------------------------------------------

def broken_loads(table: str, raw: DataFrame, rows: DataFrame) -> dict[dt.date, str]:
    """The loads that silver table ``table`` must not take, each with the rule it breaks.

    ``raw`` holds the extract's rows and ``rows`` the silver rows built from them. Only the columns
    that a rule is about are read.
    """
    load = "source_load_date"
    if table == "customer":
        load, rules = "valid_from", {"customer version without customer_key": F.col("customer_key").isNull()}
    elif table == "customer_location":
        rows, load = raw, "_load_date"
        rules = {"location id without a number": F.col("cid").isNotNull() & parsed_id("cid", ERP_LOCATION_ID_START).isNull()}
    elif table == "products":
        rules = {"open product version without product id": F.col("product_id").isNull(),
                 f"product number longer than {KEY_LIMIT} characters": length_over("product_number", KEY_LIMIT)}
    elif table == "sales":
        rows, load = raw, "_load_date"
        rules = {"sales date that is not real": bad_sales_date("sls_order_dt", "sls_ship_dt", "sls_due_dt")}
    elif table == "customer_details":
        rules = {"customer detail without a customer id": F.col("customer_id").isNull()}
    else:
        rules = {f"category id longer than {KEY_LIMIT} characters": length_over("category_id", KEY_LIMIT)}
    broken = F.coalesce(*(F.when(rule, F.lit(name)) for name, rule in rules.items()))
    found = rows.select(F.col(load).alias("load"), broken.alias("rule")).where("rule IS NOT NULL")
    return {r["load"]: r["rule"] for r in found.groupBy("load").agg(F.min("rule").alias("rule")).collect()}


# --- reference SQL (DuckDB) --------------------------------------------------------------
# Independent formulations of the silver tables for tests, over views named after the
# extracts. History is written with LAG over all loads (a version opens where the
# tracked values change) and LEAD for the end of each version.

def title_case_sql(x: str) -> str:
    """DuckDB expression: title case of ``x`` by runs of letters or digits."""
    return (
        "array_to_string(list_transform(regexp_extract_all(" + x
        + r", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


def gender_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN {t} = 'F' THEN 'Female' WHEN {t} = 'M' THEN 'Male' ELSE nullif({title_case_sql(t)}, '') END"


def country_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN upper({t}) IN ('US', 'USA') THEN 'United States' WHEN upper({t}) = 'DE' THEN 'Germany' "
        f"ELSE nullif({title_case_sql(t)}, '') END"
    )


def marital_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN {t} = 'S' THEN 'Single' WHEN {t} = 'M' THEN 'Married' ELSE 'Unknown' END"


def product_line_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN {t} = 'R' THEN 'Road' WHEN {t} = 'M' THEN 'Mountain' WHEN {t} = 'S' THEN 'Sport' "
        f"WHEN {t} = 'T' THEN 'Touring' ELSE 'Unknown product line' END"
    )


def int_date_sql(x: str) -> str:
    return f"strptime(CAST({x} AS VARCHAR), '%Y%m%d')::DATE"


CUSTOMER_HISTORY_CTE = f"""
cust_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id, _load_date
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
               cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1
),
cust_clean AS (
  SELECT cst_id AS customer_id, cst_key AS customer_key, trim(cst_firstname, ' ') AS first_name,
         trim(cst_lastname, ' ') AS last_name, {marital_sql('cst_marital_status')} AS marital_status,
         {gender_sql('cst_gndr')} AS gender, _load_date
  FROM cust_pick
),
cust_flag AS (
  SELECT *, row_number() OVER w AS k,
         lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(marital_status) OVER w AS p3
  FROM cust_clean WINDOW w AS (PARTITION BY customer_id ORDER BY _load_date)
),
customer_hist AS (
  SELECT customer_id, customer_key, first_name, last_name, marital_status, gender,
         _load_date AS valid_from,
         coalesce(lead(_load_date) OVER (PARTITION BY customer_id ORDER BY _load_date), DATE '9999-12-31') AS valid_to,
         lead(_load_date) OVER (PARTITION BY customer_id ORDER BY _load_date) IS NULL AS is_current,
         _load_date AS source_load_date
  FROM cust_flag
  WHERE k = 1 OR p1 IS DISTINCT FROM first_name OR p2 IS DISTINCT FROM last_name OR p3 IS DISTINCT FROM marital_status
)"""

LOCATION_HISTORY_CTE = f"""
loc_ids AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(substr(cid, 7), '[0-9]+') THEN TRY_CAST(substr(cid, 7) AS BIGINT) END
                        AS customer_id FROM erp_loc_a101 WHERE cid IS NOT NULL) WHERE customer_id IS NOT NULL
),
loc_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, _load_date
      ORDER BY cid ASC NULLS LAST, cntry ASC NULLS LAST) AS rn FROM loc_ids) WHERE rn = 1
),
loc_clean AS (SELECT customer_id, {country_sql('cntry')} AS country, _load_date FROM loc_pick),
loc_flag AS (
  SELECT *, row_number() OVER w AS k, lag(country) OVER w AS p1
  FROM loc_clean WINDOW w AS (PARTITION BY customer_id ORDER BY _load_date)
),
location_hist AS (
  SELECT customer_id, country, _load_date AS valid_from,
         coalesce(lead(_load_date) OVER (PARTITION BY customer_id ORDER BY _load_date), DATE '9999-12-31') AS valid_to,
         lead(_load_date) OVER (PARTITION BY customer_id ORDER BY _load_date) IS NULL AS is_current,
         _load_date AS source_load_date
  FROM loc_flag WHERE k = 1 OR p1 IS DISTINCT FROM country
)"""

PRODUCT_ROWS_CTE = f"""
prod_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_id, _load_date
      ORDER BY prd_key ASC NULLS LAST, prd_nm ASC NULLS LAST, prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST,
               prd_start_dt ASC NULLS LAST, prd_end_dt ASC NULLS LAST) AS rn
    FROM crm_prd_info WHERE prd_end_dt IS NULL) WHERE rn = 1
),
product_rows AS (
  SELECT prd_id AS product_id, prd_key AS product_number, substr(prd_key, 1, 5) AS product_category,
         substr(prd_key, 7) AS product_sales_key, prd_nm AS product_name,
         CAST(coalesce(prd_cost, 0) AS DECIMAL(18,4)) AS product_cost,
         {product_line_sql('prd_line')} AS product_line, _load_date AS source_load_date
  FROM prod_pick
)"""

SALES_LINES_CTE_TEMPLATE = """
{name} AS (
  SELECT sls_ord_num AS sales_id, sls_prd_key AS product_key, CAST(sls_cust_id AS BIGINT) AS customer_id,
         CASE WHEN regexp_full_match(CAST(sls_order_dt AS VARCHAR), '[0-9]{{8}}') THEN {order}
              ELSE CAST({ship} - INTERVAL 7 DAY AS DATE) END AS order_date,
         {ship} AS ship_date, {due} AS due_date,
         CAST(sls_sales AS DECIMAL(18,4)) AS sales_amount, CAST(sls_quantity AS INTEGER) AS quantity,
         CAST(coalesce(sls_price, 0) AS DECIMAL(18,4)) AS price, _load_date AS source_load_date
  FROM {source}
)"""


def sales_lines_cte(name: str, source: str) -> str:
    return SALES_LINES_CTE_TEMPLATE.format(
        name=name, source=source, order=int_date_sql("sls_order_dt"), ship=int_date_sql("sls_ship_dt"),
        due=int_date_sql("sls_due_dt"),
    )


SILVER_CUSTOMER_SQL = f"WITH {CUSTOMER_HISTORY_CTE} SELECT * FROM customer_hist"
SILVER_CUSTOMER_LOCATION_SQL = f"WITH {LOCATION_HISTORY_CTE} SELECT * FROM location_hist"
SILVER_PRODUCTS_HISTORY_SQL = f"""WITH picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, _load_date
      ORDER BY prd_start_dt DESC NULLS LAST, cost DESC, line) AS rn FROM (
    SELECT substr(prd_key, 7) AS key, CAST(coalesce(prd_cost, 0) AS DECIMAL(18,4)) AS cost, {product_line_sql('prd_line')} AS line,
           prd_start_dt, _load_date FROM crm_prd_info WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL)) WHERE rn = 1),
flagged AS (SELECT *, lag(cost) OVER w AS cost_before, lag(line) OVER w AS line_before FROM picked WINDOW w AS (PARTITION BY key ORDER BY _load_date)),
opened AS (SELECT *, lead(_load_date) OVER (PARTITION BY key ORDER BY _load_date) AS until FROM flagged
           WHERE cost IS DISTINCT FROM cost_before OR line IS DISTINCT FROM line_before)
SELECT key AS product_sales_key, cost AS product_cost, line AS product_line, _load_date AS valid_from,
       coalesce(until, DATE '9999-12-31') AS valid_to, until IS NULL AS is_current FROM opened"""
SILVER_PRODUCTS_SQL = f"WITH {PRODUCT_ROWS_CTE} SELECT * FROM product_rows"
SILVER_SALES_LINES_SQL = f"WITH {sales_lines_cte('sales_lines', 'crm_sales_details')} SELECT * FROM sales_lines"
SILVER_SALES_SQL = f"""WITH {sales_lines_cte('sales_lines', 'crm_sales_details')}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_id, source_load_date
    ORDER BY product_key ASC NULLS LAST, customer_id ASC NULLS LAST, order_date ASC NULLS LAST,
             ship_date ASC NULLS LAST, due_date ASC NULLS LAST, sales_amount ASC NULLS LAST,
             quantity ASC NULLS LAST, price ASC NULLS LAST) AS rn
  FROM sales_lines) WHERE rn = 1"""
SILVER_CUSTOMER_DETAILS_SQL = f"""
SELECT CASE WHEN regexp_full_match(substr(cid, 9), '[0-9]+') THEN TRY_CAST(substr(cid, 9) AS BIGINT) END AS customer_id,
       bdate AS birth_date, {gender_sql('gen')} AS gender,
       _load_date AS source_load_date
FROM erp_cust_az12"""
SILVER_CATEGORY_SQL = """
SELECT id AS category_id, cat AS category_name, subcat AS sub_category, maintenance AS maintenance_required,
       _load_date AS source_load_date
FROM erp_px_cat_g1v2"""
