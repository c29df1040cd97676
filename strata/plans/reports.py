"""Gold reports over the star schema: rankings, rollups, cohorts, trends and
point-in-time views.

Reports aggregate first and apply windows to the aggregated rows (one per month,
year or category), so no window sorts order lines. Rankings that need every
customer's exact position use ``exact_positions`` rather than a window over one
partition; top-k filters use ``rank() <= k``, which Spark limits per partition
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.asof import as_of_join, in_force_join
from strata.operators.ranking import exact_positions, rank_desc_topk, value_positions
from strata.plans.gold import REFERENCE_DATE, REVENUE, STAR_SCHEMA_CTES, Gold, month_of, with_trend

AS_OF_DATE = dt.date(2023, 3, 31)
INACTIVE_WINDOW_DAYS = 365


def _rev(c: str = "sales_amount") -> Column:
    return F.sum(c).cast(REVENUE)


def _with_category(fact: DataFrame, dim_product: DataFrame, cols=("category_name",)) -> DataFrame:
    p = dim_product.select(F.col("product_sales_key").alias("_psk"), *cols)
    return fact.join(p, fact["product_key"] == p["_psk"], "left").drop("_psk")


def _with_customer(fact: DataFrame, dim_customer: DataFrame, cols=("country",)) -> DataFrame:
    c = dim_customer.select(F.col("customer_id").alias("_cid"), *cols)
    return fact.join(c, fact["customer_id"] == c["_cid"], "left").drop("_cid")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


# --- rankings ------------------------------------------------------------------------------

def top_customers_by_revenue(g: Gold, k: int = 10) -> DataFrame:
    per = (
        g.lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_rev().alias("revenue"), F.countDistinct("sales_id").alias("orders"))
        .filter(F.col("revenue").isNotNull())
    )
    return rank_desc_topk(per, "revenue", k).select(F.col("rank").cast("int"), "customer_id", "revenue", "orders")


def top_products_per_category(g: Gold, k: int = 5) -> DataFrame:
    lines = _with_category(g.lines.filter(F.col("product_key").isNotNull()), g.dim_product)
    per = (
        lines.groupBy("category_name", "product_key")
        .agg(_rev().alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
        .filter(F.col("revenue").isNotNull())
    )
    return rank_desc_topk(per, "revenue", k, ["category_name"]).select(
        "category_name", F.col("rank").cast("int"), "product_key", "revenue", "units"
    )


def category_revenue_share(g: Gold) -> DataFrame:
    lines = _with_category(_dated(g.lines), g.dim_product)
    per = lines.groupBy(F.year("order_date").alias("order_year"), "category_name").agg(_rev().alias("revenue"))
    yw = Window.partitionBy("order_year")
    return per.select(
        "order_year", "category_name", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.sum("revenue").over(yw).cast("double")).alias("share"),
        F.rank().over(yw.orderBy(F.col("revenue").desc_nulls_last())).cast("int").alias("rank"),
    )


def customer_rfm_scores(g: Gold, reference_date=REFERENCE_DATE) -> DataFrame:
    beh = g.customer_behavior(reference_date).filter(
        F.col("revenue").isNotNull() & F.col("last_order").isNotNull()
    ).select("customer_id", F.col("days_since_last").alias("days"), "orders", "revenue").checkpoint()
    n = F.col("_group_n")

    def score(df: DataFrame, value: str, name: str, greater: bool) -> DataFrame:
        pos = exact_positions(df, value)
        worse = (n - F.col("_below") - F.col("_equal")) if greater else F.col("_below")
        return pos.select(
            "customer_id", (F.lit(1) + F.floor(F.lit(5) * worse / n)).cast("int").alias(name)
        )

    r = score(beh.select("customer_id", "days"), "days", "r_score", True)
    f = score(beh.select("customer_id", "orders"), "orders", "f_score", False)
    m = score(beh.select("customer_id", "revenue"), "revenue", "m_score", False)
    out = beh.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
    return out.select(
        "customer_id", "days", "orders", "revenue", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias("rfm"),
    )


# --- rollups and cubes -----------------------------------------------------------------------

def revenue_rollup_category(g: Gold) -> DataFrame:
    lines = _with_category(g.lines, g.dim_product, ("category_name", "sub_category"))
    agg = lines.rollup("category_name", "sub_category", "product_key").agg(
        _rev().alias("revenue"), F.countDistinct("sales_id").alias("orders"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return agg.select(level.cast("int").alias("level"), "category_name", "sub_category", "product_key", "revenue", "orders")


def revenue_cube_country_category_year(g: Gold) -> DataFrame:
    lines = _with_customer(_with_category(_dated(g.lines), g.dim_product), g.dim_customer)
    # A cube copies its input once per subset of the dimensions, so it gets the finest totals instead of the lines.
    finest = lines.groupBy(F.year("order_date").alias("order_year"), "country", "category_name").agg(
        F.sum("sales_amount").alias("amount"), F.count("*").alias("n"))
    agg = finest.cube("order_year", "country", "category_name").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("amount").cast(REVENUE).alias("revenue"), F.sum("n").alias("lines")
    )
    return agg.select("grouping_id", "order_year", "country", "category_name", "revenue", "lines")


# --- customers over time ---------------------------------------------------------------------

def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month."""
    cm = (
        fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_of("order_date").alias("month"))
        .distinct()
    )
    return cm.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def cohort_retention(g: Gold) -> DataFrame:
    cm = _customer_months(g.lines)
    per = cm.groupBy(F.col("first_month").alias("cohort"),
                     F.months_between("month", "first_month").cast("int").alias("month_offset")).agg(
        F.count("*").alias("active_customers")
    )
    size = per.filter(F.col("month_offset") == 0).select("cohort", F.col("active_customers").alias("cohort_size"))
    return per.join(size, "cohort").select(
        "cohort", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def repeat_purchase_rate(g: Gold) -> DataFrame:
    cm = _customer_months(g.lines)
    per = cm.groupBy("month").agg(
        F.count("*").alias("customers"), F.count_if(F.col("month") > F.col("first_month")).alias("returning")
    )
    return per.select(
        "month", "customers", "returning", (F.col("customers") - F.col("returning")).alias("new_customers"),
        (F.col("returning") / F.col("customers")).cast("double").alias("repeat_rate"),
    )


def inactive_customers(g: Gold, reference_date=REFERENCE_DATE, window_days: int = INACTIVE_WINDOW_DAYS) -> DataFrame:
    d = F.lit(reference_date).cast("date")
    last = g.lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order")
    )
    cust = g.dim_customer.select("customer_id", "country").join(last, "customer_id", "left")
    return cust.filter(F.col("last_order").isNull() | (F.col("last_order") < F.date_sub(d, window_days))).select(
        "customer_id", "last_order", F.datediff(d, "last_order").cast("int").alias("days_since_last"),
        F.col("last_order").isNull().alias("never_ordered"), "country",
    )


def customer_360(g: Gold, reference_date=REFERENCE_DATE) -> DataFrame:
    beh = g.customer_behavior(reference_date).select("customer_id", "orders", "revenue", "last_order")
    rfm = customer_rfm_scores(g, reference_date).select("customer_id", "rfm")
    lines = _with_category(g.lines.filter(F.col("customer_id").isNotNull() & F.col("sales_amount").isNotNull()),
                           g.dim_product)
    cat = lines.filter(F.col("category_name").isNotNull()).groupBy("customer_id", "category_name").agg(
        F.sum("sales_amount").alias("_rev")
    )
    fav = cat.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("_rev").desc(), F.col("category_name")))
    ).filter("_rn = 1").select("customer_id", F.col("category_name").alias("favourite_category"))
    out = (
        g.dim_customer.select("customer_id", "first_name", "last_name", "gender", "country", "birth_date")
        .join(beh, "customer_id", "left").join(rfm, "customer_id", "left").join(fav, "customer_id", "left")
    )
    return out.select(
        "customer_id", "first_name", "last_name", "gender", "country", "birth_date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "revenue", "last_order", "rfm",
        "favourite_category",
    )


# --- shipping --------------------------------------------------------------------------------

def shipping_lead_times(g: Gold) -> DataFrame:
    orders = g.lines.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()).select(
        "sales_id", "order_date", "ship_date"
    ).distinct().withColumn("days", F.datediff("ship_date", "order_date"))
    return orders.groupBy(month_of("order_date").alias("month")).agg(
        F.count("*").alias("orders"), F.avg("days").cast("double").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"), F.max("days").cast("int").alias("max_days"),
        (F.count_if(F.col("days").between(0, 7)) / F.count("*")).cast("double").alias("within_week"),
    )


def late_shipments(g: Gold) -> DataFrame:
    lines = g.lines.filter(
        F.col("order_date").isNotNull() & F.col("ship_date").isNotNull() & F.col("due_date").isNotNull()
    )
    lines = lines.withColumn(
        "_late", F.max((F.col("ship_date") > F.col("due_date")).cast("int")).over(Window.partitionBy("sales_id")) == 1
    )
    per = lines.groupBy(month_of("order_date").alias("month")).agg(
        F.countDistinct("sales_id").alias("orders"),
        F.countDistinct(F.when(F.col("_late"), F.col("sales_id"))).alias("late_orders"),
        F.sum(F.when(F.col("_late"), F.col("sales_amount"))).cast(REVENUE).alias("late_revenue"),
    )
    return per.select("month", "orders", "late_orders",
                      (F.col("late_orders") / F.col("orders")).cast("double").alias("late_share"), "late_revenue")


# --- trends and growth -----------------------------------------------------------------------

def sales_trends_by_category(g: Gold) -> DataFrame:
    lines = _with_category(_dated(g.lines), g.dim_product)
    agg = lines.groupBy(month_of("order_date").alias("month"), "category_name").agg(
        _rev().alias("revenue"), F.countDistinct("sales_id").alias("orders")
    )
    return with_trend(agg, "month", ["category_name"]).select(
        "month", "category_name", "revenue", "orders", "running_revenue", "revenue_change"
    )


def yoy_growth_by_category(g: Gold) -> DataFrame:
    lines = _with_category(_dated(g.lines), g.dim_product)
    per = lines.groupBy(F.year("order_date").alias("order_year"), "category_name").agg(_rev().alias("revenue"))
    w = Window.partitionBy("category_name").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("revenue").over(w))
    out = per.withColumn("prev_revenue", prev.cast(REVENUE))
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue").cast("double") - F.col("prev_revenue").cast("double")) / F.col("prev_revenue").cast("double"),
    )
    return out.select("order_year", "category_name", "revenue", "prev_revenue", growth.alias("growth"))


def moving_average_daily_revenue(g: Gold) -> DataFrame:
    daily = _dated(g.lines).groupBy("order_date").agg(
        F.coalesce(_rev(), F.lit(0).cast(REVENUE)).alias("revenue")
    )
    day_no = F.unix_date("order_date")
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "order_date", "revenue",
        (F.sum("revenue").over(w).cast("double") / 7).alias("avg_7d"),
        F.count("*").over(w).cast("int").alias("days_with_sales_7d"),
    )


def sales_by_country_year(g: Gold) -> DataFrame:
    lines = _with_customer(_dated(g.lines), g.dim_customer)
    per = lines.groupBy(F.year("order_date").alias("order_year"), "country").agg(
        _rev().alias("revenue"), F.countDistinct("sales_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )
    yw = Window.partitionBy("order_year")
    return per.withColumn("share", F.try_divide(F.col("revenue").cast("double"), F.sum("revenue").over(yw).cast("double")))


def age_years(birth: Column, on: Column) -> Column:
    """Full years from ``birth`` to ``on``."""
    before_birthday = (F.month(on) < F.month(birth)) | ((F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return F.year(on) - F.year(birth) - before_birthday.cast("int")


def sales_by_age_band(g: Gold) -> DataFrame:
    lines = _with_customer(_dated(g.lines), g.dim_customer, ("birth_date",))
    age = age_years(F.col("birth_date"), F.col("order_date"))
    band = (
        F.when(F.col("birth_date").isNull() | (age < 0) | (age > 110), "unknown")
        .when(age < 25, "under 25").when(age < 35, "25-34").when(age < 45, "35-44")
        .when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65 and over")
    )
    return lines.groupBy(F.year("order_date").alias("order_year"), band.alias("age_band")).agg(
        _rev().alias("revenue"), F.countDistinct("sales_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )


def product_margin_by_month(g: Gold) -> DataFrame:
    raw = g.src.crm_prd_info.filter(
        F.col("prd_id").isNotNull() & F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()
    )
    w = Window.partitionBy("prd_id")
    latest = raw.withColumn("_l", F.max("_load_date").over(w)).filter(F.col("_l") == F.col("_load_date"))
    versions = latest.withColumn(
        "_rn", F.row_number().over(w.orderBy(*[F.col(c).asc_nulls_last() for c in ("prd_key", "prd_start_dt", "prd_end_dt", "prd_cost", "prd_nm", "prd_line")]))
    ).filter("_rn = 1").select(F.substr("prd_key", F.lit(7)).alias("_sk"), "prd_start_dt", "prd_end_dt", "prd_cost")
    lines = in_force_join(_dated(g.lines), versions, "product_key", "_sk", "order_date",
                          "prd_start_dt", "prd_end_dt", ["prd_cost"])
    cost = (F.col("quantity").cast("decimal(10,0)") * F.col("prd_cost"))
    lines = lines.withColumn("_cost", cost)
    return lines.groupBy(month_of("order_date").alias("month")).agg(
        _rev().alias("revenue"),
        F.count("_cost").alias("costed_lines"),
        F.sum("_cost").cast("decimal(38,4)").alias("cost"),
        F.sum(F.when(F.col("_cost").isNotNull(), F.col("sales_amount") - F.col("_cost"))).cast("decimal(38,4)").alias("margin"),
    )


def order_value_percentiles(g: Gold) -> DataFrame:
    orders = _dated(g.lines).groupBy("sales_id", month_of("order_date").alias("month")).agg(
        F.sum("sales_amount").cast(REVENUE).alias("value")
    ).filter(F.col("value").isNotNull()).select("month", "value")
    pos = value_positions(orders, "value", ["month"])
    upto = F.col("_below") + F.col("_equal")
    n = F.col("_group_n")

    def nearest_rank(num: int, den: int) -> Column:
        # ceil(num / den * n) in integer arithmetic, so no rounding can move the rank.
        need = F.expr(f"({num} * _group_n + {den - 1}) div {den}")
        return F.min(F.when(upto >= need, F.col("value")))

    return pos.groupBy("month").agg(
        F.first("_group_n").alias("orders"),
        nearest_rank(1, 2).cast(REVENUE).alias("p50"),
        nearest_rank(9, 10).cast(REVENUE).alias("p90"),
        F.max("value").cast(REVENUE).alias("max_value"),
    )


def basket_product_pairs(g: Gold, min_orders: int = 2) -> DataFrame:
    """Pairs of products in the same order. Products in fewer than ``min_orders`` baskets
    cannot be in a reported pair and are dropped before the self-join on the order."""
    items = g.lines.filter(F.col("product_key").isNotNull()).select("sales_id", "product_key").distinct()
    baskets = items.select("sales_id").distinct().count()
    per_product = items.groupBy("product_key").agg(F.count("*").alias("_n"))
    frequent = items.join(per_product.filter(F.col("_n") >= min_orders), "product_key")
    a = frequent.select("sales_id", F.col("product_key").alias("product_a"), F.col("_n").alias("_na"))
    b = frequent.select("sales_id", F.col("product_key").alias("product_b"))
    pairs = a.join(b, "sales_id").filter(F.col("product_a") < F.col("product_b"))
    agg = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"), F.first("_na").alias("_na"))
    return agg.filter(F.col("orders") >= min_orders).select(
        "product_a", "product_b", "orders",
        (F.col("orders") / F.lit(baskets)).cast("double").alias("support"),
        (F.col("orders") / F.col("_na")).cast("double").alias("confidence_ab"),
    )


# --- point in time -------------------------------------------------------------------------

def sales_customer_as_of(g: Gold) -> DataFrame:
    f = g.lines.select("sales_id", "product_key", "customer_id", "order_date", "sales_amount")
    return as_of_join(f, g.silver.customer, "customer_id", "customer_id", "order_date",
                      ["first_name", "last_name", "marital_status", "valid_from"])


def sales_by_marital_gender(g: Gold) -> DataFrame:
    f = _dated(g.lines).select("sales_id", "customer_id", "order_date", "sales_amount")
    lines = as_of_join(f, g.silver.customer, "customer_id", "customer_id", "order_date", ["marital_status", "gender"])
    return lines.groupBy(F.year("order_date").alias("order_year"), "marital_status", "gender").agg(
        _rev().alias("revenue"), F.countDistinct("customer_id").alias("customers")
    )


def sales_country_as_of(g: Gold) -> DataFrame:
    f = _dated(g.lines).select("sales_id", "customer_id", "order_date", "sales_amount")
    lines = as_of_join(f, g.silver.customer_location, "customer_id", "customer_id", "order_date", ["country"])
    return lines.groupBy(F.year("order_date").alias("order_year"), "country").agg(
        _rev().alias("revenue"), F.countDistinct("sales_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )


def customers_as_of(g: Gold, as_of=AS_OF_DATE) -> DataFrame:
    d = F.lit(as_of).cast("date")
    valid = (F.col("valid_from") <= d) & (d < F.col("valid_to"))
    cust = g.silver.customer.filter(valid).select(
        "customer_id", "first_name", "last_name", "marital_status", "gender", "valid_from"
    )
    loc = g.silver.customer_location.filter(valid).select("customer_id", "country")
    return cust.join(loc, "customer_id", "left")


def country_moves(g: Gold) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    v = g.silver.customer_location.select(
        "customer_id", "valid_from", "country", F.lag("country").over(w).alias("from_country"),
        F.lag("valid_from").over(w).alias("_prev"),
    ).filter(F.col("_prev").isNotNull())
    return v.groupBy(F.col("valid_from").alias("load_date"), "from_country", F.col("country").alias("to_country")).agg(
        F.count("*").alias("moves")
    )


def gender_conflicts(g: Gold) -> DataFrame:
    from strata.plans.gold import latest_details

    crm = g.silver.customer.filter("is_current").select("customer_id", F.col("gender").alias("crm_gender"))
    erp = latest_details(g.silver.customer_details).select("customer_id", F.col("gender").alias("erp_gender"))
    return crm.join(erp, "customer_id").filter(
        F.col("crm_gender").isNotNull() & F.col("erp_gender").isNotNull() & (F.col("crm_gender") != F.col("erp_gender"))
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------------
# Each report restated over the star-schema expressions, for tests.


_W = f"WITH {STAR_SCHEMA_CTES}"
_MONTH = "CAST(date_trunc('month', {}) AS DATE)"
_LINES_CAT = "lines AS (SELECT f.*, dp.category_name, dp.sub_category FROM fact_sales f LEFT JOIN dim_product dp ON f.product_key = dp.product_sales_key)"
_LINES_CUST = "clines AS (SELECT f.*, dc.country, dc.birth_date FROM fact_sales f LEFT JOIN dim_customer dc ON f.customer_id = dc.customer_id)"
_BEHAVIOR = """behavior AS (
  SELECT f.customer_id, count(DISTINCT f.sales_id) AS orders, CAST(sum(f.sales_amount) AS DECIMAL(28,4)) AS revenue,
         max(f.order_date) AS last_order, CAST(datediff('day', max(f.order_date), DATE '2024-06-30') AS INTEGER) AS days
  FROM fact_sales f WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id
)"""
_RFM = """rfm_base AS (SELECT * FROM behavior WHERE revenue IS NOT NULL AND last_order IS NOT NULL),
rfm AS (
  SELECT customer_id, days, orders, revenue,
         CAST(1 + floor(5 * (count(*) OVER () - count(*) OVER (ORDER BY days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / count(*) OVER ()) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY orders) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
  FROM rfm_base
)"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""{_W},
per AS (SELECT customer_id, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue, count(DISTINCT sales_id) AS orders
        FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM per)
SELECT rank, customer_id, revenue, orders FROM r WHERE rank <= 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_W}, {_LINES_CAT},
per AS (SELECT category_name, product_key, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue,
               CAST(sum(quantity) AS BIGINT) AS units
        FROM lines WHERE product_key IS NOT NULL GROUP BY category_name, product_key HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category_name ORDER BY revenue DESC) AS INTEGER) AS rank FROM per)
SELECT category_name, rank, product_key, revenue, units FROM r WHERE rank <= 5"""

REVENUE_ROLLUP_CATEGORY_SQL = f"""{_W}, {_LINES_CAT}
SELECT CAST(CASE grouping(category_name, sub_category, product_key) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       category_name, sub_category, product_key, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue,
       count(DISTINCT sales_id) AS orders
FROM lines GROUP BY ROLLUP (category_name, sub_category, product_key)"""

REVENUE_CUBE_COUNTRY_CATEGORY_YEAR_SQL = f"""{_W}, {_LINES_CAT},
l2 AS (SELECT l.*, CAST(year(l.order_date) AS INTEGER) AS order_year, dc.country
       FROM lines l LEFT JOIN dim_customer dc ON l.customer_id = dc.customer_id WHERE l.order_date IS NOT NULL)
SELECT CAST(grouping(order_year, country, category_name) AS INTEGER) AS grouping_id, order_year, country, category_name,
       CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue, count(*) AS lines
FROM l2 GROUP BY CUBE (order_year, country, category_name)"""

CUSTOMER_RFM_SCORES_SQL = f"""{_W}, {_BEHAVIOR}, {_RFM}
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM rfm"""

_COHORT = """cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM cm)"""

COHORT_RETENTION_SQL = f"""{_W}, {_COHORT},
per AS (SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS month_offset, count(*) AS active_customers
        FROM c GROUP BY 1, 2)
SELECT p.cohort, p.month_offset, s.active_customers AS cohort_size, p.active_customers,
       p.active_customers / s.active_customers AS retention
FROM per p JOIN per s ON s.cohort = p.cohort AND s.month_offset = 0"""

REPEAT_PURCHASE_RATE_SQL = f"""{_W}, {_COHORT}
SELECT month, count(*) AS customers, count(*) FILTER (WHERE month > cohort) AS returning,
       count(*) - count(*) FILTER (WHERE month > cohort) AS new_customers,
       count(*) FILTER (WHERE month > cohort) / count(*) AS repeat_rate
FROM c GROUP BY month"""

SHIPPING_LEAD_TIMES_SQL = f"""{_W},
o AS (SELECT DISTINCT sales_id, order_date, ship_date FROM fact_sales WHERE order_date IS NOT NULL AND ship_date IS NOT NULL),
d AS (SELECT *, datediff('day', order_date, ship_date) AS days FROM o)
SELECT {_MONTH.format('order_date')} AS month, count(*) AS orders, avg(days) AS avg_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE days BETWEEN 0 AND 7) / count(*) AS within_week
FROM d GROUP BY 1"""

LATE_SHIPMENTS_SQL = f"""{_W},
l AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND due_date IS NOT NULL),
lo AS (SELECT sales_id, bool_or(ship_date > due_date) AS late FROM l GROUP BY sales_id),
j AS (SELECT l.*, lo.late FROM l JOIN lo ON l.sales_id = lo.sales_id)
SELECT {_MONTH.format('order_date')} AS month, count(DISTINCT sales_id) AS orders,
       count(DISTINCT CASE WHEN late THEN sales_id END) AS late_orders,
       count(DISTINCT CASE WHEN late THEN sales_id END) / count(DISTINCT sales_id) AS late_share,
       CAST(sum(CASE WHEN late THEN sales_amount END) AS DECIMAL(28,4)) AS late_revenue
FROM j GROUP BY 1"""

_AGE = ("(year(order_date) - year(birth_date) - CASE WHEN month(order_date) < month(birth_date) OR "
        "(month(order_date) = month(birth_date) AND day(order_date) < day(birth_date)) THEN 1 ELSE 0 END)")

SALES_BY_AGE_BAND_SQL = f"""{_W}, {_LINES_CUST},
a AS (SELECT *, {_AGE} AS age FROM clines WHERE order_date IS NOT NULL)
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CASE WHEN birth_date IS NULL OR age < 0 OR age > 110 THEN 'unknown' WHEN age < 25 THEN 'under 25'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65 and over' END AS age_band,
       CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue, count(DISTINCT sales_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM a GROUP BY 1, 2"""

PRODUCT_MARGIN_BY_MONTH_SQL = f"""{_W},
v0 AS (SELECT * FROM crm_prd_info WHERE prd_id IS NOT NULL AND prd_key IS NOT NULL AND prd_start_dt IS NOT NULL),
v1 AS (SELECT *, max(_load_date) OVER (PARTITION BY prd_id) AS latest FROM v0),
v2 AS (SELECT *, row_number() OVER (PARTITION BY prd_id ORDER BY prd_key ASC NULLS LAST, prd_start_dt ASC NULLS LAST,
         prd_end_dt ASC NULLS LAST, prd_cost ASC NULLS LAST, prd_nm ASC NULLS LAST, prd_line ASC NULLS LAST) AS rn
       FROM v1 WHERE _load_date = latest),
vk AS (SELECT substr(prd_key, 7) AS sk, prd_start_dt, prd_end_dt, prd_cost FROM v2 WHERE rn = 1),
l AS (SELECT row_number() OVER () AS rid, * FROM fact_sales WHERE order_date IS NOT NULL),
m AS (SELECT l.*, vk.prd_cost, row_number() OVER (PARTITION BY l.rid ORDER BY vk.prd_start_dt DESC NULLS LAST,
             vk.prd_cost ASC NULLS LAST) AS k
      FROM l LEFT JOIN vk ON l.product_key = vk.sk AND vk.prd_start_dt <= l.order_date
                          AND (vk.prd_end_dt IS NULL OR l.order_date <= vk.prd_end_dt)),
c AS (SELECT *, quantity * prd_cost AS cost FROM m WHERE k = 1)
SELECT {_MONTH.format('order_date')} AS month, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue,
       count(cost) AS costed_lines, CAST(sum(cost) AS DECIMAL(38,4)) AS cost,
       CAST(sum(CASE WHEN cost IS NOT NULL THEN sales_amount - cost END) AS DECIMAL(38,4)) AS margin
FROM c GROUP BY 1"""

_YEAR_CAT = f"""{_W}, {_LINES_CAT},
per AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, category_name,
               CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue
        FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)"""

YOY_GROWTH_BY_CATEGORY_SQL = f"""{_YEAR_CAT}
SELECT a.order_year, a.category_name, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) END AS growth
FROM per a LEFT JOIN per b ON a.category_name IS NOT DISTINCT FROM b.category_name AND b.order_year = a.order_year - 1"""

CATEGORY_REVENUE_SHARE_SQL = f"""{_YEAR_CAT}
SELECT order_year, category_name, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_year) AS DOUBLE) AS share,
       CAST(rank() OVER (PARTITION BY order_year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM per"""

MOVING_AVERAGE_DAILY_REVENUE_SQL = f"""{_W},
d AS (SELECT order_date, coalesce(CAST(sum(sales_amount) AS DECIMAL(28,4)), 0) AS revenue
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / 7 AS avg_7d, CAST(count(*) OVER w AS INTEGER) AS days_with_sales_7d
FROM d WINDOW w AS (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

BASKET_PRODUCT_PAIRS_SQL = f"""{_W},
items AS (SELECT DISTINCT sales_id, product_key FROM fact_sales WHERE product_key IS NOT NULL),
pc AS (SELECT product_key, count(*) AS na FROM items GROUP BY product_key),
pairs AS (SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
          FROM items a JOIN items b ON a.sales_id = b.sales_id AND a.product_key < b.product_key
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.product_a, p.product_b, p.orders, p.orders / (SELECT count(DISTINCT sales_id) FROM items) AS support,
       p.orders / pc.na AS confidence_ab
FROM pairs p JOIN pc ON pc.product_key = p.product_a"""

INACTIVE_CUSTOMERS_SQL = f"""{_W},
last AS (SELECT customer_id, max(order_date) AS last_order FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT dc.customer_id, l.last_order, CAST(datediff('day', l.last_order, DATE '2024-06-30') AS INTEGER) AS days_since_last,
       l.last_order IS NULL AS never_ordered, dc.country
FROM dim_customer dc LEFT JOIN last l ON dc.customer_id = l.customer_id
WHERE l.last_order IS NULL OR l.last_order < DATE '2024-06-30' - INTERVAL 365 DAY"""

ORDER_VALUE_PERCENTILES_SQL = f"""{_W},
o AS (SELECT sales_id, {_MONTH.format('order_date')} AS month, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS value
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT month, value, count(*) OVER (PARTITION BY month) AS n,
             count(*) OVER (PARTITION BY month ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
      FROM o)
SELECT month, max(n) AS orders, min(value) FILTER (WHERE le >= (n + 1) // 2) AS p50,
       min(value) FILTER (WHERE le >= (9 * n + 9) // 10) AS p90, max(value) AS max_value
FROM r GROUP BY month"""

CUSTOMER_360_SQL = f"""{_W}, {_BEHAVIOR}, {_RFM}, {_LINES_CAT},
cat AS (SELECT customer_id, category_name, sum(sales_amount) AS rev FROM lines
        WHERE customer_id IS NOT NULL AND sales_amount IS NOT NULL AND category_name IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT customer_id, category_name AS favourite_category FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rev DESC, category_name) AS k FROM cat) WHERE k = 1)
SELECT dc.customer_id, dc.first_name, dc.last_name, dc.gender, dc.country, dc.birth_date,
       coalesce(b.orders, 0) AS orders, b.revenue, b.last_order,
       CAST(r.r_score AS VARCHAR) || CAST(r.f_score AS VARCHAR) || CAST(r.m_score AS VARCHAR) AS rfm, f.favourite_category
FROM dim_customer dc LEFT JOIN behavior b ON dc.customer_id = b.customer_id
LEFT JOIN rfm r ON dc.customer_id = r.customer_id LEFT JOIN fav f ON dc.customer_id = f.customer_id"""

_AS_OF_CUST = """ac AS (
  SELECT f.*, h.first_name, h.last_name, h.marital_status, h.gender, h.valid_from
  FROM fact_sales f LEFT JOIN customer_hist h
    ON f.customer_id = h.customer_id AND h.valid_from <= f.order_date AND f.order_date < h.valid_to
)"""

SALES_CUSTOMER_AS_OF_SQL = f"""{_W}, {_AS_OF_CUST}
SELECT sales_id, product_key, customer_id, order_date, sales_amount, first_name, last_name, marital_status, valid_from
FROM ac"""

SALES_BY_MARITAL_GENDER_SQL = f"""{_W}, {_AS_OF_CUST}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, marital_status, gender,
       CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue, count(DISTINCT customer_id) AS customers
FROM ac WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""

SALES_COUNTRY_AS_OF_SQL = f"""{_W},
al AS (SELECT f.*, h.country FROM fact_sales f LEFT JOIN location_hist h
         ON f.customer_id = h.customer_id AND h.valid_from <= f.order_date AND f.order_date < h.valid_to
       WHERE f.order_date IS NOT NULL)
SELECT CAST(year(order_date) AS INTEGER) AS order_year, country, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue,
       count(DISTINCT sales_id) AS orders, count(DISTINCT customer_id) AS customers
FROM al GROUP BY 1, 2"""

SALES_TRENDS_BY_CATEGORY_SQL = f"""{_W}, {_LINES_CAT},
m AS (SELECT {_MONTH.format('order_date')} AS month, category_name, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue,
             count(DISTINCT sales_id) AS orders
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.month, a.category_name, a.revenue, a.orders,
       CAST(sum(a.revenue) OVER (PARTITION BY a.category_name ORDER BY a.month) AS DECIMAL(38,4)) AS running_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(29,4)) AS revenue_change
FROM m a LEFT JOIN m b ON a.category_name IS NOT DISTINCT FROM b.category_name
                       AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

SALES_BY_COUNTRY_YEAR_SQL = f"""{_W}, {_LINES_CUST},
per AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, country, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue,
               count(DISTINCT sales_id) AS orders, count(DISTINCT customer_id) AS customers
        FROM clines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_year) AS DOUBLE) AS share FROM per"""

CUSTOMERS_AS_OF_SQL = f"""{_W}
SELECT c.customer_id, c.first_name, c.last_name, c.marital_status, c.gender, c.valid_from, l.country
FROM customer_hist c LEFT JOIN location_hist l
  ON c.customer_id = l.customer_id AND l.valid_from <= DATE '2023-03-31' AND DATE '2023-03-31' < l.valid_to
WHERE c.valid_from <= DATE '2023-03-31' AND DATE '2023-03-31' < c.valid_to"""

COUNTRY_MOVES_SQL = f"""{_W},
v AS (SELECT customer_id, valid_from, country, lag(country) OVER w AS from_country, lag(valid_from) OVER w AS prev
      FROM location_hist WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT valid_from AS load_date, from_country, country AS to_country, count(*) AS moves
FROM v WHERE prev IS NOT NULL GROUP BY 1, 2, 3"""

GENDER_CONFLICTS_SQL = f"""{_W}
SELECT c.customer_id, c.gender AS crm_gender, d.gender AS erp_gender
FROM customer_hist c JOIN details_latest d ON c.customer_id = d.customer_id
WHERE c.is_current AND c.gender IS NOT NULL AND d.gender IS NOT NULL AND c.gender <> d.gender"""
