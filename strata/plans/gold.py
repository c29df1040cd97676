"""Gold layer: the star schema (customer and product dimensions, sales fact) and its
first two reports (customer behaviour and the monthly sales trend).

Dimensions and the fact are joined on business keys with plain equi-joins. Spark's
adaptive execution turns a join into a broadcast only when the measured side is
small, and splits partitions of hot keys (one account can hold a tenth of all sales
lines), so nothing here assumes a dimension fits in memory, except the category
extract whose size is checked before it is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import pick_one, rows_of_latest_load
from strata.operators.surrogate import assign_surrogate_keys
from strata.plans import silver
from strata.plans.silver import (
    CUSTOMER_HISTORY_CTE,
    LOCATION_HISTORY_CTE,
    PRODUCT_ROWS_CTE,
    SILVER_CATEGORY_SQL,
    SILVER_CUSTOMER_DETAILS_SQL,
    sales_lines_cte,
)
from strata.schemas import GOLD_TABLES, MONEY

GOLD_TABLE_NAMES = GOLD_TABLES
from strata.sources.tables import Sources

REFERENCE_DATE = dt.date(2024, 6, 30)
REVENUE = "decimal(28,4)"


class Silver:
    """Silver tables derived from the source extracts, built lazily and reused.

    Keyed tables are checkpointed by the key assignment, which also cuts their
    lineage for the several gold tables that read them.
    """

    def __init__(self, src: Sources, keyed: bool = True):
        self.src = src
        self.keyed = keyed
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def _key(self, df: DataFrame, name: str) -> DataFrame:
        """Dense surrogate keys for published tables; reports that never show keys skip them."""
        if self.keyed:
            return assign_surrogate_keys(df, name)
        return df.withColumn(name, F.lit(None).cast("bigint")).persist()

    @property
    def customer(self) -> DataFrame:
        return self._get("customer", lambda: self._key(silver.customer_history(self.src.crm_cust_info), "customer_sk"))

    @property
    def customer_location(self) -> DataFrame:
        return self._get(
            "customer_location",
            lambda: self._key(silver.location_history(self.src.erp_loc_a101), "customer_sk"),
        )

    @property
    def customer_details(self) -> DataFrame:
        return self._get("customer_details", lambda: silver.customer_detail_rows(self.src.erp_cust_az12))

    @property
    def products(self) -> DataFrame:
        return self._get(
            "products", lambda: self._key(silver.product_rows(self.src.crm_prd_info), "products_sk")
        )

    @property
    def category(self) -> DataFrame:
        return self._get("category", lambda: silver.category_rows(self.src.erp_px_cat_g1v2))


def latest_details(details: DataFrame) -> DataFrame:
    """Per customer id, one detail row of the latest load holding the id."""
    return pick_one(details, ["customer_id"], [F.col("source_load_date").desc_nulls_last()])


def dim_customer(customer: DataFrame, details: DataFrame, location: DataFrame) -> DataFrame:
    """One row per current customer: CRM version, latest ERP details, current country.

    CRM gender wins; the ERP gender fills a NULL. ``customer_since`` is the start of
    the id's first version.
    """
    by_id = Window.partitionBy("customer_id")
    current = (
        customer.withColumn("customer_since", F.min("valid_from").over(by_id))
        .filter(F.col("is_current"))
        .select("customer_sk", "customer_id", "customer_key", "first_name", "last_name",
                "marital_status", F.col("gender").alias("_crm_gender"), "customer_since")
    )
    erp = latest_details(details).select("customer_id", F.col("gender").alias("_erp_gender"), "birth_date")
    country = location.filter(F.col("is_current")).select("customer_id", "country")
    return (
        current.join(erp, "customer_id", "left")
        .join(country, "customer_id", "left")
        .select(
            "customer_sk", "customer_id", "customer_key", "first_name", "last_name", "marital_status",
            F.coalesce("_crm_gender", "_erp_gender").alias("gender"),
            "birth_date", "country", "customer_since",
        )
    )


def latest_category(category: DataFrame) -> DataFrame:
    """One row per category id from the latest category load."""
    latest = category.filter(F.col("source_load_date") == category.select(F.max("source_load_date")).scalar())
    return pick_one(latest, ["category_id"])


def dim_product(products: DataFrame, category: DataFrame) -> DataFrame:
    """One row per product sales key from its latest load, with its category of the latest category load."""
    prod = pick_one(
        products.filter(F.col("product_sales_key").isNotNull()),
        ["product_sales_key"],
        [F.col("source_load_date").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
    )
    cat = latest_category(category).select(
        F.col("category_id").alias("_cid"), "category_name", "sub_category", "maintenance_required"
    )
    joined = prod.join(cat, prod["product_category"] == cat["_cid"], "left")
    return joined.select(
        F.col("products_sk").alias("product_sk"), "product_sales_key", "product_id", "product_number", "product_name", "product_cost", "product_line",
        F.col("product_category").alias("category_id"), "category_name", "sub_category", "maintenance_required",
    )


def current_order_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw lines of each order number from the latest load holding it, exact repeats once.

    Both steps cluster on the order number, so Spark shuffles the lines once.
    """
    lines = raw_sales.filter(F.col("sls_ord_num").isNotNull())
    latest = rows_of_latest_load(lines, ["sls_ord_num"])
    return latest.dropDuplicates()


def order_lines(raw_sales: DataFrame) -> DataFrame:
    """Current order lines, cleaned as silver sales lines."""
    return silver.sales_lines(current_order_lines(raw_sales))


def fact_sales(lines: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Every current order line with customer and product dimension keys (NULL when unmatched)."""
    cust = dim_cust.select(F.col("customer_id").alias("_cust_id"), "customer_sk")
    prod = dim_prod.select(F.col("product_sales_key").alias("_psk"), "product_sk")
    out = lines.join(cust, lines["customer_id"] == cust["_cust_id"], "left").join(
        prod, lines["product_key"] == prod["_psk"], "left"
    )
    return out.select(*lines.columns, "customer_sk", "product_sk")


def customer_behavior(fact: DataFrame, dim_cust: DataFrame, reference_date=REFERENCE_DATE) -> DataFrame:
    """Per customer id on the fact: orders, lines, revenue, units, average order value,
    first and last order, days since the last order and current country."""
    d = F.lit(reference_date).cast("date")
    agg = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("sales_id").alias("orders"),
        F.count("*").alias("lines"),
        F.sum("sales_amount").cast(REVENUE).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    country = dim_cust.select("customer_id", "country")
    return agg.join(country, "customer_id", "left").select(
        "customer_id", "orders", "lines", "revenue", "units",
        (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
        "first_order", "last_order",
        F.datediff(d, F.col("last_order")).cast("int").alias("days_since_last"),
        "country",
    )


def month_of(c) -> F.Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def with_trend(agg: DataFrame, period: str, groups: list[str]) -> DataFrame:
    """Running revenue and change from the previous calendar month, per group.

    The window runs over the aggregated rows (one per month and group), not over lines.
    """
    w = Window.partitionBy(*groups).orderBy(period) if groups else Window.orderBy(period)
    prev_rev = F.lag("revenue").over(w)
    prev_month = F.lag(period).over(w)
    return agg.withColumn(
        "running_revenue", F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,4)")
    ).withColumn(
        "revenue_change",
        F.when(prev_month == F.add_months(F.col(period), -1), (F.col("revenue") - prev_rev)).cast("decimal(29,4)"),
    )


def sales_trends_monthly(fact: DataFrame) -> DataFrame:
    """Revenue, orders and customers per calendar month, with running revenue and month-on-month change."""
    agg = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            F.sum("sales_amount").cast(REVENUE).alias("revenue"),
            F.countDistinct("sales_id").alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )
    return with_trend(agg, "month", []).select(
        "month", "revenue", "orders", "customers", "running_revenue", "revenue_change"
    )


class Gold:
    """The star schema computed from source extracts.

    With ``reuse``, pieces are kept for reports that read them several times. A job that reads
    each once, such as one that writes a table, goes without."""

    def __init__(self, src: Sources, keyed: bool = True, reuse: bool = True):
        self.src = src
        self.reuse = reuse
        self.silver = Silver(src, keyed)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build().persist() if self.reuse else build()
        return self._cache[name]

    @property
    def dim_customer(self) -> DataFrame:
        s = self.silver
        return self._get("dim_customer", lambda: dim_customer(s.customer, s.customer_details, s.customer_location))

    @property
    def dim_product(self) -> DataFrame:
        s = self.silver
        return self._get("dim_product", lambda: dim_product(s.products, s.category))

    @property
    def lines(self) -> DataFrame:
        """The fact's order lines without dimension keys, for reports that need no dimension."""
        return self._get("lines", lambda: order_lines(self.src.crm_sales_details))

    @property
    def fact_sales(self) -> DataFrame:
        return self._get(
            "fact_sales",
            lambda: fact_sales(self.lines, self.dim_customer, self.dim_product),
        )

    def customer_behavior(self, reference_date=REFERENCE_DATE) -> DataFrame:
        return customer_behavior(self.lines, self.dim_customer, reference_date)

    def sales_trends_monthly(self) -> DataFrame:
        return sales_trends_monthly(self.lines)


# --- reference SQL (DuckDB) ----------------------------------------------------------------
# The star schema as common table expressions over views named after the extracts,
# for tests. Surrogate keys are left out: their values are open.


STAR_SCHEMA_CTES = f"""{CUSTOMER_HISTORY_CTE},
{LOCATION_HISTORY_CTE},
{PRODUCT_ROWS_CTE},
details_rows AS ({SILVER_CUSTOMER_DETAILS_SQL}),
details_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY source_load_date DESC NULLS LAST, birth_date ASC NULLS LAST, gender ASC NULLS LAST) AS rn
    FROM details_rows) WHERE rn = 1
),
dim_customer AS (
  SELECT c.customer_id, c.customer_key, c.first_name, c.last_name, c.marital_status,
         coalesce(c.gender, d.gender) AS gender, d.birth_date, l.country, s.customer_since
  FROM customer_hist c
  JOIN (SELECT customer_id, min(valid_from) AS customer_since FROM customer_hist GROUP BY customer_id) s
    ON c.customer_id = s.customer_id
  LEFT JOIN details_latest d ON c.customer_id = d.customer_id
  LEFT JOIN (SELECT customer_id, country FROM location_hist WHERE is_current) l ON c.customer_id = l.customer_id
  WHERE c.is_current
),
category_rows AS ({SILVER_CATEGORY_SQL}),
category_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category_id
      ORDER BY category_name ASC NULLS LAST, sub_category ASC NULLS LAST, maintenance_required ASC NULLS LAST) AS rn
    FROM category_rows WHERE source_load_date = (SELECT max(source_load_date) FROM category_rows)) WHERE rn = 1
),
product_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_sales_key
      ORDER BY source_load_date DESC NULLS LAST, product_id ASC NULLS LAST) AS rn
    FROM product_rows WHERE product_sales_key IS NOT NULL) WHERE rn = 1
),
dim_product AS (
  SELECT p.product_sales_key, p.product_id, p.product_number, p.product_name, p.product_cost, p.product_line,
         p.product_category AS category_id, c.category_name, c.sub_category, c.maintenance_required
  FROM product_latest p LEFT JOIN category_latest c ON p.product_category = c.category_id
),
current_lines AS (
  SELECT DISTINCT s.* FROM crm_sales_details s
  JOIN (SELECT sls_ord_num, max(_load_date) AS latest FROM crm_sales_details
        WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num) x
    ON s.sls_ord_num = x.sls_ord_num AND s._load_date = x.latest
),
{sales_lines_cte('fact_lines', 'current_lines')},
fact_sales AS (
  SELECT f.*, dc.customer_id IS NOT NULL AS has_customer_dim, dp.product_sales_key IS NOT NULL AS has_product_dim
  FROM fact_lines f
  LEFT JOIN dim_customer dc ON f.customer_id = dc.customer_id
  LEFT JOIN dim_product dp ON f.product_key = dp.product_sales_key
)"""

DIM_CUSTOMER_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT * FROM dim_product"
FACT_SALES_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT * EXCLUDE (has_customer_dim, has_product_dim) FROM fact_sales"
CUSTOMER_BEHAVIOR_SQL = f"""WITH {STAR_SCHEMA_CTES}
SELECT f.customer_id, count(DISTINCT f.sales_id) AS orders, count(*) AS lines,
       CAST(sum(f.sales_amount) AS DECIMAL(28,4)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.sales_amount) AS DOUBLE) / count(DISTINCT f.sales_id) AS avg_order_value,
       min(f.order_date) AS first_order, max(f.order_date) AS last_order,
       CAST(datediff('day', max(f.order_date), DATE '2024-06-30') AS INTEGER) AS days_since_last,
       any_value(dc.country) AS country
FROM fact_sales f LEFT JOIN dim_customer dc ON f.customer_id = dc.customer_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id"""
SALES_TRENDS_MONTHLY_SQL = f"""WITH {STAR_SCHEMA_CTES},
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS DECIMAL(28,4)) AS revenue,
         count(DISTINCT sales_id) AS orders, count(DISTINCT customer_id) AS customers
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT a.month, a.revenue, a.orders, a.customers,
       CAST(sum(a.revenue) OVER (ORDER BY a.month) AS DECIMAL(38,4)) AS running_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(29,4)) AS revenue_change
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""
