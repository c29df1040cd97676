"""Declared schemas of the source extracts (bronze) and the silver and gold tables.

Schemas are never inferred. Text columns of the extracts hold at most 50 characters,
business keys in silver at most 30; trailing spaces do not count towards a limit.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_LIMIT = 50
KEY_LIMIT = 30
OPEN_END = "9999-12-31"

MONEY = T.DecimalType(18, 4)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
    "DECIMAL(18,4)": T.DecimalType(18, 4),
}


def _schema(spec: str) -> T.StructType:
    """A nullable schema from ``"name TYPE, ..."``; parsed here so no session is needed."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, _load_date DATE"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost DECIMAL(18,4), prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE, _load_date DATE"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, sls_ship_dt INT, "
        "sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price DECIMAL(18,4), _load_date DATE"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, _load_date DATE"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, _load_date DATE"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING, _load_date DATE"),
}

SOURCE_TABLES = list(BRONZE)

# Business key of each extract, used by audits and duplicate reports.
BUSINESS_KEYS = {
    "crm_cust_info": ["cst_id"],
    "crm_prd_info": ["prd_id"],
    "crm_sales_details": ["sls_ord_num"],
    "erp_cust_az12": ["cid"],
    "erp_loc_a101": ["cid"],
    "erp_px_cat_g1v2": ["id"],
}

EXTRACT_LINES = _schema("file_name STRING, line_no BIGINT, line STRING, delivery_date DATE")

SILVER = {
    "customer": _schema(
        "customer_sk BIGINT, customer_id BIGINT, customer_key STRING, first_name STRING, last_name STRING, "
        "marital_status STRING, gender STRING, valid_from DATE, valid_to DATE, is_current BOOLEAN, "
        "source_load_date DATE"
    ),
    "products": _schema(
        "products_sk BIGINT, product_id BIGINT, product_number STRING, product_category STRING, "
        "product_sales_key STRING, product_name STRING, product_cost DECIMAL(18,4), product_line STRING, "
        "source_load_date DATE"
    ),
    "sales": _schema(
        "sale_sk BIGINT, sales_id STRING, product_key STRING, customer_id BIGINT, order_date DATE, "
        "ship_date DATE, due_date DATE, sales_amount DECIMAL(18,4), quantity INT, price DECIMAL(18,4), "
        "source_load_date DATE"
    ),
    "customer_details": _schema(
        "customer_sk BIGINT, customer_id BIGINT, birth_date DATE, gender STRING, source_load_date DATE"
    ),
    "customer_location": _schema(
        "customer_sk BIGINT, customer_id BIGINT, country STRING, valid_from DATE, valid_to DATE, "
        "is_current BOOLEAN, source_load_date DATE"
    ),
    "category": _schema(
        "category_sk BIGINT, category_id STRING, category_name STRING, sub_category STRING, "
        "maintenance_required STRING, source_load_date DATE"
    ),
}

SILVER_TABLES = list(SILVER)
HISTORY_TABLES = ("customer", "customer_location")
SURROGATE_KEYS = {
    "customer": "customer_sk",
    "products": "products_sk",
    "sales": "sale_sk",
    "customer_details": "customer_sk",
    "customer_location": "customer_sk",
    "category": "category_sk",
}
# Which extract feeds each silver table.
SILVER_SOURCE = {
    "customer": "crm_cust_info",
    "products": "crm_prd_info",
    "sales": "crm_sales_details",
    "customer_details": "erp_cust_az12",
    "customer_location": "erp_loc_a101",
    "category": "erp_px_cat_g1v2",
}
# Silver columns that must never be NULL, and those limited to KEY_LIMIT characters.
SILVER_NOT_NULL = {
    "customer": ["customer_id", "customer_key"],
    "products": ["product_id"],
    "customer_details": ["customer_id"],
    "customer_location": ["customer_id"],
}
SILVER_KEY_COLUMNS = {
    "customer": ["customer_key"],
    "products": ["product_number", "product_sales_key"],
    "sales": ["sales_id", "product_key"],
    "category": ["category_id"],
}

GOLD_TABLES = ["dim_customer", "dim_product", "fact_sales", "customer_behavior", "sales_trends_monthly"]
