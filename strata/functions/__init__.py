"""Column expressions: cleansing, code decoding, date parsing and key conforming.

Each function takes and returns a Column built from Spark's built-in functions, so it
stays inside whole-stage code generation and can be used in any projection.
"""

from strata.functions.dates import int_to_date, repair_order_date
from strata.functions.keys import conform_id, digits_after, split_key_category, split_key_sales
from strata.functions.text import (
    decode,
    marital_status,
    product_line,
    standardize_country,
    standardize_gender,
    title_case,
    trim_spaces,
)

__all__ = [
    "conform_id",
    "decode",
    "digits_after",
    "int_to_date",
    "marital_status",
    "product_line",
    "repair_order_date",
    "split_key_category",
    "split_key_sales",
    "standardize_country",
    "standardize_gender",
    "title_case",
    "trim_spaces",
]


def trim_columns(df, cols):
    """Trim spaces from the given text columns of a DataFrame."""
    for c in cols:
        df = df.withColumn(c, trim_spaces(c))
    return df


def fill_missing(df, defaults: dict):
    """Replace NULL in each named column by its default; other values, negatives included, stay."""
    from pyspark.sql import functions as F

    for c, value in defaults.items():
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)))
    return df
