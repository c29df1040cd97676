"""Validation jobs: constraint checks that return the offending rows or counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationError(RuntimeError):
    """A batch broke a rule and must not be published."""


def check_unique(df: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Keys occurring more than once (among rows matching ``where``), with their counts."""
    src = df if where is None else df.filter(where)
    return src.groupBy(*keys).agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)


def fail_if_any(df: DataFrame, message: str) -> None:
    """Raise ValidationError when ``df`` has a row; reads at most one row."""
    row = df.limit(1).collect()
    if row:
        raise ValidationError(f"{message}: {row[0].asDict()}")


def length_over(c: str | Column, limit: int) -> Column:
    """True where the text, trailing spaces not counted, is longer than ``limit`` characters."""
    col = F.col(c) if isinstance(c, str) else c
    return F.length(F.rtrim(col)) > limit


def fail_unless(cond: Column, value: Column, message: str, dtype: str) -> Column:
    """``value`` where ``cond`` holds, otherwise fail the job with ``message``."""
    return F.when(cond, value).otherwise(F.raise_error(F.lit(message)).cast(dtype))


def text_length_violations(df: DataFrame, cols: Sequence[str], limit: int) -> DataFrame:
    """One row (column_name, violations) per text column: values longer than ``limit``."""
    aggs = [F.count_if(length_over(c, limit)).alias(c) for c in cols]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, violations)")
