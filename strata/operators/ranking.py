"""Exact ranks over the whole table without moving it into one partition.

A window with no partition key sorts every row in one task. Here equal values are counted
first, so a value shared by most rows is a single row from then on. The distinct values are
range-partitioned by (group, value) and checkpointed so partitions stay fixed. A value's
position in its group is the count of the group's rows in earlier partitions plus those before
it in its own; positions are then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_positions(df: DataFrame, value: str, groups: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """The distinct values of each group with ``_below`` (rows of the group with a smaller value),
    ``_equal`` (rows with this value) and ``_group_n`` (rows in the group). ``value`` must not be
    NULL; a NULL group is a group."""
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*groups, value]
    values = df.groupBy(*order).agg(F.count("*").alias("_equal"))
    values = values.repartitionByRange(n_parts, *order).checkpoint().withColumn("_pid", F.spark_partition_id())

    part = Window.partitionBy("_pid", *groups)
    values = values.withColumn("_before", F.sum("_equal").over(part.orderBy(value)) - F.col("_equal"))
    group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    parts = values.groupBy("_pid", *groups).agg(F.sum("_equal").alias("_rows"))
    parts = parts.withColumn("_off", F.sum("_rows").over(group.orderBy("_pid")) - F.col("_rows")).withColumn(
        "_group_n", F.sum("_rows").over(group))

    located = _join_null_safe(values, parts.drop("_rows"), ["_pid", *groups])
    return located.select(*order, (F.col("_off") + F.col("_before")).alias("_below"), "_equal", "_group_n")


def exact_positions(df: DataFrame, value: str, groups: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add the columns of ``value_positions`` to every row. ``df`` is read twice, so store it first if it is costly."""
    return _join_null_safe(df, value_positions(df, value, groups, partitions), [*groups, value])


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which NULL equals NULL; the keys are kept once."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(right, same).drop(*(f"_right_{k}" for k in keys))


def rank_desc_topk(df: DataFrame, value: str, k: int, groups: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater value) is at most ``k``.

    ``rank() <= k`` lets Spark keep only the top rows of every partition before the
    shuffle, so only about ``k`` rows per group and partition move.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc()) if groups else Window.orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)
