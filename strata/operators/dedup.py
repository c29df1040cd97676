"""Filters and deduplication that keep one whole row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(df: DataFrame, names: Sequence) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with no business key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def keep_open_records(df: DataFrame, end_col: str) -> DataFrame:
    """Keep rows without an end date; a row with any end date, even a future one, is dropped."""
    return df.filter(F.col(end_col).isNull())


def tie_break(df: DataFrame, keys: Sequence[str], first: Sequence[Column] = ()) -> list[Column]:
    """A total order over the rows of one key: ``first``, then every other column ascending.

    Rows that still tie are identical, so which one survives cannot change the result.
    Surrogate key columns (``*_sk``) are left out, as their values carry no meaning.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and not c.endswith("_sk")]
    return list(first) + rest


def pick_one(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()) -> DataFrame:
    """Keep one whole row per key (NULL keys form one group), chosen by ``order_by`` then all columns.

    ``row_number() == 1`` lets Spark limit each key to one row on the map side before
    the shuffle, so a key holding many rows does not move them all.
    """
    w = Window.partitionBy(*keys).orderBy(*tie_break(df, keys, order_by))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_latest(df: DataFrame, keys: Sequence[str], date_col: str = "_load_date", then: Sequence[Column] = ()) -> DataFrame:
    """Keep the most recently loaded row per key; ``then`` and the other columns break ties."""
    return pick_one(df, keys, [F.col(date_col).desc_nulls_last(), *then])


def rows_of_latest_load(df: DataFrame, keys: Sequence[str], date_col: str = "_load_date") -> DataFrame:
    """Keep, for each key, all rows that came with the latest load holding that key."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_latest", F.max(date_col).over(w)).filter(F.col(date_col) == F.col("_latest")).drop("_latest")


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key with no recency rule (NULL keys form one group); repeatable."""
    return pick_one(df, keys)
