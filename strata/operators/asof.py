"""Point-in-time joins against type 2 histories and other validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    fact_date: str,
    version_cols: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Attach to each fact row the version of its key valid on its date: ``valid_from <= d < valid_to``.

    An equi-join on the key with the interval as a residual condition, so Spark plans
    a sort-merge (or, for a small side, broadcast) join on the key rather than a range
    join over all pairs. Half-open intervals of one key never overlap, so at most one
    version matches and the fact row count is kept. Empty intervals never match.
    """
    v = versions.select(
        F.col(version_key).alias("_vk"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        *[F.col(c).alias(f"_v_{c}") for c in version_cols],
    )
    cond = (
        (F.col(fact_key) == F.col("_vk"))
        & (F.col("_vf") <= F.col(fact_date))
        & (F.col(fact_date) < F.col("_vt"))
    )
    out = facts.join(v, cond, "left")
    return out.select(*facts.columns, *[F.col(f"_v_{c}").alias(c) for c in version_cols])


def in_force_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    fact_date: str,
    start: str,
    end: str,
    version_cols: Sequence[str],
) -> DataFrame:
    """Attach the version in force on the fact's date: ``start <= d`` and (``end`` NULL or ``d <= end``).

    Versions may overlap, so when several match, the one with the latest ``start``
    wins. Each fact row is tagged before the join and reduced back to one row after it.
    """
    tagged = facts.withColumn("_row", F.monotonically_increasing_id())
    v = versions.select(
        F.col(version_key).alias("_vk"),
        F.col(start).alias("_vs"),
        F.col(end).alias("_ve"),
        *[F.col(c).alias(f"_v_{c}") for c in version_cols],
    )
    cond = (
        (F.col(fact_key) == F.col("_vk"))
        & (F.col("_vs") <= F.col(fact_date))
        & (F.col("_ve").isNull() | (F.col(fact_date) <= F.col("_ve")))
    )
    joined = tagged.join(v, cond, "left")
    w = Window.partitionBy("_row").orderBy(F.col("_vs").desc_nulls_last(), *[F.col(f"_v_{c}").asc_nulls_last() for c in version_cols])
    best = joined.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return best.select(*facts.columns, *[F.col(f"_v_{c}").alias(c) for c in version_cols])
