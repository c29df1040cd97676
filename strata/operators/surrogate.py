"""Dense BIGINT surrogate keys assigned in parallel.

A global ``row_number`` would move every row into one partition. Instead the rows
are checkpointed so partitions stay fixed, each partition's row count is gathered
(one small number per partition), and each row's key is the running count of the
partitions before it plus its position inside its own partition. Where keys must grow
with the load, rows are counted per load and partition, and no row is moved either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits
_BROADCAST_OFFSETS = 500_000  # up to so many offsets are sent to every task; more are joined by shuffling


def assign_surrogate_keys(df: DataFrame, name: str, start: int = 1, order_by: list[str] | None = None,
                          grows_with: str | None = None) -> DataFrame:
    """See ``assign_surrogate_keys_counted``; returns only the keyed rows."""
    return assign_surrogate_keys_counted(df, name, start, order_by, grows_with)[0]


def assign_surrogate_keys_counted(df: DataFrame, name: str, start: int = 1, order_by: list[str] | None = None,
                                  grows_with: str | None = None) -> tuple[DataFrame, int]:
    """Add column ``name`` holding unique keys ``start``, ``start + 1``, ... for every row of ``df``,
    and return the number of rows keyed (so the largest key is ``start + n - 1``).

    Keys of rows already written never change because only the new rows are keyed,
    from above the current maximum. With ``grows_with``, a column of few values such as the
    load date, rows with a greater value get greater keys. With ``order_by``, keys increase along
    all its columns, for which rows are range-partitioned and sorted first. Otherwise which row
    gets which key is open.
    """
    spark = df.sparkSession
    base = df
    if order_by:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        base = base.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    elif grows_with:
        base = base.sortWithinPartitions(grows_with)
    base = base.checkpoint(eager=True)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    group = F.col(grows_with) if grows_with else F.lit(0)
    tagged = base.withColumns({"_pid": F.spark_partition_id(), "_pos": position, "_group": group})
    # One row per load and partition that holds rows of it.
    counts = tagged.groupBy("_group", "_pid").agg(F.count("*").alias("n"), F.min("_pos").alias("first")).collect()
    offsets, running = [], start
    for r in sorted(counts, key=lambda r: (r["_group"] is not None, r["_group"], r["_pid"])):
        offsets.append((r["_group"], r["_pid"], running - r["first"]))
        running += r["n"]
    if not offsets:
        return base.withColumn(name, F.lit(None).cast("bigint")).limit(0).select(name, *df.columns), 0
    found = spark.createDataFrame(offsets, f"_g {tagged.schema['_group'].dataType.simpleString()}, _p INT, _offset BIGINT")
    if len(offsets) <= _BROADCAST_OFFSETS:
        found = F.broadcast(found)
    keyed = tagged.join(found, (F.col("_pid") == F.col("_p")) & F.col("_group").eqNullSafe(F.col("_g")))
    return keyed.select((F.col("_offset") + F.col("_pos")).cast("bigint").alias(name), *df.columns), running - start
