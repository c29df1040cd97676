"""Mixing sources to target weights over a training run.

Each source has a weight at the start and at the end of training. Its share of the mix follows
from the weight's integral over the run, and no source is repeated more than ``max_epochs``
times: what a source cannot fill goes to the others by weight. Within a source, documents stand
in a fixed random order; a document's place in the source's stream of tokens, put through the
inverse of the source's cumulative demand, is its training position between 0 and 1.

Running totals are built from totals of hashed buckets, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
NEW_COLUMNS = ("size", "source_size", "target", "positions")
WORD = r"[^\x20\x09-\x0D]+"
# Weights at the start and the end of training, given to the sources in turn: means of 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, max_epochs: int = 3) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size; one row each).

    Sources take the schedule's weights in code point order, a missing source last. A target is
    the source's weight times a common level, or ``max_epochs`` times its size if that is less;
    the level makes the targets add up to the size of all sources.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule)
    pairs = F.array(*(F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last")) for a, b in schedule))
    ranked = sizes.withColumn("plan", F.get(pairs, turn)).withColumn("weight", (F.col("plan.first") + F.col("plan.last")) / 2)
    limit = max_epochs * F.col("source_size")
    # With the sources that reach their limit first in front, the level is the highest of those
    # that the rest would have if all before them stood at their limits.
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    return levels.select("source", "source_size", "plan",
                         F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def _progress(filled: Column, plan: Column) -> Column:
    """Training progress at which a source has given the share ``filled`` of its target."""
    slope = (plan["last"] - plan["first"]) / (plan["last"] + plan["first"])
    start = 1 - slope
    return F.when(F.abs(slope) < 1e-9, filled).otherwise(
        (F.sqrt(start * start + 4 * slope * filled) - start) / (2 * F.when(F.abs(slope) < 1e-9, 1.0).otherwise(slope)))


def plan_mix(docs: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """Add to each document its place in the mix.

    ``docs`` needs doc_id, source and text; all its columns are kept, but for those named as the
    new ones, which are replaced. ``size`` is the number of words (0 without text), ``source_size``
    and ``target`` are its source's, and ``positions`` holds one training position for each time
    that the document is taken: none, or up to ``max_epochs``. Repeated rows count as documents of
    their own. The words taken from a source miss its target by less than one document.
    """
    # The documents' own columns travel in one, so that none can clash with those made here.
    kept = [c for c in docs.columns if c.lower() not in NEW_COLUMNS]
    sized = docs.select(F.struct(*kept).alias("doc"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("order", F.xxhash64(F.lit(seed), "doc.doc_id", "size"))
    sized = sized.withColumn("bucket", F.shiftrightunsigned("order", 64 - (BUCKETS - 1).bit_length()).cast("int"))

    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("in_bucket").alias("source_size")), schedule, max_epochs)
    earlier = F.sum("in_bucket").over(Window.partitionBy("source").orderBy("bucket")) - F.col("in_bucket")
    buckets = buckets.withColumn("earlier", earlier).alias("b").join(
        targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
            F.col("b.source").alias("of_source"), F.col("bucket").alias("of_bucket"), "earlier", "source_size", "target", "plan")

    within = Window.partitionBy("source", "bucket").orderBy("order", "doc.doc_id")
    sized = sized.withColumn("within", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = sized.join(buckets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    # The middle of the document in each pass over its source; those inside the target are taken.
    middle = F.col("earlier") + F.col("within") + F.col("size") / 2
    passes = F.array(*(middle + k * F.col("source_size") for k in range(max_epochs)))
    positions = F.transform(F.filter(passes, lambda at: at <= F.col("target")),
                            lambda at: F.coalesce(_progress(F.try_divide(at, F.col("target")), F.col("plan")), F.lit(0.0)))
    return placed.withColumn("positions", positions).select("doc.*", *NEW_COLUMNS)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a planned mix, each as often as it is taken, sorted by training position."""
    kept = [c for c in mixed.columns if c not in NEW_COLUMNS]
    placed = mixed.select(F.struct(*kept).alias("doc"), F.explode("positions").alias("position"))
    return placed.orderBy("position", "doc.doc_id").select("doc.*")


def by_first_use(mixed: DataFrame) -> DataFrame:
    """All documents of a planned mix, sorted by the position at which each is first taken; unused ones come last."""
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
