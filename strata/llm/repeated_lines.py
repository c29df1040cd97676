"""Removal of lines that repeat an earlier line, exactly or but for one word.

Lines within the edit bound are found by their deletion neighbourhood: every variant of a line with
one word left out becomes a hashed key, and lines with an equal key meet. Lines that differ in the
same place are all one edit apart, so each meets only the earliest of them. Lines that become equal
without a word need not be, so they meet the line that they become, and that line meets the earliest
of them. A common pattern thus costs as many rows as it has lines, and the edit distance is then
checked on the words themselves.

Two lines that differ in one word also agree in one half. Lines that share no half with another are
therefore set aside before the variants are made; this loses no pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.steps import stored
from strata.session import new_run_dir

LEAST_WORDS = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all uses inside ``use``, also inside its lambda functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _halves(words: Column) -> Column:
    """Keys of both halves of a line, as cut for lines of its own length and for those a word shorter."""
    def keys(n: Column) -> list[Column]:
        head = F.floor(n / 2).cast("int")
        return [F.xxhash64(n, F.lit("head"), F.slice(words, F.lit(1), head)),
                F.xxhash64(n, F.lit("tail"), F.slice(words, F.size(words) - (n - head) + 1, n - head))]

    return F.array(*keys(F.size(words)), *keys(F.size(words) - 1))


def _total(hashes: Column) -> Column:
    """Exclusive or of all hashes, from which single ones can be taken out again."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def _replaced(words: Column) -> Column:
    """Keys of a line for each place, equal for lines that are equal at all other places."""
    n = F.size(words)
    return _with(F.transform(words, lambda x, i: F.xxhash64(i, x)), lambda p: _with(_total(p), lambda t: F.transform(
        p, lambda x, i: F.xxhash64(n, i, t.bitwiseXOR(x)))))


def _neighbours(words: Column, i: Column, j: Column) -> Column:
    return F.xxhash64(F.get(words, i), F.get(words, j)).bitwiseAND((1 << 40) - 1)  # many of them add up to a long


def _all_neighbours(words: Column) -> Column:
    """The sum over all pairs of neighbours, from which single ones can be taken out again."""
    return F.aggregate(F.sequence(F.lit(0), F.size(words)), F.lit(0).cast("long"), lambda a, i: a + _neighbours(words, i - 1, i))


def _whole(words: Column) -> Column:
    """Key of a line as it is, made of its pairs of neighbours."""
    return F.xxhash64(F.size(words), _all_neighbours(words))


def _shortened(words: Column) -> Column:
    """Keys that ``_whole`` gives for the line without one word, for each word."""
    n = F.size(words)
    return F.array_distinct(_with(_all_neighbours(words), lambda t: F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(
        n - 1, t - _neighbours(words, i - 1, i) - _neighbours(words, i, i + 1) + _neighbours(words, i - 1, i + 1)))))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two rows of words differ by one word replaced, inserted or left out."""
    longer, shorter = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    differs = F.zip_with(longer, shorter, lambda x, y: ~x.eqNullSafe(y))
    at = F.array_position(differs, True).cast("int")
    without = F.concat(F.slice(longer, F.lit(1), at - 1), F.slice(longer, at + 1, F.size(longer)))
    return F.when(F.size(a) == F.size(b), F.size(F.filter(differs, lambda d: d)) <= 1).otherwise(
        (F.size(longer) == F.size(shorter) + 1) & (without == shorter))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus from ``text``.

    Earlier means in a document with a smaller doc_id or further up in the same one. A line repeats
    another if they are equal or, from ``least_words`` words on, if one word was replaced, inserted or
    left out. In short lines one word is much of what is said, so by default they must be equal; 1 compares
    all lines alike. Lines are compared as they came in, removed ones included. Blank lines stay. All other
    columns of ``docs`` (doc_id, text, ...) are kept, and n_lines and n_removed are added or replaced.
    A line is only known by its pairs of neighbouring words when one is inserted or left out, so such a
    repeat can be missed if an earlier line has the same pairs in another order ("a b a c a", "a c a b a").
    Missing texts stay missing, with no lines. Equal rows are judged as one document.
    """
    folder = new_run_dir(docs.sparkSession, "lines")
    texts = docs.select("doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    lines = texts.select("doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line_key", F.xxhash64("line"))
    place = F.struct("doc_id", "row_key", "line_no")
    first = lines.groupBy("line_key").agg(F.min(place).alias("first"))

    words = F.split("line", " ")
    long = lines.where(F.size(words) >= least_words)
    halves = long.select("line_key", F.explode(_with(words, _halves)).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line_key").alias("a"), F.max("line_key").alias("b")).where("a <> b").select("half")
    alike = halves.join(shared, "half").select("line_key").distinct()

    # Their words are read from the documents that have them first.
    wanted = first.join(alike, "line_key").groupBy("first.row_key").agg(F.collect_set("first.line_no").alias("wanted"))
    found = texts.join(wanted, "row_key").dropDuplicates(["row_key"]).select("doc_id", "row_key", _with(F.split("text", "\n"), lambda all_lines: F.transform(
        "wanted", lambda i: F.struct(i.alias("line_no"), F.get(all_lines, i).alias("line")))).alias("lines"))
    found = stored(found.select("doc_id", "row_key", F.inline("lines")).select(
        F.xxhash64("line").alias("line_key"), place.alias("place"), words.alias("words")), f"{folder}/alike")

    keys = found.select("line_key", "place", F.explode(_replaced(F.col("words"))).alias("variant"))
    earliest = keys.groupBy("variant").agg(F.min(F.struct("place", "line_key")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    replaced = keys.join(earliest, "variant").where("line_key <> earliest.line_key").select(
        "line_key", F.col("earliest.line_key").alias("other"))

    line = F.struct("place", "line_key")
    whole = found.select(line.alias("whole"), _whole(F.col("words")).alias("variant"))
    longer = found.select(line.alias("longer"), F.explode(_shortened(F.col("words"))).alias("variant"))
    inserted = longer.join(whole, "variant").groupBy(F.greatest("longer", "whole")["line_key"].alias("line_key"), F.col("whole.line_key").alias("short")).agg(
        F.min(F.least("longer", "whole"))["line_key"].alias("other")).drop("short")
    pairs = replaced.union(inserted).distinct()
    near = pairs.join(found.select("line_key", "words"), "line_key").join(
        found.select(F.col("line_key").alias("other"), F.col("words").alias("other_words")), "other").where(
        _one_edit(F.col("words"), F.col("other_words"))).select("line_key").distinct().withColumn("near", F.lit(True))

    judged = first.join(near, "line_key", "left")
    gone = (F.col("near").isNotNull() | ~place.eqNullSafe(F.col("first"))) & ~F.col("blank")
    flags = lines.select("doc_id", "row_key", "line_no", "line_key", (F.trim("line") == "").alias("blank")).join(judged, "line_key")
    flags = flags.select("row_key", F.struct("line_no", gone.alias("gone")).alias("flag")).groupBy("row_key").agg(
        F.sort_array(F.collect_set("flag"))["gone"].alias("gone")).alias("flags")  # named, as documents may have such columns too

    kept = F.filter(F.zip_with(F.split("text", "\n"), "flags.gone", lambda line, out: F.when(~out, line)), lambda line: line.isNotNull())
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    joined = docs.select(columns).alias("docs").join(flags, F.xxhash64("docs.doc_id", "docs.text") == F.col("flags.row_key"), "left")
    return joined.select(*(F.when(F.col("docs.text").isNotNull(), F.array_join(kept, "\n")).alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in columns),
                         F.coalesce(F.size("flags.gone"), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size(F.filter("flags.gone", lambda out: out)), F.lit(0)).alias("n_removed"))
