"""Removal of copied passages by parsing documents relative to all earlier text.

Every document is read as a row of factors, runs of words that copy consecutive words of one earlier
place, in the manner of relative Lempel-Ziv parsing. A factor follows the first place that holds its
words and ends where another place is the first, so copies of a passage never meet each other. The reference is the whole
corpus. Its index, spread over the cluster in blocks, gives for each window of ``length`` words the
first place that has it; a document asks every block that could know one of its windows. Factors
of at least ``length`` words are the duplicate spans. Since windows are looked up at every word, those
that lie across the border of two factors are found too.

Most windows are unique, and an anchor tells: the least hash among a window's short runs. Equal
windows have equal anchors, so only windows whose anchor occurs twice enter the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.steps import stored
from strata.llm.word_hashes import WordHashes, runs_of
from strata.session import new_run_dir, ship_package

ANCHOR_WORDS = 8
FACTOR = "struct<start: int, words: int, source: long, source_start: int>"


def _anchors(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` words the place and the hash of its anchor."""
    short = runs_of(values, min(ANCHOR_WORDS, length))
    span = length - min(ANCHOR_WORDS, length) + 1
    if len(short) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.lib.stride_tricks.sliding_window_view(short, span).argmin(axis=1)
    places = places + np.arange(len(places))
    return places, short[places]


def _all_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, row_key, anchor, twice) of the distinct anchors of each text; ``twice`` if one occurs at two places."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text in batch.column("text"):
                places, anchors = _anchors(hashes.of((text.as_py() or "").encode().split()), length)
                new = np.flatnonzero(np.diff(places, prepend=-1))
                found.append(np.unique(anchors[new], return_counts=True))
            rows = pa.array(np.repeat(np.arange(len(found)), [len(a) for a, _ in found]))
            anchors, counts = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("text_key").take(rows), batch.column("row_key").take(rows), pa.array(
                anchors.view(np.int64)), pa.array(counts > 1)], ["text_key", "row_key", "anchor", "twice"])

    return texts.select("text_key", "row_key", "text").mapInArrow(find, "text_key long, row_key long, anchor long, twice boolean")


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """(row_key, doc_id, start, window) of the windows whose anchor is among a text's ``anchors``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            starts, windows = [], []
            for text, known in zip(batch.column("text"), batch.column("anchors"), strict=True):
                values = hashes.of(text.as_py().encode().split())
                at = np.flatnonzero(np.isin(_anchors(values, length)[1].view(np.int64), known.values.to_numpy()))
                starts.append(at)
                windows.append(runs_of(values, length)[at])
            rows = pa.array(np.repeat(np.arange(len(starts)), [len(s) for s in starts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(rows), batch.column("doc_id").take(rows), pa.array(np.concatenate(starts).astype(np.int32)),
                 pa.array(np.concatenate(windows).view(np.int64))], ["row_key", "doc_id", "start", "window"])

    return texts.select("row_key", "doc_id", "text", "anchors").mapInArrow(
        find, "row_key long, doc_id long, start int, window long")


def factors(starts: np.ndarray, sources: np.ndarray, source_starts: np.ndarray, length: int) -> list[tuple[int, int, int, int]]:
    """Join windows, in order of start, into the longest factors: (start, words, source, source_start)."""
    if not len(starts):
        return []
    goes_on = (np.diff(starts) == 1) & (np.diff(sources) == 0) & (np.diff(source_starts) == 1)
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return list(zip(starts[first].tolist(), (starts[last] - starts[first] + length).tolist(), sources[first].tolist(),
                    source_starts[first].tolist(), strict=True))


def without_copied_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove from each document in ``docs`` (doc_id, text) all words of passages that occur earlier.

    A passage is ``length`` consecutive words; earlier means in a document with a smaller doc_id or
    further up in the same one, as the texts came in. Returns doc_id, n_words, n_removed, text (the words
    left, joined by one space) and factors, the copied spans with their first place. A text that is
    equal to that of a smaller doc_id loses all its words if they fill a window, and has no factors.
    Missing texts count as empty. Of rows with equal doc_id, equal texts are judged as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "passages")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"row_key": F.xxhash64("doc_id", F.coalesce("text", F.lit(""))), "text_key": F.xxhash64(F.coalesce("text", F.lit("")))})

    keys = texts.select("text_key", "row_key", "doc_id")
    first = keys.groupBy("text_key").agg(F.min(F.struct("doc_id", "row_key")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(keys.join(first, "text_key").where("row_key <> first.row_key").select("row_key").distinct(), f"{folder}/copies")

    anchors = stored(_all_anchors(texts, length), f"{folder}/anchors")
    repeated = anchors.groupBy("anchor").agg(
        F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.max("twice").alias("twice")).where("a <> b or twice").select("anchor")
    known = anchors.select("row_key", "anchor").join(repeated, "anchor").groupBy("row_key").agg(F.collect_set("anchor").alias("anchors"))
    known = stored(known.join(copies, "row_key", "left_anti"), f"{folder}/known")

    # One distribution of the texts serves both the search for windows and the removal.
    placed = texts.select("row_key", "doc_id", "text").repartition("row_key")
    windows = _windows(placed.join(known, "row_key"), length)
    index = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("source"))
    copied = windows.join(index, "window").where(~F.struct("doc_id", "start").eqNullSafe(F.col("source")))
    copied = copied.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct(
        "start", F.col("source.doc_id").alias("source"), F.col("source.start").alias("source_start")))).alias("windows"))
    copied = copied.select("row_key", "windows", F.lit(False).alias("copy")).union(
        copies.select("row_key", F.lit(None).cast("array<struct<start: int, source: long, source_start: int>>"), F.lit(True)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found, copy in zip(*(batch.column(c) for c in ("text", "windows", "copy")), strict=True):
                words, spans = text.as_py().encode().split(), []
                total = len(words)
                if copy.as_py():
                    words = words if total < length else []
                elif found.is_valid:
                    parts = [found.values.field(i).to_numpy() for i in range(3)]
                    spans = factors(*parts, length)
                    keep = np.ones(total, bool)
                    for start, size, *_ in spans:
                        keep[start : start + size] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                rows.append((total, total - len(words), b" ".join(words).decode(), [
                    dict(zip(("start", "words", "source", "source_start"), s, strict=True)) for s in spans]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(
                pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string(), kind)))],
                ["doc_id", "n_words", "n_removed", "text", "factors"])

    return placed.join(copied, "row_key", "left").select("doc_id", "text", "windows", "copy").mapInArrow(
        remove, f"doc_id long, n_words long, n_removed long, text string, factors array<{FACTOR}>")
