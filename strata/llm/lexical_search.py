"""Ranked lexical search: for each of a set of items, the documents that share most with it.

A score depends on a document's length and on how often it holds the item's terms, and on nothing else.
So documents are reduced to their counts of terms that any item has, and those with equal counts and
equal length weight form one class. Each class is scored once, and its members follow each other in
order of their ids. All scores are exact integers.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.steps import stored
from strata.session import new_run_dir, ship_package

ITEM_CHARS = 4_000_000  # characters of items whose terms tasks hold at once; more are searched in turns
CELLS = 1 << 18  # scores computed at once
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats; a missing text has none."""
    return text.translate(LETTERS).split() if text else []


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of ``sizes[k]`` places from ``starts[k]`` on, for every k."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Items:
    """Per term, the items that hold it and what it adds to their score."""

    def __init__(self, bags: list[Counter], weights: dict[int, int]):
        held = sorted((term, item, weights[term] * n) for item, bag in enumerate(bags) for term, n in bag.items() if term in weights)
        terms, self.items, self.weights = np.array(held, np.int64).reshape(-1, 3).T
        self.n = len(bags)
        self.starts = np.searchsorted(terms, np.arange(max(weights, default=0) + 2))
        # Sums of whole numbers in floating point are exact below this.
        self.exact = np.bincount(self.items, self.weights, self.n).max(initial=0) * 1e6 < 2**53

    def scores(self, rows: np.ndarray, terms: np.ndarray, parts: np.ndarray, n_rows: int) -> np.ndarray:
        """A score for every row and item, where ``parts`` holds the share of each of a row's ``terms``."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = _places(self.starts[terms], sizes)
        cells, values = np.repeat(rows * self.n, sizes) + self.items[at], np.repeat(parts, sizes) * self.weights[at]
        if self.exact:
            return np.bincount(cells, values, n_rows * self.n).astype(np.int64).reshape(n_rows, self.n)
        found = np.zeros(n_rows * self.n, np.int64)
        np.add.at(found, cells, values)
        return found.reshape(n_rows, self.n)


def _first(k: int, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The places of each item's ``k`` best entries: highest scores, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < k]


def best_documents(classes: Iterator[pa.RecordBatch], items: Items, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, score, document) of each item's ``k`` best members of the ``classes``.

    A class has m, terms and counts, and its members in ascending order, of which ``k`` are enough."""
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    reach = np.ones(items.n, np.int64)  # scores below this can't be among an item's best
    for batch in classes:
        per_turn = max(1, CELLS // items.n)
        for start in range(0, batch.num_rows, per_turn):
            part = batch.slice(start, per_turn)
            n = part.num_rows
            sizes = part.column("terms").value_lengths().to_numpy()
            rows, terms, counts = np.repeat(np.arange(n), sizes), *(
                part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            m = part.column("m").to_numpy()[rows]
            scores = items.scores(rows, terms, 1_000_000_000 * counts // (1000 * counts + 12 * m), n)
            if n > k:
                reach = np.maximum(reach, np.partition(scores, n - k, axis=0)[n - k])
            row, item = np.nonzero(scores >= reach)
            members, sizes = part.column("members").flatten().to_numpy(), part.column("members").value_lengths().to_numpy()
            firsts = np.cumsum(sizes) - sizes
            found = _first(k, item, scores[row, item], members[firsts[row]])
            row, item = row[found], item[found]
            new = np.repeat(item, sizes[row]), np.repeat(scores[row, item], sizes[row]), members[_places(firsts[row], sizes[row])]
            best = tuple(map(np.concatenate, zip(best, new, strict=True)))
            found = _first(k, *best)
            best = tuple(column[found] for column in best)
            full = np.flatnonzero(np.bincount(best[0], minlength=items.n) == k)
            reach[full] = np.maximum(reach[full], best[1][np.searchsorted(best[0], full, "right") - 1])
    return best


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (the number of all terms), and the terms that are in the vocabulary with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                found = terms_of(text.as_py())
                bag = Counter(map(vocabulary.get, found))
                del bag[None]
                lengths.append(len(found))
                terms += (held := sorted(bag))
                counts += map(bag.__getitem__, held)
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def _search(docs: DataFrame, items: dict[int | None, Counter], k: int, folder: str) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    bags = stored(_bags(docs, vocabulary), folder)
    n_docs, length = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most the vocabulary
    weights = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1))) for r in held}
    index = Items([Counter({vocabulary[t]: n for t, n in bag.items()}) for bag in items.values()], weights)
    ids = pa.array(list(items), pa.int64())

    found = bags.where("doc_id IS NOT NULL AND size(terms) > 0").withColumn("m", F.expr(f"75 + 25 * n * {n_docs}L div {length}L"))
    # The hash brings copies together at little cost; the other columns tell apart what only shares the hash.
    same = ["hash", "m", "terms", "counts"]
    in_class = Window.partitionBy(*same).orderBy("doc_id")
    classes = found.withColumn("hash", F.xxhash64("m", "terms", "counts")).withColumn("place", F.row_number().over(in_class)).where(
        F.col("place") <= k).groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, scores, doc = best_documents(batches, index, k)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(doc), pa.array(scores)], ["item_id", "doc_id", "score"])

    return classes.select("m", "terms", "counts", "members").mapInArrow(score, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """For each item, the ``k`` documents with the highest scores above 0, ties to the smaller doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Returns item_id,
    rank (from 1), doc_id and score. Missing and empty texts have no terms and find nothing. Documents
    without an id count in the statistics but are not returned; rows that repeat an id are ranked each.
    Texts with the same item_id form one item, equal ones once. Any number of items is searched: as many
    at a time as ``ITEM_CHARS`` allows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "search")
    items = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    turns = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS + 1
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for turn in range(turns):
        bags: dict[int | None, Counter] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).orderBy("item_id").collect():
            bags.setdefault(row["item_id"], Counter()).update(terms_of(row["text"].encode()))
        if any(bags.values()):
            found.append(_search(docs, bags, k, f"{folder}/{turn}"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return functools.reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
