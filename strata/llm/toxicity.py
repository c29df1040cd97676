"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

The chance that a text reaches a grade is ``sigmoid(weights . words - threshold)``: the weights
are shared by all grades, only the ordered thresholds differ. The expected severity is the sum of
these chances. Features are the words that labelled texts show to go with toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.steps import stored
from strata.session import new_run_dir, ship_package

MAX_LABELLED = 30_000  # labelled texts that a model is fitted on, picked by hash
MAX_FEATURES = 2_000  # words with a weight
LEAST_TEXTS = 3  # labelled texts that a feature occurs in
WORDS = re.compile(r"[^\W\d_]+").findall


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]
    cutoff: float = 0.5  # expected severity from which a text counts as toxic

    def severity(self, text: str | None) -> list[float]:
        """Chances of reaching grade 1, 2 and so on."""
        words = self.weights.keys() & set(WORDS((text or "").lower()))
        score = sum(sorted(map(self.weights.__getitem__, words)))
        with np.errstate(over="ignore"):
            return [float(1 / (1 + np.exp(np.float64(t - score)))) for t in self.thresholds]


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, steps: int = 600,
                penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link model by gradient steps on the penalised likelihood.

    Text ``rows[i]`` has feature ``columns[i]``; ``grades`` are the texts' grades from 0."""
    top, n = int(grades.max()), len(grades)
    reached = np.array([(grades >= g).mean() for g in range(1, top + 1)])
    # The first threshold and the logarithms of the gaps to the next keep the thresholds ordered.
    start = -np.log(reached / (1 - reached))
    free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    weights, state = np.zeros(features), np.zeros((2, features + top))
    for step in range(1, steps + 1):
        gaps = np.exp(free[1:])
        edges = np.concatenate([[-np.inf], np.cumsum([free[0], *gaps]), [np.inf]])
        score = np.bincount(rows, weights[columns], n)
        # A text has grade g when it reaches g but not g + 1.
        above, below = (1 / (1 + np.exp(np.clip(edges[grades + k] - score, -500, 500))) for k in (0, 1))
        chance = np.maximum(above - below, 1e-12)
        d_above, d_below = above * (1 - above), below * (1 - below)
        d_score = -(d_above - d_below) / chance / n
        by_edge = np.bincount(grades, d_above / chance / n, top + 1)[1:] - np.bincount(grades, d_below / chance / n, top + 1)[:-1]
        tail = np.cumsum(by_edge[::-1])[::-1]
        slope = np.concatenate([np.bincount(columns, d_score[rows], features) + penalty * weights, tail[:1], tail[1:] * gaps])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope * slope
        move = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, free = weights - move[:features], free - move[features:]
    return weights, np.cumsum([free[0], *np.exp(free[1:])])


def _texts(column: pa.Array) -> Iterator[str | None]:
    """The texts of a batch, of which few are held at once."""
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).to_pylist()


def _words(texts: DataFrame) -> DataFrame:
    """(doc_id, toxic, word) for the distinct words of each labelled text."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(WORDS(t.lower()))) for t in _texts(batch.column("text"))]
            at = np.repeat(np.arange(len(words)), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                                              pa.array([w for ws in words for w in ws], pa.string())], ["doc_id", "toxic", "word"])

    return texts.select("doc_id", "toxic", "text").mapInArrow(split, "doc_id long, toxic int, word string")


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fit a model on at most ``max_labelled`` labelled texts.

    ``labels`` tell toxic texts (1) from others (0). Of the toxic ones, those with more than the
    usual number of marked words, words that tell toxic texts from others, get grade 2, the rest
    grade 1. Rows without id, label or text are left out. Without both kinds of label every text gets severity 0.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # At most max_labelled ids and labels are sent out, so no text is shuffled and all are read once.
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id")
    texts = stored(texts, f"{new_run_dir(docs.sparkSession, 'labelled_texts')}/texts")
    words = _words(texts)
    totals = {toxic: n for toxic, n in texts.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return SeverityModel({}, (float("inf"),))
    # How many standard errors a word's share of toxic texts lies off the share among all texts.
    share = toxic / (toxic + clean)
    surprise = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    marked = words.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).where(
        F.col("n") >= LEAST_TEXTS).withColumn("surprise", surprise).orderBy(F.desc(F.abs("surprise")), "word").limit(MAX_FEATURES)
    marked = marked.collect()
    place = {r.word: k for k, r in enumerate(marked)}
    telling = {r.word for r in marked if r.surprise > 3 and r.bad > 0.9 * r.n}
    found = texts.select("doc_id", "toxic", "text").mapInArrow(_features(place), "doc_id long, toxic int, features array<int>").collect()
    rows = np.repeat(np.arange(len(found)), [len(r.features) for r in found])
    columns = np.array([f for r in found for f in r.features], np.int64)
    strong = np.array([sum(marked[f].word in telling for f in r.features) for r in found])
    grades = np.array([r.toxic for r in found])
    usual = np.median(strong[grades == 1])
    grades = grades + ((grades == 1) & (strong > usual))
    weights, thresholds = fit_ordinal(rows, columns, grades, len(marked))
    score = np.bincount(rows, weights[columns], len(grades))
    severity = (1 / (1 + np.exp(np.clip(thresholds[:, None] - score, -500, 500)))).sum(axis=0)
    return SeverityModel({w: float(weights[k]) for w, k in place.items()}, tuple(map(float, thresholds)),
                         _cutoff(severity[grades == 0], severity[grades > 0]))


def _cutoff(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that parts the two kinds best, both weighing the same."""
    values = np.unique(np.concatenate([clean, toxic]))
    middles = np.sqrt(values[1:] * values[:-1]) if len(values) > 1 else values
    caught = 1 - np.searchsorted(np.sort(toxic), middles) / len(toxic)
    spared = np.searchsorted(np.sort(clean), middles) / len(clean)
    return float(middles[np.argmax(caught + spared)])


def _features(place: dict[str, int]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(map(place.__getitem__, place.keys() & set(WORDS(t.lower())))) for t in _texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int32()))], ["doc_id", "toxic", "features"])

    return find


def with_severity(docs: DataFrame, model: SeverityModel, text: str = "text", severity: str = "severity") -> DataFrame:
    """Add the expected severity of each text, from 0 to the highest grade.

    A text is toxic from ``model.cutoff`` on. Missing texts count as empty. A column of that name is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sum(model.severity(t)) for t in _texts(batch)], pa.float64())

    return docs.withColumn(severity, grade(text))

