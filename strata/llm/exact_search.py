"""Exact search for the vectors with the highest inner products.

Vectors are packed into blocks that hold one dimension after another. For each query, a block's
scores grow by a few dimensions at a time; after each step, vectors that could not reach the
query's k best so far even if their remaining dimensions pointed the same way as the query's are
dropped, and the columns of the others are compacted. All scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ship_package

QUERIES_PER_BLOCK, VECTORS_PER_BLOCK = 256, 4096
DIMENSIONS_PER_STEP = 16


def _packed(vectors: DataFrame, per_block: int, prefix: str) -> DataFrame:
    """Blocks of up to ``per_block`` vectors, made where the vectors lie: ids, dimensions and components."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, per_block):
                part = batch.slice(start, per_block)
                rows = part.column("vector").to_pylist()
                dims = max(map(len, rows))
                block = np.zeros((dims, len(rows)), np.int64)
                for k, row in enumerate(rows):
                    block[: len(row), k] = row
                ids = part.column("vec_id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
                    (ids.tobytes(), pa.binary()), (dims, pa.int32()), (block.tobytes(), pa.binary()))],
                    [f"{prefix}_{c}" for c in ("ids", "dims", "block")])

    return vectors.mapInArrow(pack, f"{prefix}_ids binary, {prefix}_dims int, {prefix}_block binary")


def best_of_block(query: np.ndarray, own_id: int, ids: np.ndarray, block: np.ndarray, lengths: np.ndarray, k: int):
    """The ``k`` best (score, id) of a block for one query, ties to the smaller id.

    ``lengths[s]`` holds, for each vector, the length of what is left of it from step ``s`` on."""
    alive = np.flatnonzero(ids != own_id)
    scores = np.zeros(len(alive), np.int64)
    for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
        part = query[start : start + DIMENSIONS_PER_STEP]
        rows = block[start : start + DIMENSIONS_PER_STEP]
        scores = scores + part @ (rows if len(alive) == block.shape[1] else rows[:, alive])
        if len(alive) > k:
            rest = query[start + DIMENSIONS_PER_STEP :].astype(float)
            reach = np.sqrt(rest @ rest) * lengths[step + 1][alive] * (1 + 1e-9)
            least = np.partition(scores - reach, len(alive) - k)[len(alive) - k]
            keep = scores + reach >= least
            alive, scores = alive[keep], scores[keep]
    order = np.lexsort((ids[alive], -scores))[:k]
    return scores[order], ids[alive][order]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Both tables have vec_id and vector, an array of integers without missing components; other
    columns are ignored. A query never finds vectors of its own vec_id. Returns query_id, rank
    (from 1), vec_id and score, ties to the smaller vec_id; fewer than ``k`` rows if there are
    fewer vectors. A shorter vector counts as filled up with zeros. Blocks of queries meet blocks
    of vectors, so memory is bounded however many there are of either.
    """
    ship_package(vectors.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, own = np.frombuffer(pair["v_ids"], np.int64), np.frombuffer(pair["q_ids"], np.int64)
                block = np.frombuffer(pair["v_block"], np.int64).reshape(pair["v_dims"], len(ids))
                asked = np.frombuffer(pair["q_block"], np.int64).reshape(pair["q_dims"], len(own)).T
                dims = min(block.shape[0], asked.shape[1])  # beyond that, one side is zero
                squares = np.square(block[:dims].astype(float))
                steps = range(0, dims + DIMENSIONS_PER_STEP, DIMENSIONS_PER_STEP)
                lengths = [np.sqrt(squares[s:].sum(axis=0)) for s in steps]
                found = [best_of_block(q[:dims], o, ids, block[:dims], lengths, k) for q, o in zip(asked, own, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(s) for s, _ in found])), pa.array(np.concatenate([i for _, i in found])),
                     pa.array(np.concatenate([s for s, _ in found]))], ["query_id", "vec_id", "score"])

    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")]
    pairs = _packed(queries.select(columns), QUERIES_PER_BLOCK, "q").crossJoin(
        _packed(vectors.select(columns), VECTORS_PER_BLOCK, "v"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and vector, the components times ``scale`` rounded down, of embeddings without missing or infinite parts.

    A component that exceeds 2**28 when scaled raises an error, as sums of products might not fit 64 bits."""
    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) <= 1 << 28, F.floor(scaled)).otherwise(
            F.raise_error(F.lit("an embedding has a component too large for whole numbers")).cast("long"))

    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~bad).select(
        "vec_id", F.transform("embedding", whole).alias("vector"))
