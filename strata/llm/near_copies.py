"""Near-duplicate documents by a set similarity join along chosen paths.

A document is the set of its runs of four words. In each of several independent trees, a node
picks one or two places of a minwise signature and hands its documents on to a child per value
found there, so similar documents tend to travel together. Small nodes compare all their
documents; larger ones compare them with the node's smallest id and branch again. Candidates
are confirmed on the full sets, and links are followed to components.

Nodes carry four bits of every place, enough to leave out nearly all pairs under the bound where
they are formed. Only pairs that could join two components are confirmed one by one: what a
component already holds together needs no further links. In nodes that are still large at the last
depth, what is outside the main component is compared with all else inside tasks, block by block,
so large groups of copies or of merely similar documents never turn into all their pairs.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.steps import drop_step, stored
from strata.llm.word_hashes import WordHashes, runs_of
from strata.session import new_run_dir, ship_package

SIMILARITY = 80  # per cent of the union that two sets must share
PLACES = 64  # of a signature
TREES = 20
LEAF = 10  # documents up to which a node compares all pairs
DEPTH = 5
SECOND = 0.25  # share of nodes that pick two places: on average 1 / similarity are picked
LEAST_PLACES = 34  # equal places below which a pair is not confirmed: 5 standard errors under 80 %
BLOCK = 50_000  # runs of the documents that a task compares with as many others, in nodes that stay large
NODE = ("id", "n", "component", "sketch")  # what a node holds of each document


def shingles(text: str | None, hashes: WordHashes, k: int) -> np.ndarray:
    """Hashes of the distinct runs of ``k`` words of a text, in order; of all its words if it has fewer."""
    words = (text or "").encode().lower().split()  # on bytes, both work on ASCII alone
    return np.unique(runs_of(hashes.of(words), min(k, len(words)))) if words else np.zeros(0, np.uint64)


def signature(runs: np.ndarray, masks: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of each of several permutations of the runs, cut to 32 bits."""
    least = np.full(len(masks), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(runs), 2048):
        least = np.minimum(least, ((runs[start : start + 2048, None] ^ masks) * factors).min(axis=0))
    return ((least * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch(places: np.ndarray) -> np.ndarray:
    """The lowest four bits of every place of a signature, sixteen to a number."""
    nibbles = (places & 15).astype(np.uint64).reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
    return np.bitwise_or.reduce(nibbles, axis=1).view(np.int64)


def _alike(x: Column, y: Column) -> Column:
    """Whether enough places of two sketches agree; true for all pairs whose signatures agree in as many."""
    different = F.lit(0)
    for i in range(PLACES // 16):
        bits = F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        different += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return different <= PLACES - LEAST_PLACES


def _sets(docs: DataFrame, k: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), signature and sketch of each document."""
    picks = np.random.default_rng(11)
    masks = picks.integers(0, 1 << 63, PLACES, np.uint64)
    factors = picks.integers(0, 1 << 63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                runs = shingles(text.as_py(), hashes, k)
                rows.append((len(runs), xxhash.xxh3_128_digest(runs.tobytes()), signature(runs, masks, factors)))
            places = pa.array(np.concatenate([r[2] for r in rows]) if rows else np.zeros(0, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * PLACES, pa.int32()), places),
                 pa.array([sketch(r[2]) for r in rows], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "signature", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, n_shingles long, set_key binary, signature array<int>, sketch array<long>")


def _full_sets(docs: DataFrame, k: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(text.as_py(), hashes, k).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "runs"])

    return docs.select("id", "text").mapInArrow(build, "id long, runs array<long>")


def _children(path: Column | None) -> Column:
    """The paths on which a document with ``signature`` leaves a node; those of all roots without a path."""
    if path is None:
        pick = random.Random(3)
        places = [(tree, p) for tree in range(TREES)
                  for p in pick.sample(range(PLACES), 2 if tree < SECOND * TREES else 1)]
        return F.array(*(F.xxhash64(F.lit(tree), F.lit(p), F.get("signature", F.lit(p))) for tree, p in places))
    first, second = (F.pmod(F.xxhash64(path, F.lit(n)), F.lit(PLACES)).cast("int") for n in (1, 2))
    one = F.array(F.xxhash64(path, first, F.get("signature", first)))
    two = F.array(F.xxhash64(path, first, F.get("signature", first)), F.xxhash64(path, second, F.get("signature", second)))
    return F.when(F.pmod(F.xxhash64(path, F.lit(3)), F.lit(1000)) < 1000 * SECOND, two).otherwise(one)


def _compared(nodes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b) of the nodes that hold (path, *NODE), and what lies in large nodes.

    Only ids of different components are paired, and nodes within one component are dropped. The
    second table has one row per id, with the path and the least id of each large node that it is in."""
    sizes = nodes.groupBy("path").agg(
        F.count("*").alias("size"), F.min(F.struct(*NODE)).alias("least"),
        F.min("component").alias("one"), F.max("component").alias("other")).where("one <> other").drop("one", "other")
    held = stored(nodes.join(sizes, "path"), f"{folder}/held")  # most nodes hold a single document, and are gone

    def open_pair(x: Column, y: Column) -> Column:
        return (x["id"] < y["id"]) & (x["component"] != y["component"]) & (
            100 * F.least(x["n"], y["n"]) >= SIMILARITY * F.greatest(x["n"], y["n"])) & _alike(x["sketch"], y["sketch"])

    small = held.where(F.col("size") <= LEAF).groupBy("path").agg(F.collect_list(F.struct(*NODE)).alias("all"))
    pairs = small.select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y")).where(
        open_pair(F.col("x"), F.col("y"))).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    large = held.where(F.col("size") > LEAF)
    led = large.where(open_pair(F.col("least"), F.struct(*NODE))).select(F.col("least.id").alias("a"), F.col("id").alias("b"))
    places = large.groupBy("id").agg(F.collect_set(F.struct("path", F.col("least.id").alias("lead"))).alias("places"))
    found = stored(pairs.union(led).distinct(), f"{folder}/pairs"), stored(places, f"{folder}/large")
    drop_step(nodes.sparkSession, f"{folder}/held")
    return found


def _confirmed(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    a, b = (runs.select(F.col("id").alias(c), F.col("runs").alias(f"runs_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.join(b, "b").join(a, "a").withColumn("shared", shared).where(
        100 * F.col("shared") >= SIMILARITY * (F.size("runs_a") + F.size("runs_b") - F.col("shared"))).select("a", "b")


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose ids are in different components so far; an id without links is one of its own."""
    for c in "ab":
        pairs = pairs.join(groups.select(F.col("id").alias(c), F.col("component").alias(f"of_{c}")), c, "left").withColumn(
            f"of_{c}", F.coalesce(f"of_{c}", c))
    return pairs.where("of_a <> of_b").select("a", "b")


def _joined(docs: DataFrame, sets: DataFrame, pairs: DataFrame, links: DataFrame | None, groups: DataFrame | None, k: int,
            folder: str) -> tuple[DataFrame, DataFrame]:
    """Confirm pairs on the full sets and add them to the links and components so far."""
    if groups is not None:
        pairs = stored(_across(pairs, groups), f"{folder}/open")
        if pairs.isEmpty():
            return links, groups
    # Stored, their size is known, and texts are not shuffled if Spark finds it small enough.
    ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), f"{folder}/ids")
    # A repeated doc_id names several texts: the one whose set it stands for is taken.
    texts = docs.join(ids, F.col("doc_id") == F.col("id"))
    runs = stored(_full_sets(texts, k).withColumn("n", F.size("runs").cast("long")).join(
        sets.select("id", "n"), ["id", "n"], "left_semi").dropDuplicates(["id"]), f"{folder}/runs")
    # First each document's candidate with the smallest id, then whatever could still join two components.
    found = stored(_confirmed(pairs.groupBy("b").agg(F.min("a").alias("a")), runs), f"{folder}/first")
    links = found if links is None else links.union(found)
    groups = components(links, f"{folder}/groups")
    found = stored(_confirmed(_across(pairs, groups), runs), f"{folder}/second")
    if found.isEmpty():
        return links, groups
    links = links.union(found)
    return links, components(links, f"{folder}/joined")


def _with_components(sets: DataFrame, groups: DataFrame) -> DataFrame:
    return sets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _links_in(table: pa.Table) -> pa.Table:
    """Of a block of a node, one link from each text ``apart`` to each other component it is linked with."""
    apart, held = (table.filter(pc.equal(table["apart"], side)).combine_chunks() for side in (True, False))
    ids, parts = (held[c].to_numpy() for c in ("id", "component"))
    sizes = pc.list_value_length(held["runs"]).to_numpy()
    values, owners = pc.list_flatten(held["runs"]).to_numpy(), np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    links = []
    for x, part, runs in zip(apart["id"].to_pylist(), apart["component"].to_pylist(), apart["runs"]):
        runs = runs.values.to_numpy()
        first = np.searchsorted(values, runs)
        counts = np.searchsorted(values, runs, "right") - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[places], minlength=len(ids))
        linked = np.flatnonzero((100 * shared >= SIMILARITY * (len(runs) + sizes - shared)) & (parts != part))
        links += [(x, y) for y in ids[linked[np.unique(parts[linked], return_index=True)[1]]].tolist()]
    return pa.table({c: pa.array([link[i] for link in links], pa.int64()) for i, c in enumerate("ab")})


def _links_across(large: DataFrame, docs: DataFrame, k: int, folder: str) -> DataFrame:
    """Links (a, b) between what is outside the main component of a large node and all else in it.

    ``large`` has id, n, component and places. Nodes led by the same id mostly hold the same documents,
    and count as one. Both sides are dealt
    into blocks of about ``BLOCK`` runs, and each task compares two blocks on the full sets, so that
    neither a node nor its pairs are ever gathered."""
    nodes = large.select("id", "n", "component", F.explode(F.array_distinct(F.col("places")["lead"])).alias("node"))
    parts = nodes.groupBy("node", "component").agg(F.count("*").alias("size"), F.sum("n").alias("runs")).groupBy("node").agg(
        F.max(F.struct("size", "component", "runs")).alias("main"), F.sum("runs").alias("all"), F.count("*").alias("parts")).where("parts > 1")
    nodes = nodes.join(parts.select(
        "node", F.col("main.component").alias("main"), F.ceil((F.col("all") - F.col("main.runs")) / BLOCK).alias("apart_blocks"),
        F.ceil(F.col("all") / BLOCK).alias("held_blocks")), "node")
    nodes = stored(nodes, f"{folder}/nodes")
    ids = stored(nodes.select("id", "n").distinct(), f"{folder}/ids")
    runs = _full_sets(docs.join(ids, F.col("doc_id") == F.col("id")), k).withColumn("n", F.size("runs").cast("long")).join(
        ids, ["id", "n"], "left_semi").dropDuplicates(["id"])

    def every(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(side) - 1))

    own = F.xxhash64("id")
    sides = nodes.where("component <> main").select(
        "node", "id", "component", F.lit(True).alias("apart"), F.pmod(own, "apart_blocks").alias("i"), every("held_blocks").alias("j")).union(
        nodes.select("node", "id", "component", F.lit(False), every("apart_blocks"), F.pmod(own, "held_blocks")))
    return sides.join(runs.select("id", "runs"), "id").groupBy("node", "i", "j").applyInArrow(_links_in, "a long, b long").distinct()


def near_copy_groups(docs: DataFrame, k: int = 4) -> DataFrame:
    """n_shingles and component_id of every document in ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``k``-word runs share 80 % of their union. A
    component is named by the smallest doc_id in it. Documents without words are linked with
    nothing; of rows with a repeated doc_id, each is a document, under one name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near_copies")
    documents = stored(_sets(docs, k), f"{folder}/documents")
    sets = stored(documents.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"),
        F.first("sketch").alias("sketch")), f"{folder}/sets")

    nodes = sets.withColumn("component", F.col("id")).select(*NODE, F.explode(_children(None)).alias("path"))
    pairs, large = _compared(nodes, f"{folder}/1")
    links, groups = _joined(docs, sets, pairs, None, None, k, f"{folder}/1")
    # What the first level has joined is left out of the levels below.
    known, found = stored(_with_components(sets.drop("set_key"), groups), f"{folder}/known"), []
    for depth in range(2, DEPTH + 1):
        if large.isEmpty():
            break
        children = F.flatten(F.transform("places", lambda place: _children(place["path"])))
        nodes = large.join(known, "id").select(*NODE, F.explode(children).alias("path"))
        pairs, large = _compared(nodes, f"{folder}/{depth}")
        found.append(pairs)
    if found:
        links, groups = _joined(docs, sets, functools.reduce(DataFrame.union, found).distinct(), links, groups, k, f"{folder}/below")
    if not large.isEmpty():  # nodes that are still large: compare what is outside their main component with all others
        large = _with_components(large.join(sets.select("id", "n"), "id"), groups)
        found = stored(_links_across(large, docs, k, f"{folder}/across"), f"{folder}/last")
        if not found.isEmpty():
            groups = components(found if links is None else links.union(found), f"{folder}/all")

    named = sets.select("set_key", "id").join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return documents.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
