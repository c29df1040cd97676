"""One job per operator: each takes a session and the folder of the corpus tables.

Tokenizer files come from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe_pieces, exact_search, source_mix, token_frames, toxicity, web_archives, whitening
from strata.llm.copied_passages import without_copied_passages
from strata.llm.lexical_search import search_documents
from strata.llm.near_copies import near_copy_groups
from strata.llm.repeated_lines import without_repeated_lines


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def encoded_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again: sizes and digests of both."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = bpe_pieces.with_round_trip(_documents(spark, sf_dir).select("doc_id", "text"), model)
    return codec.select("doc_id", F.size("codec.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("codec.ids", ","), 256).alias("ids_sha256"), F.sha2("codec.decoded", 256).alias("decoded_sha256"))


def best_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For one embedding in fifty, the five others with the highest integer inner product."""
    vectors = exact_search.whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), scale=256)
    return exact_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token files and read them back: places, sizes and checksums."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = token_frames.write_token_files(_documents(spark, sf_dir), tokenizer, end_id=0)
    return token_frames.read_tokens(index).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document by a model fitted on the labelled ones, and whether it is toxic."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= model.cutoff).alias("toxic"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In training order, every document with the words that a mix of all sources takes of it, and when."""
    mix = source_mix.by_first_use(source_mix.plan_mix(_documents(spark, sf_dir).select("doc_id", "source", "text")))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document; the one with the smallest id is kept."""
    return near_copy_groups(_documents(spark, sf_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when passages of 20 words that occur earlier are removed."""
    return without_copied_passages(_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))


def lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return without_repeated_lines(_documents(spark, sf_dir)).select("doc_id", "n_lines", "n_removed", "text")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and read them back: size, digest and kind of each record."""
    pages = web_archives.read_archives(web_archives.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet")))
    return pages.select(web_archives.page_id_of(F.col("id")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), web_archives.page_id_of(F.col("refers_to")).alias("refers_to"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, with its exact squared distance from the mean."""
    vectors = exact_search.whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), scale=64)
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    fit = whitening.fit_whitening(vectors, k=32)
    error = whitening.identity_error(vectors, fit)
    off = F.zip_with("vector", F.lit([int(s) for s in fit.sums]).cast("array<long>"), lambda x, s: fit.n * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    found = whitening.with_whitened(vectors, fit).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened"))
    explained = F.lit([float(v) / fit.total_variance for v in fit.variances]).cast("array<double>")
    return found.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                        F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
                        F.lit(error).alias("identity_error"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every benchmark item, the 20 documents that share most with it."""
    return search_documents(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), k=20)
