"""From raw documents to token ids in training order.

``STAGES`` names the steps in order. Each takes a session, the documents that the step before
kept, and the folder of the corpus tables, and returns the documents for the next one; the last
returns their token ids, with a place that grows in training order. ``run`` applies them to a corpus
and stores the result of every step.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe_pieces import with_piece_ids
from strata.llm.near_copies import near_copy_groups
from strata.llm.repeated_lines import without_repeated_lines
from strata.llm.source_mix import WORD, in_training_order, plan_mix
from strata.llm.toxicity import fit_severity, with_severity
from strata.session import new_run_dir

SHINGLE_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxic severity of a model fitted on the labelled ones among them."""
    model = fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_severity(docs, model, severity="_severity").where(F.col("_severity") < model.cutoff).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one; n_chars is counted anew where lines went."""
    left = without_repeated_lines(docs)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, and all documents without an id."""
    copies = near_copy_groups(docs, SHINGLE_WORDS).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with words as often as the mix takes them, in training order."""
    return in_training_order(plan_mix(docs).where("size > 0")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """place, doc_id, lang, source and the SentencePiece ids of each text; the model lies in TOKENIZER_DIR.

    ``docs`` must be read from Parquet files that were written in training order. Spark reads files in
    any order, so rows are sorted back by file and row; ``place`` numbers them, with gaps."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    file = F.col("_metadata.file_name")  # a longer name has a higher part number
    ordered = docs.select("doc_id", "lang", "source", "text", F.length(file).alias("_length"), file.alias("_file"),
                          F.col("_metadata.row_index").alias("_row")).orderBy("_length", "_file", "_row")
    placed = ordered.select(F.monotonically_increasing_id().alias("place"), "doc_id", "lang", "source", "text")
    return with_piece_ids(placed, model).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def after_each_stage(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Apply the stages to the documents in ``sf_dir`` and give what each leaves, stored in the session's shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for step, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents in ``sf_dir`` after all stages, sorted by ``place``, in training order."""
    *_, (_, tokens) = after_each_stage(spark, sf_dir)
    return tokens.orderBy("place")


def cleaned_corpus_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stage and source: documents, words and tokens left after it. Step 0 is the corpus as it came.

    The mix takes some documents several times, and counts them as often."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    stages = [("raw", spark.read.parquet(f"{sf_dir}/documents.parquet")), *after_each_stage(spark, sf_dir)]
    left = []
    for step, (name, docs) in enumerate(stages[:-1]):  # encoding leaves out nothing
        ids = with_piece_ids(docs.select("source", "text"), model)
        left.append(ids.groupBy(F.lit(step).alias("step"), F.lit(name).alias("stage"), "source").agg(
            F.count("*").alias("documents"), F.coalesce(F.sum(F.regexp_count("text", F.lit(WORD))), F.lit(0)).alias("words"),
            F.sum(F.size("ids")).alias("tokens")))
    return functools.reduce(DataFrame.union, left)
