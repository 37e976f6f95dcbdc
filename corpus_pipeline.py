"""From raw documents to token ids: the steps that make a training corpus, in order.

Every step takes the documents that the one before it kept, as a written table.
``run`` applies them all to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import decontamination, jobs, near_duplicates, pieces, quality, secret_scan
from trendlake.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = quality.train(docs, jobs.table(spark, sf_dir, "labels").where(~jobs.held_out()))
    return quality.keep_good(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of equal and nearly equal texts."""
    return near_duplicates.one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the credentials in them that look live; ``n_chars`` follows the text."""
    cleaned = secret_scan.without_live_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.encode(docs, jobs.piece_model()).withColumn("n_pieces", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", remove_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus of the ``documents`` table in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
