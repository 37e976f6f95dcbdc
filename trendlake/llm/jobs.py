"""Table-level entry points: each takes the session and the folder of tables and returns one row per input row.

The tables are ``documents`` (``doc_id``, ``text``, ``source``, ``lang``), ``labels``
(``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.jobs._io import publish
from trendlake.llm import decontamination, language, licenses, near_duplicates, page_text, pieces, pseudo_likelihood, quality, secret_scan
from trendlake.session import new_run_dir

PIECE_MODEL = "piece_bpe_32k.model"  # a file in the folder that TOKENIZER_DIR names


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside benchmark windows and the benchmark items they come from."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_hits(documents, table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "hits",
        "items",
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its license phrases, the labels of phrases and notices, and how sure the best match is."""
    found = licenses.with_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))
    every = F.concat("phrases", "notices")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every["label"])), ",").alias("labels"),
        F.coalesce(F.array_max(every["likeness"]), F.lit(0.0)).alias("score"),
        "notices",
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality score from a model fitted to labels outside the held-out fifth."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(documents, table(spark, tables_dir, "labels").where(~held_out()))
    return quality.with_quality(documents, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPTED_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the language of its text, from dictionaries of marked documents outside the held-out fifth."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(documents.where(~held_out()))
    return language.with_language(documents.drop("lang"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "reliable"
    )


def secret_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its credentials: counts by kind, their places, and how many look live.

    A document's ``source`` is the owner; its texts of one language there are a repository.
    """
    documents = table(spark, tables_dir, "documents")
    repository = F.concat_ws("/", "source", "lang")
    found = secret_scan.candidates(documents, "doc_id", "text", repository, F.col("source"))
    found = publish(spark, found, f"{new_run_dir(spark, 'secret-candidates')}/candidates")
    judged = secret_scan.with_ownership(found)
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind_no"] < len(secret_scan.BASE_KINDS))
    return judged.select(
        "doc_id",
        *(secret_scan.count_kind(spans, kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(secret_scan.reported(spans)).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page, the text of its article."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    text = F.col("main_text")
    return page_text.with_main_text(pages).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model file at ``path``, or the one of the tokenizer folder."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).read_bytes()


def text_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the ids of its SentencePiece pieces and a digest of the text decoded from them."""
    return encoded_pieces(table(spark, tables_dir, "documents"))


def encoded_pieces(documents: DataFrame) -> DataFrame:
    """The pieces of ``documents``, as ``text_pieces`` returns them."""
    model = piece_model()
    decoded = pieces.with_decoded(pieces.encode(documents, model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the class of equal and nearly equal texts it belongs to."""
    classes = near_duplicates.document_classes(table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", "first")


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how likely its words are given the words around them, by a model of all documents."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = publish(spark, pseudo_likelihood.word_counts(documents), f"{new_run_dir(spark, 'word-counts')}/counts")
    known = pseudo_likelihood.vocabulary(counts)
    return pseudo_likelihood.with_likelihood(documents, counts, known, pseudo_likelihood.train(documents, known))
