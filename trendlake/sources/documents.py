"""Whole JSON documents split into rows.

A category document is one JSON object (or, from some producers, a top-level
array) per file. Each document is parsed once to a VARIANT and split with the
``variant_explode`` table function: an object gives one row per top-level member
(key = member name), an array one row per element (key NULL). A document that
does not parse gives no rows and is reported as failed. A document is one row,
so a whole document has to fit in one task; that is the unit the producers write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.json_shapes import complete_json, json_type

_DOC = "__doc"


def parsed_documents(docs: DataFrame) -> DataFrame:
    """``source_file, __doc``: each document as a VARIANT (NULL when it does not parse)."""
    return docs.select("source_file", complete_json("document").alias(_DOC))


def document_members(docs: DataFrame) -> DataFrame:
    """``source_file, key, value``: one row per top-level member or element, value as a VARIANT."""
    parsed = parsed_documents(docs).where(F.col(_DOC).isNotNull())
    exploded = parsed.lateralJoin(docs.sparkSession.tvf.variant_explode(F.col(_DOC).outer()))
    return exploded.select("source_file", "key", "value")


def documents_to_rows(docs: DataFrame) -> DataFrame:
    """``source_file, key, value`` with the value as JSON text."""
    return document_members(docs).select("source_file", "key", F.to_json("value").alias("value"))


def failed_documents(docs: DataFrame) -> DataFrame:
    """``source_file`` of documents that do not parse as JSON."""
    return parsed_documents(docs).where(F.col(_DOC).isNull()).select("source_file")


def category_rows(docs: DataFrame) -> DataFrame:
    """``source_file, id, title`` for each element of an ``items`` array with a string id and title.

    Members other than ``items`` and array documents are ignored; elements
    lacking either field are skipped; text is returned unchanged.
    """
    members = document_members(docs).where(F.col("key") == F.lit("items"))
    lists = members.where(F.schema_of_variant("value").startswith("ARRAY")).select(
        "source_file", F.col("value").alias(_DOC)
    )
    items = lists.lateralJoin(docs.sparkSession.tvf.variant_explode(F.col(_DOC).outer())).select(
        "source_file", F.col("value").alias("item")
    )
    item = F.col("item")
    valid = (F.coalesce(json_type(item, "$.id") == "STRING", F.lit(False))) & (
        F.coalesce(json_type(item, "$.snippet.title") == "STRING", F.lit(False))
    )
    return items.where(valid).select(
        "source_file",
        F.variant_get(item, "$.id", "string").alias("id"),
        F.variant_get(item, "$.snippet.title", "string").alias("title"),
    )
