"""Finding credentials in documents, and telling live-looking ones from copied examples.

Each document's candidates are found with regular expressions. How many
distinct repositories and owners hold the same value over the whole corpus then
separates them: an example from a manual is copied widely, a live credential
stays with its owner. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.session import new_run_dir

# Kinds of candidates in order of listing: the pattern, the group that holds the value, and its least length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "issued": (
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"
        r"|-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----",
        0,
        14,
    ),
}
BASE_KINDS = ("assign", "access", "hex")
MOST_OWNERS, MOST_REPOSITORIES = 2, 4

_SPANS = "array<struct<start:bigint,kind_no:int,end:bigint,value_hash:bigint>>"


def kind_name(kind_no: Column) -> Column:
    """The name of a kind of candidate from its number."""
    return F.element_at(F.array(*map(F.lit, PATTERNS)), kind_no + 1)


def candidate_spans(text: Column) -> Column:
    """All candidates of a text in order of start, then kind: code points, end exclusive, and a hash of the value.

    Matches of one kind are leftmost and don't overlap; a match whose value is too short
    is dropped, but what it covers isn't searched again.
    """
    found = [_spans_of_kind(text, number, *PATTERNS[kind]) for number, kind in enumerate(PATTERNS)]
    return F.array_sort(F.concat(*found))


def _spans_of_kind(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    # The lengths of the pieces between matches and of the matches themselves give the positions.
    pieces = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(pieces.alias("piece"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(None).cast(_SPANS).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["piece"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(
            begin.alias("start"),
            F.lit(number).alias("kind_no"),
            end.alias("end"),
            F.xxhash64(part["value"]).alias("value_hash"),
        )
        kept = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        spans = F.coalesce(done["spans"], F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.when(kept, F.concat(spans, F.array(span))).otherwise(spans).alias("spans"))

    spans = F.aggregate(parts, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def candidates(documents: DataFrame, doc_id: str, text: str, repository: Column, owner: Column) -> DataFrame:
    """One row per document with its candidate ``spans``, the repository and the owner it belongs to.

    A missing text counts as empty. ``row_id`` tells documents of equal id apart.
    """
    return documents.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(doc_id).alias("doc_id"),
        repository.alias("repository"),
        owner.alias("owner"),
        candidate_spans(F.coalesce(F.col(text), F.lit(""))).alias("spans"),
    )


def ownership(found: DataFrame) -> DataFrame:
    """Per candidate value of the corpus, the distinct repositories and owners that hold it.

    An unknown repository or owner isn't counted.
    """
    values = found.select("repository", "owner", F.explode(F.array_distinct("spans.value_hash")).alias("value_hash"))
    return values.groupBy("value_hash").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )


def with_ownership(found: DataFrame, most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """The rows of ``found`` with each span marked ``live`` if at most ``most_owners`` owners hold its value, in at most
    ``most_repositories`` repositories.

    ``found`` is read three times: write it first. Only rows with candidates are shuffled.
    """
    spans = found.where(F.size("spans") > 0).select("row_id", "doc_id", F.explode("spans").alias("span"))
    judged = spans.withColumn("value_hash", F.col("span.value_hash")).join(ownership(found), "value_hash")
    span = F.struct(
        "span.start",
        "span.kind_no",
        "span.end",
        "repositories",
        "owners",
        ((F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)).alias("live"),
    )
    marked = judged.groupBy("row_id", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast(marked.schema["spans"].dataType)
    return marked.union(found.where(F.size("spans") == 0).select("row_id", "doc_id", none))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    number = list(PATTERNS).index(kind)
    return F.size(F.filter(spans, lambda span: span["kind_no"] == number)).cast("long")


def reported(spans: Column) -> Column:
    """The spans worth reporting: all of the base kinds, and those of other kinds that look live."""
    return F.filter(spans, lambda span: (span["kind_no"] < len(BASE_KINDS)) | span["live"])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind_name(s["kind_no"]), s["start"], s["end"])), ",")


REPLACEMENT = "[credential removed]"


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span, or each part of overlapping ones, replaced by ``REPLACEMENT``; spans are in order."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        between = F.substr(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(
            span["start"] >= done["at"],
            F.struct(span["end"].alias("at"), F.concat(done["text"], between, F.lit(REPLACEMENT)).alias("text")),
        ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text")))

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int")))

    return F.aggregate(spans, start, add, finish)


def without_live_secrets(documents: DataFrame, repository: Column, owner: Column, text: str = "text") -> DataFrame:
    """``documents`` with the credentials that look live removed from their texts, and their own columns.

    Widely copied examples stay. Documents without candidates, missing texts among them, are passed on as they are.
    """
    spark = documents.sparkSession
    value = F.coalesce(F.col(text), F.lit(""))
    named = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"), value.alias("text"), repository.alias("repository"), owner.alias("owner"))
    suspect = F.lit(False)
    for pattern, _, _ in PATTERNS.values():
        suspect = suspect | F.col("text").rlike(pattern)
    folder = f"{new_run_dir(spark, 'secret-candidates')}/documents"
    found = named.where(suspect).withColumns(
        {"row_id": F.monotonically_increasing_id(), "doc_id": F.lit(None).cast("string"), "spans": candidate_spans(F.col("text"))}
    )
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    live = with_ownership(found).select("row_id", F.filter("spans", lambda span: span["live"]).alias("live"))
    cleaned = found.join(live, "row_id").withColumn("cleaned", F.when(F.size("live") > 0, without_spans(F.col("text"), F.col("live"))))
    columns = [
        (F.coalesce("cleaned", f"document.{name}") if name == text else F.col(f"document.`{name}`")).alias(name)
        for name in documents.columns
    ]
    return named.where(~suspect).select("document.*").union(cleaned.select(columns))
