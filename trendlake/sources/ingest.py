"""Resumable conversion of landing files, driven by an append-only manifest.

The manifest logs ``started``, ``failed`` and ``done`` entries per file. After a
stopped run, a file needs conversion unless its latest entry (by ``logged_at``,
``done`` winning ties) is ``done``. A run converts each listed file to typed
rows, writes them, and only then appends ``done`` entries, so a crash between
the two leaves the file listed for the next run; a second run lists nothing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.dedupe import first_per_key
from trendlake.sources import landing

MANIFEST_SCHEMA = (
    "source_file string, status string, logged_at timestamp, output_path string, n_rows bigint, message string"
)


def latest_entries(manifest: DataFrame) -> DataFrame:
    """Each file's latest manifest entry; at equal times ``done`` wins, then status text order."""
    order = [
        F.col("logged_at").desc(),
        F.when(F.col("status") == "done", 0).otherwise(1).asc(),
        F.col("status").asc_nulls_last(),
    ]
    return first_per_key(manifest, ["source_file"], order)


def files_to_convert(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``source_file, reason`` for landing files that still need conversion.

    ``lines`` is any table with a ``source_file`` column: the landing lines, or
    a folder listing from :func:`trendlake.sources.files.file_list`.
    ``new``: no entry; ``retry``: the latest entry failed; ``unfinished``: it is
    ``started`` or any other status. Entries for files no longer in the landing
    folder are ignored.
    """
    files = landing.landing_files(lines).select("source_file").distinct()
    latest = latest_entries(manifest).select("source_file", "status")
    joined = files.join(latest, "source_file", "left")
    reason = (
        F.when(F.col("status").isNull(), F.lit("new"))
        .when(F.col("status") == "failed", F.lit("retry"))
        .otherwise(F.lit("unfinished"))
    )
    return joined.where(F.col("status").isNull() | (F.col("status") != "done")).select(
        "source_file", reason.alias("reason")
    )


def convert_pending(
    spark: SparkSession, lines: DataFrame, manifest_path: str, out_dir: str
) -> DataFrame:
    """Convert the files listed by :func:`files_to_convert` and append ``done`` entries.

    ``manifest_path`` is a Parquet table of manifest entries; new entries are
    appended to it only after the typed tables are written under ``out_dir``.
    Returns the entries appended (none when nothing was pending).
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    pending = files_to_convert(lines, manifest)
    todo = lines.join(pending.select("source_file"), "source_file", "left_semi")
    routed_path = f"{out_dir.rstrip('/')}/routed"
    landing.routed(todo).write.mode("errorifexists").parquet(routed_path)
    routed = spark.read.parquet(routed_path)
    for shape in (*landing.SHAPES, landing.JUNK):
        landing.typed_table(routed, shape).write.mode("errorifexists").parquet(f"{routed_path}_{shape}")
    entries = routed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "source_file",
        F.lit("done").alias("status"),
        F.current_timestamp().alias("logged_at"),
        F.lit(routed_path).alias("output_path"),
        "n_rows",
        F.lit(None).cast("string").alias("message"),
    )
    entries.write.mode("append").parquet(manifest_path)
    return entries
