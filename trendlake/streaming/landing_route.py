"""Route landing lines into typed tables continuously as new files arrive.

The source is a folder of line tables (``source_file, line_no, line``) that
grows as files land. The file source's checkpoint processes each arriving
file once; a streaming de-duplication on ``(source_file, line_no)`` keeps a
line that is delivered again from being routed twice, even across restarts.
Each micro-batch routes its lines in one pass and logs the shape rows and one
typed table per shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.sources import landing
from trendlake.streaming.batch_log import BatchLog
from trendlake.streaming.sources import file_stream, run_available

LINES_SCHEMA = "source_file string, line_no bigint, line string"
SHAPE_ROWS = "source_file string, line_no bigint, shape string"


def run(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Route every landing line available in ``source_dir``, resuming from ``state_dir``."""
    lines = file_stream(spark, source_dir, LINES_SCHEMA, name_glob, max_files_per_trigger)
    fresh = lines.where(F.col("source_file").startswith("landing/")).dropDuplicates(["source_file", "line_no"])
    routed_log = BatchLog(spark, f"{state_dir}/routed", gather=True)

    def route(batch: DataFrame, batch_id: int) -> None:
        routed_log.write(landing.routed(batch), batch_id)
        routed = routed_log.read_batch(batch_id)
        for shape in (*landing.SHAPES, landing.JUNK):
            BatchLog(spark, f"{state_dir}/{shape}", gather=True).write(landing.typed_table(routed, shape), batch_id)

    run_available(spark, fresh.writeStream.foreachBatch(route), f"{state_dir}/checkpoints/lines")


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """``source_file, line_no, shape`` for every line routed so far."""
    routed = BatchLog(spark, f"{state_dir}/routed", gather=True).read()
    if routed is None:
        return spark.createDataFrame([], SHAPE_ROWS)
    return landing.shape_rows(routed)


def typed(spark: SparkSession, state_dir: str, shape: str) -> DataFrame | None:
    """The typed table of one shape (``spy``, ``store``, ``covid`` or ``junk``) routed so far."""
    return BatchLog(spark, f"{state_dir}/{shape}").read()
