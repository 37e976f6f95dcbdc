"""File stream sources: a directory where a table's Parquet files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_PROVIDERS = "org.apache.spark.sql.execution.streaming.state."
_IN_MEMORY = _PROVIDERS + "HDFSBackedStateStoreProvider"
_ROCKSDB = _PROVIDERS + "RocksDBStateStoreProvider"


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``source_dir`` whose names match ``name_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    """Process everything available now (in as many micro-batches as the source allows), then stop.

    Unless the session names a state store, the state of a new stream is kept in RocksDB, which
    spills to disk. A stream that is resumed keeps the store it began with.
    """
    own = spark.conf.get(_STATE_STORE, None)
    if own in (None, _IN_MEMORY):
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        if own is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, own)
