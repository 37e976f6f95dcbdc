"""Where jobs write the tables they produce.

Jobs write their outputs (and cut long lineages) under the shared folder that
the cluster names in ``spark.checkpoint.dir``. Each run gets a fresh
sub-folder, so concurrent or repeated runs never overwrite one another.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

_RUNS_FOLDER = "trendlake-runs"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Raises when neither is set: jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _context_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write their tables"
        )
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session's SparkContext, when the session has one (not on Spark Connect)."""
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/{_RUNS_FOLDER}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
