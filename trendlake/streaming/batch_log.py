"""Exactly-once micro-batch outputs without deleting anything.

A micro-batch may be replayed after a failure. Each batch writes its rows into
``<root>/batch=<id>/attempt=<uuid>``; Spark marks a finished write with a
``_SUCCESS`` file. A batch that already has a finished attempt is skipped, and
readers take exactly one finished attempt per batch, so partial writes from a
crashed attempt are never read and nothing has to be removed.

Every ``compact_every`` batches the log folds everything up to batch ``N`` into
``<root>/snapshot=<N>/attempt=<uuid>`` with its own reduction (latest row per
key, or summed deltas). Readers take the newest finished snapshot and the batches
after it, so a long-running stream reads a bounded number of folders. A log
that keeps every row gathers only the batches since its last snapshot; its readers
take all snapshots, so no row is written more than twice.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ID = "batch_id"
DEFAULT_COMPACT_EVERY = 50
_FINISHED = re.compile(r"/(batch|snapshot)=(\d+)/attempt=[^/]+/_SUCCESS$")


class BatchLog:
    """An append-only, batch-keyed table of micro-batch outputs under ``root``.

    Batches are numbered from 0 without gaps, as streams number them. ``reduce``
    turns rows (with ``batch_id``) into an equivalent smaller set for snapshots; it
    must be idempotent, because a snapshot is reduced again with the batches that
    follow it. With ``gather`` instead, a snapshot holds all rows since the last one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int | None = None,
        gather: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self.gather = gather
        self.compact_every = compact_every or DEFAULT_COMPACT_EVERY

    def _finished(self, kind: str = "batch", numbers: str = "*") -> dict[int, str]:
        """The folder of one finished attempt for each batch or snapshot whose number matches a file pattern."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}={numbers}/attempt=*/_SUCCESS")
        statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
        found: dict[int, str] = {}
        for status in statuses:
            path = status.getPath().toString()
            m = _FINISHED.search(path)
            if m and m.group(1) == kind:
                n = int(m.group(2))
                attempt = path[: -len("/_SUCCESS")]
                if n not in found or attempt < found[n]:
                    found[n] = attempt
        return found

    def _batches_after(self, last: int) -> dict[int, str]:
        """The finished batches after ``last``, without listing the earlier ones."""
        found: dict[int, str] = {}
        while True:
            numbers = range(last + 1, last + 1 + self.compact_every)
            more = self._finished("batch", "{" + ",".join(map(str, numbers)) + "}")
            if not more:
                return found
            found |= more
            last = numbers[-1]

    def _reader(self):
        return self.spark.read.schema(self.schema) if self.schema else self.spark.read

    def has(self, batch_id: int) -> bool:
        return batch_id in self._finished("batch", str(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is already finished; True when written.

        Every ``compact_every`` batches a snapshot up to this batch is written as well.
        """
        written = False
        if not self.has(batch_id):
            df.write.mode("errorifexists").parquet(f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex}")
            written = True
        if (self.reduce or self.gather) and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)
        return written

    def compact(self, up_to: int) -> None:
        """Write the rows up to ``up_to`` as a snapshot (once): all of them reduced, or those since the last snapshot."""
        snapshots = self._finished("snapshot")
        if up_to in snapshots:
            return
        if self.reduce:
            rows = self.read(up_to)
        else:
            batches = self._batches_after(max((n for n in snapshots if n < up_to), default=-1))
            rows = self._rows([path for number, path in sorted(batches.items()) if number <= up_to])
        if rows is None:
            return
        reduced = (self.reduce(rows) if self.reduce else rows).drop(BATCH_ID)
        reduced.write.mode("errorifexists").parquet(f"{self.root}/snapshot={up_to}/attempt={uuid.uuid4().hex}")

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows written for one finished batch."""
        return self._reader().parquet(self._finished("batch", str(batch_id))[batch_id])

    def read(self, up_to: int | None = None) -> DataFrame | None:
        """Rows of the newest snapshot (all snapshots without a reduction) and the finished batches after it.

        With ``up_to``, only what was written up to that batch.

        Each row carries the ``batch_id`` it was written in (a snapshot's rows
        carry the snapshot's batch). None when nothing is finished and no schema is known.
        """
        snapshots = {n: p for n, p in self._finished("snapshot").items() if up_to is None or n <= up_to}
        base = max(snapshots) if snapshots else -1
        batches = {b: p for b, p in self._batches_after(base).items() if up_to is None or b <= up_to}
        kept = [path for number, path in sorted(snapshots.items()) if number == base or not self.reduce]
        return self._rows(kept + [batches[b] for b in sorted(batches)])

    def _rows(self, paths: list[str]) -> DataFrame | None:
        if not paths:
            if self.schema is None:
                return None
            return self.spark.createDataFrame([], f"{self.schema}, {BATCH_ID} bigint")
        # One scan over every folder; the batch id comes from each file's folder name.
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:batch|snapshot)=(\d+)/attempt=", 1)
        return self._reader().parquet(*paths).withColumn(BATCH_ID, batch.cast("bigint"))


def latest_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A reduction keeping, per key, the row of the latest batch."""
    from trendlake.operators.dedupe import first_per_key

    return lambda rows: first_per_key(rows, keys, [F.col(BATCH_ID).desc()])


def summed(keys: list[str], measures: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A reduction summing ``measures`` per key (for logs of deltas)."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
