"""Table, keyed-JSON, CSV and JSON Lines writers.

Each writer writes once to a folder that must not exist yet (``errorifexists``):
a job run owns its output folder, and a retried task never appends twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY, VALUE = "key", "value"

# CSV options for RFC 4180 style output: quotes doubled inside quoted fields,
# empty values written as empty fields, white space kept. Lines end in "\n":
# with another line separator the writer would also rewrite line breaks inside
# quoted values.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table."""
    df.write.mode("errorifexists").parquet(path)


def keyed_json(df: DataFrame, key: Column | str, value_columns: Sequence[str] | None = None) -> DataFrame:
    """``(key, value)`` rows: the key as text and the row (or ``value_columns``) as a JSON object.

    Dates inside the JSON are ``yyyy-MM-dd`` text, NULL members are written as ``null``. Rows are ordered by the key
    compared as text (``'1001990'`` before ``'1002'``), a global range-partitioned sort.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    cols = list(value_columns) if value_columns is not None else df.columns
    return df.select(
        key_col.cast("string").alias(KEY),
        F.to_json(F.struct(*cols), {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}).alias(VALUE),
    ).orderBy(KEY)


def write_keyed_lines(keyed: DataFrame, path: str) -> None:
    """Write ``(key, value)`` rows as ``key<TAB>value`` text lines, in key order."""
    keyed.select(F.concat_ws("\t", KEY, VALUE).alias("value")).write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, header: bool) -> None:
    """Write text columns as RFC 4180 CSV; fields holding a comma, quote or line break are quoted."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", str(header).lower()).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line (UTF-8, non-ASCII text unescaped)."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_empty_files(names: DataFrame, path: str) -> None:
    """An empty text file in a folder ``file=<name>`` below ``path`` for each of ``names``; Spark's writer makes none without rows."""
    jvm, conf = names.sparkSession._jvm, names.sparkSession._jsc.hadoopConfiguration()
    escape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for (name,) in names.toLocalIterator():
        file = jvm.org.apache.hadoop.fs.Path(f"{path}/file={escape(name)}/part-00000.txt")
        file.getFileSystem(conf).create(file, True).close()
