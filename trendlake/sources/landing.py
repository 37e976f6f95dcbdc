"""Landing and stage files, one row per line: ``source_file, line_no, line``.

Producers drop JSON Lines files under ``landing/<day>/`` (``spy-*``, ``store-*``,
``covid-*`` and ``mixed-*``) and earlier stages leave ``key<TAB>json`` outputs
under ``stage/``. A strict reader decides what each line is:

* one trailing carriage return is ignored; a byte-order mark, truncation or a
  blank line makes the line invalid;
* a line's kind is decided by which record shape decodes it, not by its file;
* unknown members are ignored.

Every line is parsed to a VARIANT once and all shape checks run in the same
projection, so routing is a single narrow pass over the lines.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import json_shapes as js
from trendlake.functions.dates import iso_day
from trendlake.sources.envelopes import SPY_FIELDS, SPY_INTEGERS, SPY_OPTIONAL, SPY_STRINGS

COVID_TEXT_FIELDS = (
    "date",
    "location",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "new_cases_per_million",
)
SHAPES = ("spy", "store", "covid")
JUNK = "junk"
_V = "__json"


def file_name(source_file: Column | str = "source_file") -> Column:
    """The last path component of a file path."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.element_at(F.split(c, "/"), -1)


def landing_files(lines: DataFrame, name_prefix: str = "") -> DataFrame:
    """Lines of files under ``landing/`` whose file name starts with ``name_prefix``."""
    cond = F.col("source_file").startswith("landing/")
    if name_prefix:
        cond = cond & file_name().startswith(name_prefix)
    return lines.where(cond)


# --- record shapes over a parsed line ---------------------------------------------------


SPY_TYPES = (
    [("$.key", js.STRING), ("$.value", js.OBJECT)]
    + [(f"$.value.{f}", js.INTEGER) for f in SPY_INTEGERS]
    + [(f"$.value.{f}", js.STRING) for f in SPY_STRINGS]
    + [("$.value.score_rank", js.STRING + js.INTEGER)]
    + [(f"$.value.{f}", js.STRING + js.NULL + js.ABSENT) for f in SPY_OPTIONAL]
)
STORE_TYPES = [
    ("$.key", js.STRING),
    ("$.value", js.OBJECT),
    ("$.value.steam_appid", js.INTEGER),
    ("$.value.release_date", js.OBJECT),
    ("$.value.release_date.coming_soon", js.BOOLEAN),
    ("$.value.release_date.date", js.STRING),
]
COVID_TYPES = [(f"$.{f}", js.STRING) for f in COVID_TEXT_FIELDS]
KEYED_GAME_TYPES = [(f"$.{f}", js.INTEGER) for f in ("game_id", "positive", "negative", "ccu")] + [
    (f"$.{f}", js.STRING) for f in ("name", "owners", "release_date")
]
KEYED_SPREAD_TYPES = (
    [("$.date", js.STRING), ("$.country", js.STRING)]
    + [(f"$.{f}", js.INTEGER) for f in ("total_cases", "new_cases", "total_deaths", "new_deaths")]
    + [("$.average_global_new_cases_per_million", js.NUMBER), ("$.covid_spread_speed", js.NUMBER + js.NULL)]
)


def is_spy(v: Column) -> Column:
    """A game statistics envelope: string key, object value with the typed statistics fields."""
    return js.has_types(v, SPY_TYPES)


def is_store(v: Column) -> Column:
    """A store envelope: string key, integer ``steam_appid`` and a typed ``release_date`` object."""
    return js.has_types(v, STORE_TYPES)


def is_covid(v: Column) -> Column:
    """An epidemic record: the seven fields all JSON strings (the date's form is not checked)."""
    return js.has_types(v, COVID_TYPES)


def spy_columns(v: Column) -> list[Column]:
    """The 17 statistics fields of a spy-shaped line; ``score_rank`` as text, absent prices NULL."""
    cols = []
    for f in SPY_FIELDS:
        path = f"$.value.{f}"
        getter = js.get_bigint if f in SPY_INTEGERS else js.get_string
        cols.append(getter(v, path).alias(f))
    return cols


def store_columns(v: Column) -> list[Column]:
    return [
        js.get_bigint(v, "$.value.steam_appid").alias("steam_appid"),
        js.get_boolean(v, "$.value.release_date.coming_soon").alias("coming_soon"),
        js.get_string(v, "$.value.release_date.date").alias("date"),
    ]


def covid_columns(v: Column) -> list[Column]:
    return [js.get_string(v, f"$.{f}").alias(f) for f in COVID_TEXT_FIELDS]


def _once(parsed: Column) -> Column:
    """A parsed value as a row of its own, so that filters on it aren't moved below the parse and repeat it."""
    return F.explode_outer(F.array(parsed))


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.select("source_file", "line_no", "line", _once(js.json_line_object("line")).alias(_V))


# --- readers ------------------------------------------------------------------------------


def read_lines(lines: DataFrame) -> DataFrame:
    """The lines unchanged, blank and truncated ones included."""
    return lines.select("source_file", "line_no", "line")


def spy_lines(lines: DataFrame) -> DataFrame:
    """Typed statistics rows from landing ``spy-*`` files; invalid lines dropped."""
    parsed = _parsed(landing_files(lines, "spy-"))
    v = F.col(_V)
    return parsed.where(is_spy(v)).select("source_file", "line_no", *spy_columns(v))


def routed(lines: DataFrame) -> DataFrame:
    """Every landing line with its shape flags and typed payloads, in one pass.

    Columns: ``source_file, line_no, line, shapes`` (array of the shapes that
    decode the line, empty for junk), ``spy``, ``store`` and ``covid`` structs
    (NULL when the line does not have that shape).
    """
    parsed = _parsed(landing_files(lines))
    v = F.col(_V)
    flags = {"spy": is_spy(v), "store": is_store(v), "covid": is_covid(v)}
    shapes = F.array_compact(F.array(*[F.when(flags[s], F.lit(s)) for s in SHAPES]))
    return parsed.select(
        "source_file",
        "line_no",
        "line",
        shapes.alias("shapes"),
        F.when(flags["spy"], F.struct(*spy_columns(v))).alias("spy"),
        F.when(flags["store"], F.struct(*store_columns(v))).alias("store"),
        F.when(flags["covid"], F.struct(*covid_columns(v))).alias("covid"),
    )


def shape_rows(routed_lines: DataFrame) -> DataFrame:
    """``source_file, line_no, shape``: one row per shape decoding a line, ``'junk'`` when none does."""
    shapes = F.when(F.size("shapes") == 0, F.array(F.lit(JUNK))).otherwise(F.col("shapes"))
    return routed_lines.select("source_file", "line_no", F.explode(shapes).alias("shape"))


def typed_table(routed_lines: DataFrame, shape: str) -> DataFrame:
    """The typed rows of one shape (``spy``, ``store``, ``covid``) or the raw ``junk`` lines."""
    if shape == JUNK:
        return routed_lines.where(F.size("shapes") == 0).select("source_file", "line_no", "line")
    return routed_lines.where(F.col(shape).isNotNull()).select("source_file", "line_no", f"{shape}.*")


def route_by_shape(lines: DataFrame) -> DataFrame:
    return shape_rows(routed(lines))


def covid_line_checks(lines: DataFrame) -> DataFrame:
    """Landing ``covid-*`` lines with a ``reason`` (NULL for valid lines) and the seven text fields."""
    parsed = _parsed(landing_files(lines, "covid-"))
    v = F.col(_V)
    has_fields = is_covid(v)
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~has_fields, F.lit("missing_field"))
        .when(iso_day(js.get_string(v, "$.date")).isNull(), F.lit("bad_date"))
    )
    return parsed.select("source_file", "line_no", reason.alias("reason"), *covid_columns(v))


def quarantined_covid_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, reason`` for each rejected epidemic line."""
    return covid_line_checks(lines).where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")


def valid_covid_records(lines: DataFrame) -> DataFrame:
    """The seven text fields of each accepted epidemic line (the raw epidemic row shape)."""
    return covid_line_checks(lines).where(F.col("reason").isNull()).select(*COVID_TEXT_FIELDS)


def validate_files(lines: DataFrame) -> DataFrame:
    """Per landing file: all lines, blank lines, and lines valid for the file's kind (by name prefix)."""
    parsed = _parsed(landing_files(lines))
    v = F.col(_V)
    name = file_name()
    valid = (
        F.when(name.startswith("spy-"), is_spy(v))
        .when(name.startswith("store-"), is_store(v))
        .when(name.startswith("covid-"), is_covid(v) & iso_day(js.get_string(v, "$.date")).isNotNull())
        .when(name.startswith("mixed-"), is_spy(v) | is_store(v))
        .otherwise(F.lit(False))
    )
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(js.is_blank_line("line")).alias("n_blank"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("n_valid"),
    )


# --- stage outputs: key<TAB>json -----------------------------------------------------------


def _keyed_payload(lines: DataFrame, folder: str) -> DataFrame:
    """Lines under ``folder``, split at the first tab (never other white space), payload parsed."""
    scoped = lines.where(F.col("source_file").startswith(folder))
    payload = F.get(F.split(js.strip_one_cr("line"), "\t", 2), 1)
    return scoped.select("source_file", "line_no", _once(js.json_object(payload)).alias(_V))


def keyed_games(lines: DataFrame, folder: str = "stage/steam_01/") -> DataFrame:
    """Combined games from a ``key<TAB>json`` stage output, the key discarded."""
    parsed = _keyed_payload(lines, folder)
    v = F.col(_V)
    day = iso_day(js.get_string(v, "$.release_date"))
    valid = js.has_types(v, KEYED_GAME_TYPES) & day.isNotNull()
    return parsed.where(F.coalesce(valid, F.lit(False))).select(
        "source_file",
        "line_no",
        js.get_bigint(v, "$.game_id").alias("game_id"),
        js.get_string(v, "$.name").alias("name"),
        js.get_bigint(v, "$.positive").alias("positive"),
        js.get_bigint(v, "$.negative").alias("negative"),
        js.get_string(v, "$.owners").alias("owners"),
        js.get_bigint(v, "$.ccu").alias("ccu"),
        day.alias("release_date"),
    )


def keyed_spread(lines: DataFrame, folder: str = "stage/covid_03/") -> DataFrame:
    """Spread rows from a ``country/date<TAB>json`` stage output; countries with spaces survive."""
    parsed = _keyed_payload(lines, folder)
    v = F.col(_V)
    day = iso_day(js.get_string(v, "$.date"))
    counts = ("total_cases", "new_cases", "total_deaths", "new_deaths")
    valid = js.has_types(v, KEYED_SPREAD_TYPES) & day.isNotNull()
    return parsed.where(F.coalesce(valid, F.lit(False))).select(
        "source_file",
        "line_no",
        day.alias("date"),
        js.get_string(v, "$.country").alias("country"),
        *[js.get_bigint(v, f"$.{f}").alias(f) for f in counts],
        js.get_double(v, "$.covid_spread_speed").alias("covid_spread_speed"),
        js.get_double(v, "$.average_global_new_cases_per_million").alias("average_global_new_cases_per_million"),
    )


def typed_records(
    lines: DataFrame,
    fields: list[tuple[str, str, tuple[str, ...], str]],
    on_bad: str = "drop",
) -> DataFrame:
    """A strict typed scan of JSON lines with any record shape.

    ``fields`` lists ``(column, $.path, allowed JSON type tokens, Spark type)``;
    a line is valid when it is one complete JSON object and every path has an
    allowed type (include ``ABSENT`` and ``VOID`` for optional members). Valid
    lines give ``source_file, line_no`` and the typed columns. Invalid lines are
    dropped (``on_bad='drop'``) or fail the job (``on_bad='fail'``).
    """
    if on_bad not in ("drop", "fail"):
        raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")
    parsed = _parsed(lines)
    v = F.col(_V)
    valid = js.has_types(v, [(path, allowed) for _, path, allowed, _ in fields])
    if on_bad == "fail":
        message = F.concat(F.lit("invalid line "), F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"))
        valid = F.when(valid, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return parsed.where(valid).select(
        "source_file",
        "line_no",
        *[F.try_variant_get(v, path, spark_type).alias(name) for name, path, _, spark_type in fields],
    )


NO_JSON = "none"


def json_shape(line: str) -> str:
    """What kind of JSON value a line holds, without its values: names of members and types, arrays as the set of their elements.

    Every line that isn't one complete JSON value has the same shape.
    """

    def shape(value) -> str:
        if isinstance(value, dict):
            return "{" + ",".join(f"{json.dumps(name)}:{shape(value[name])}" for name in sorted(value)) + "}"
        if isinstance(value, list):
            return "[" + ",".join(sorted(set(map(shape, value)))) + "]"
        return "number" if isinstance(value, float) else type(value).__name__

    def no_number(text: str):
        raise ValueError(f"{text} isn't JSON")

    try:
        return shape(json.loads(line, parse_int=float, parse_constant=no_number))
    except (ValueError, RecursionError):
        return NO_JSON


def unknown_shapes(junk: DataFrame) -> DataFrame:
    """Each shape among ``junk`` lines: its first line, its ``n_lines`` and the ``n_files`` they are in.

    A carriage return at the end doesn't count, and lines empty without it are left out. Lines are reduced to a digest of their
    shape where they are read, so only counts and first lines are shuffled.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = (line.removesuffix("\r") for line in batch.column("line").to_pylist())
            shapes = [sha256(json_shape(line).encode("utf-8", "surrogatepass")).digest() if line else None for line in lines]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shapes, pa.binary())], names=[*batch.schema.names, "shape"])

    lines = junk.select("source_file", "line_no", "line")
    shaped = lines.mapInArrow(digests, "source_file string, line_no bigint, line string, shape binary").where("shape IS NOT NULL")
    first = F.min(F.struct("source_file", "line_no", "line")).alias("first")
    # One row per shape and file first: a shape that fills most files is counted without listing its lines.
    per_file = shaped.groupBy("shape", "source_file").agg(first, F.count(F.lit(1)).alias("n_lines"))
    counts = per_file.groupBy("shape").agg(F.min("first").alias("first"), F.sum("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_files"))
    return counts.select("first.*", "n_lines", "n_files")
