"""Text is accepted as JSON only if it is one complete value, and each line is parsed once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trendlake.functions import json_shapes, numbers
from trendlake.functions.dates import utc_day_of_millis
from trendlake.jobs import covid, landing, streams
from trendlake.sources.landing import keyed_spread
from trendlake.sources.responses import parsed_body


def values(spark, texts, column):
    rows = [(i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, text string").select("i", column.alias("value"))
    return [row.value for row in sorted(df.collect())]


def test_only_one_complete_value_is_json(spark):
    texts = ['{"a":1}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} x }', '{"a":1},"end"', "[1,2]", "[1] 7", None]
    objects = values(spark, texts, json_shapes.json_object("text").isNotNull())
    assert objects == [True] + [False] * 7
    documents = values(spark, texts, json_shapes.complete_json("text").isNotNull())
    assert documents == [True, False, False, False, False, True, False, False]


def test_chart_bodies_end_with_their_array(spark):
    texts = ["[[1,2]]", "[[1,2]]]", "[[1,2]] 7", "[[1,2]][[3,4]]", "[]", "[[1,2]],[[3,4]]"]
    assert values(spark, texts, parsed_body(F.col("text"))) == [[[1, 2]], None, None, None, [], None]


def test_numbers_are_decimal_text_and_exact(spark):
    texts = ["12.9", "12d", "0x1p4", "9007199254740993", " 1.5e3", "NaN", "-3.7"]
    assert values(spark, texts, numbers.truncated_or_zero("text")) == [12, 0, 0, 9007199254740993, 1500, 0, -3]


def test_a_stamp_out_of_range_has_no_day(spark):
    days = values(spark, ["0", "9000000000000000000"], utc_day_of_millis(F.col("text").cast("bigint")))
    assert str(days[0]) == "1970-01-01" and days[1] is None


def test_readers_do_not_parse_in_a_filter(spark, data_root):
    for read in (landing.read_spy_lines, landing.read_keyed_games, landing.read_keyed_spread, landing.covid_clean_landing):
        plan = read(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line and "parse_json" in line]


def test_keyed_spread_reads_back_every_row(spark, data_root, out_dir):
    written = covid.covid_spread_job(spark, f"{data_root}/sf0.001", out_dir)
    files = [os.path.join(top, name) for top, _, names in os.walk(out_dir) for name in names if name.endswith(".txt")]
    lines = spark.read.text(files).select(F.lit("stage/covid_03/p").alias("source_file"), F.lit(1).alias("line_no"), F.col("value").alias("line"))
    assert keyed_spread(lines).count() == written.count()


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (streams.covid_spread_stream, "covid_daily"),
        (streams.video_daily_stream, "video_trending"),
        (streams.landing_stream_route, "landing_lines"),
        (streams.player_chart_stream, "chart_responses"),
    ],
)
def test_streams_read_tables_of_many_files(spark, data_root, scratch, stream, table):
    folder = f"{scratch}/{table}-parts"
    spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    whole, parts = stream(spark, f"{data_root}/sf0.001"), stream(spark, folder)
    for name, kind in whole.dtypes:
        if kind == "double":  # sums depend on the order of the rows in the last digits
            whole, parts = (df.withColumn(name, F.round(name, 9)) for df in (whole, parts))
    assert whole.count() > 0
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
