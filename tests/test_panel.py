"""Panel correlations on small made-up panels, checked against a direct computation."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlake.plans import panel

SCHEMA = "country string, new_cases bigint, total bigint, video_views bigint"


def pearson(pairs):
    """Population Pearson correlation, ``None`` with fewer than two pairs or a constant side."""
    if len(pairs) < 2:
        return None
    n = len(pairs)
    mx = sum(x for x, _ in pairs) / n
    my = sum(y for _, y in pairs) / n
    vx = sum((x - mx) ** 2 for x, _ in pairs)
    vy = sum((y - my) ** 2 for _, y in pairs)
    if vx == 0 or vy == 0:
        return None
    return sum((x - mx) * (y - my) for x, y in pairs) / math.sqrt(vx * vy)


def test_country_correlations(spark):
    rows = [
        ("A", 10, 100, 5),
        ("A", 20, 180, 5),  # views constant for A: no views correlation
        ("A", 30, 330, 5),
        ("A", None, 50, 7),  # missing cases: not a pair on either side
        ("A", 40, None, None),
        ("B", 5, 1, 2),  # a single pair: no correlation
        ("C", 1, 9, 3),
        ("C", 2, 7, 6),
        ("C", 3, 4, 9),
        ("C", 3, 4, 9),  # repeated row counts as another day
        ("D", 7, None, None),
    ]
    got = {r.country: r for r in panel.country_correlations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == ["A", "B", "C", "D"]
    for country, r in got.items():
        mine = [row for row in rows if row[0] == country]
        players = [(c, t) for _, c, t, _ in mine if c is not None and t is not None]
        views = [(c, v) for _, c, _, v in mine if c is not None and v is not None]
        assert r.player_days == len(players) and r.video_days == len(views)
        for value, want in ((r.players_corr, pearson(players)), (r.views_corr, pearson(views))):
            assert (value is None) == (want is None), country
            if want is not None:
                assert abs(value - want) < 1e-9
    assert got["A"].views_corr is None and got["B"].players_corr is None
    assert got["C"].players_corr < -0.9


values = st.one_of(st.none(), st.integers(0, 4))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B"]), values, values, values), max_size=15))
def test_country_correlations_match_direct_computation(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.country: r for r in panel.country_correlations(df).collect()}
    assert sorted(got) == sorted({c for c, *_ in rows})
    for country, r in got.items():
        mine = [row for row in rows if row[0] == country]
        players = [(c, t) for _, c, t, _ in mine if c is not None and t is not None]
        views = [(c, v) for _, c, _, v in mine if c is not None and v is not None]
        assert (r.player_days, r.video_days) == (len(players), len(views))
        for value, want in ((r.players_corr, pearson(players)), (r.views_corr, pearson(views))):
            assert (value is None) == (want is None)
            if want is not None:
                assert abs(value - want) < 1e-9


def test_refreshing_rewrites_only_changed_dates(spark, data_root, out_dir):
    from pathlib import Path

    from trendlake.jobs import panel

    folder = f"{data_root}/sf0.001"
    changed = panel.panel_refresh(spark, folder, out_dir)
    dates = {str(row.date) for row in changed.collect()}
    before, after = spark.read.parquet(f"{out_dir}/before/panel"), spark.read.parquet(f"{out_dir}/panel")
    players = spark.read.parquet(f"{out_dir}/player_stats")
    whole = before.drop("mostPopular", "averageGamersCount", "total").join(players, "date", "left").select(*before.columns)
    after = after.select(*before.columns)
    assert dates and after.exceptAll(whole).isEmpty() and whole.exceptAll(after).isEmpty()

    def parts():
        return {path: path.stat().st_mtime_ns for path in Path(f"{out_dir}/panel").glob("date=*/*.parquet")}

    written = parts()
    assert panel.refresh_players(spark, f"{out_dir}/panel", players, f"{out_dir}/again").isEmpty()
    assert parts() == written
    day = min(dates)
    later = players.withColumn("total", F.when(F.col("date") == day, -1).otherwise(F.col("total")))
    (row,) = panel.refresh_players(spark, f"{out_dir}/panel", later, f"{out_dir}/later").collect()
    assert (str(row.date), row.total) == (day, -1)
    assert {path.parent.name for path, _ in set(parts().items()) - set(written.items())} == {f"date={day}"}
