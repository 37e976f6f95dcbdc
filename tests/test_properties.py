"""Random small inputs checked against brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlake.plans import covid, playcounts, youtube

DAY_MS = 86_400_000
BASE_MS = 1_577_836_800_000  # 2020-01-01T00:00:00Z

series = st.lists(
    st.tuples(st.integers(0, 120), st.integers(0, DAY_MS - 1), st.integers(0, 50)), max_size=12
)
games = st.dictionaries(st.integers(1, 5), series, min_size=1, max_size=4)


def _day(ms: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // DAY_MS)


def brute_fill(samples: list[tuple[int, int]], observed_first: bool) -> dict[dt.date, int]:
    """Per day from the first to the last sample day: the month's (or the day's) last sample in array order."""
    if not samples:
        return {}
    days = [_day(ms) for ms, _ in samples]
    month_last, day_last = {}, {}
    for (ms, count), day in zip(samples, days):
        month_last[(day.year, day.month)] = count
        day_last[day] = count
    out, d = {}, min(days)
    while d <= max(days):
        if (d.year, d.month) in month_last:
            out[d] = day_last[d] if observed_first and d in day_last else month_last[(d.year, d.month)]
        d += dt.timedelta(days=1)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games=games, observed_first=st.booleans())
def test_daily_fill_matches_brute_force(spark, games, observed_first):
    rows = []
    for game, points in games.items():
        samples = [(BASE_MS + day * DAY_MS + offset, count) for day, offset, count in points]
        rows.append((game, samples))
    histories = spark.createDataFrame(rows, "game_id bigint, playcounts array<struct<timestamp:bigint,count:bigint>>")
    samples = playcounts.flatten(histories)
    fill = playcounts.fill_observed_first if observed_first else playcounts.fill_month_last
    got = {(r.game_id, r.date): r.player_count for r in fill(samples).collect()}
    want = {(g, d): c for g, s in rows for d, c in brute_fill(s, observed_first).items()}
    assert got == want

    calendar_days = sorted({d for _, d in want})[::2]
    calendar = spark.createDataFrame([(d,) for d in calendar_days * 2], "date date")
    leaders = {r.date: tuple(r)[1:] for r in playcounts.daily_stats(histories, calendar, observed_first).collect()}
    expected = {}
    for day in calendar_days:
        counts = sorted((-c, g) for (g, d), c in want.items() if d == day)
        if counts:
            total = -sum(c for c, _ in counts)
            expected[day] = (counts[0][1], int(total / len(counts)), total)
    assert leaders == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["A", "B", "B "]), st.integers(0, 20), st.integers(-5, 30)), min_size=1, max_size=25
    )
)
def test_spread_matches_brute_force(spark, rows):
    raw = spark.createDataFrame(
        [("X", "", c, (dt.date(2020, 3, 1) + dt.timedelta(days=d)).isoformat(), "0", str(n), "1", "0", "0", "1")
         for c, d, n in rows],
        covid.RAW_TABLE_SCHEMA,
    )
    got = {(r.country, r.date): r.covid_spread_speed for r in covid.spread(raw).collect()}
    picked = {}
    for c, d, n in rows:
        key = (c, dt.date(2020, 3, 1) + dt.timedelta(days=d))
        picked[key] = min(picked.get(key, n), n)
    want = {}
    for (c, day), n in picked.items():
        history = [v for (c2, d2), v in picked.items() if c2 == c and 1 <= (day - d2).days <= 7]
        want[(c, day)] = (sum(history) / len(history)) / n if history and n != 0 else None
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert (got[key] is None) == (value is None)
        if value is not None:
            assert abs(got[key] - value) < 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["A", "B", "B "]), st.integers(0, 30), st.integers(-5, 30)), min_size=1, max_size=25
    )
)
def test_spread_by_anchor_matches_brute_force(spark, rows):
    raw = spark.createDataFrame(
        [("X", "", c, (dt.date(2020, 3, 1) + dt.timedelta(days=d)).isoformat(), "0", str(n), "1", "0", "0", "1")
         for c, d, n in rows],
        covid.RAW_TABLE_SCHEMA,
    )
    got = {(r.country, r.anchor_date): (r.date, r.covid_spread_speed) for r in covid.spread_by_anchor(raw).collect()}
    picked = {}
    for c, d, n in rows:
        picked[(c, d)] = min(picked.get((c, d), n), n)
    want = {}
    for c in {c for c, _ in picked}:
        days = {d: n for (c2, d), n in picked.items() if c2 == c}
        for anchor in range(min(days), max(days) + 8):
            in_frame = sorted(d for d in days if anchor - 7 <= d <= anchor)
            if not in_frame:
                continue
            latest, history = in_frame[-1], [days[d] for d in in_frame[:-1]]
            n = days[latest]
            speed = (sum(history) / len(history)) / n if history and n != 0 else None
            want[(c, dt.date(2020, 3, 1) + dt.timedelta(days=anchor))] = (
                dt.date(2020, 3, 1) + dt.timedelta(days=latest),
                speed,
            )
    assert got.keys() == want.keys()
    for key, (day, value) in want.items():
        assert got[key][0] == day
        assert (got[key][1] is None) == (value is None)
        if value is not None:
            assert abs(got[key][1] - value) < 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games=games)
def test_monthly_summary_matches_brute_force(spark, games):
    rows = []
    for game, points in games.items():
        rows.append((game, [(BASE_MS + day * DAY_MS + offset, count) for day, offset, count in points]))
    histories = spark.createDataFrame(rows, "game_id bigint, playcounts array<struct<timestamp:bigint,count:bigint>>")
    got = {(r.game_id, r.month): tuple(r)[2:] for r in playcounts.monthly_summary(playcounts.flatten(histories)).collect()}
    want = {}
    for game, samples in rows:
        months = {}
        for ms, count in samples:  # series order
            day = _day(ms)
            months.setdefault(dt.date(day.year, day.month, 1), []).append((count, day))
        for month, seq in months.items():
            counts = [c for c, _ in seq]
            peak = max(counts)
            peak_day = next(d for c, d in seq if c == peak)
            want[(game, month)] = (len(seq), min(counts), sum(counts) / len(seq), peak, peak_day, seq[-1][0])
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key][:2] == value[:2] and got[key][3:] == value[3:]
        assert abs(got[key][2] - value[2]) < 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["v1", "v2", "v3"]),
            st.sampled_from(["1", "2", "7", None]),
            st.sampled_from(["2020-08-12T01:00:00Z", "2020-08-13T00:00:00Z", "not a day"]),
            st.sampled_from(["10", "-3", "x", None]),
        ),
        max_size=20,
    )
)
def test_category_day_totals_matches_brute_force(spark, rows):
    names = {"1": "One", "2": "Two"}  # category 7 and NULL match no category
    cats = spark.createDataFrame([("c.json", i, t) for i, t in names.items()], "source_file string, id string, title string")
    full = []
    for vid, cat, day, views in rows:
        r = dict.fromkeys(youtube.VIDEO_RAW_COLUMNS, "x")
        r.update(video_id=vid, categoryId=cat, trending_date=day, view_count=views, comment_count="1")
        full.append(tuple(r[c] for c in youtube.VIDEO_RAW_COLUMNS))
    videos = spark.createDataFrame(full, ", ".join(f"{c} string" for c in youtube.VIDEO_RAW_COLUMNS))
    got = {(r.date, r.category_id): tuple(r)[2:] for r in youtube.category_day_totals(youtube.enrich(videos, cats)).collect()}
    groups = {}
    for vid, cat, day, views in rows:
        if cat in names and day != "not a day":
            key = (dt.date.fromisoformat(day[:10]), int(cat))
            groups.setdefault(key, []).append((vid, int(views) if views in ("10", "-3") else 0))
    day_rows = {}
    for (day, _), members in groups.items():
        day_rows[day] = day_rows.get(day, 0) + len(members)
    want = {
        (day, cat): (names[str(cat)], len(m), len({v for v, _ in m}), sum(x for _, x in m), len(m), len(m) / day_rows[day])
        for (day, cat), m in groups.items()
    }
    assert got == want
