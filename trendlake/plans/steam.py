"""Game catalogs: combine statistics with store release dates and choose popular games.

Both catalogs are reduced to one row per id under a total order before the
join, each with a map-side limit so a repeated id never reaches its reducer as
more than one row per map partition. The two reduced sides are hash
partitioned on the id already, so the inner join adds no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import month_day_year
from trendlake.functions.numbers import owners_lower_bound
from trendlake.operators.dedupe import ascending_nulls_first, first_per_key
from trendlake.sources.envelopes import SPY_FIELDS

GAME_COLUMNS = ("game_id", "name", "positive", "negative", "owners", "ccu", "release_date")

# Default selection thresholds; every comparison is strict.
RELEASED_BEFORE_YEAR = 2020
MIN_POSITIVE = 30_000
MIN_POSITIVE_SHARE = 0.8
MIN_CCU = 5_000
MIN_OWNERS = 5_000_000
TAKE_N = 20


def dedupe_spy(spy: DataFrame) -> DataFrame:
    """One statistics row per ``appid``: the first by the other fields in declared order, NULL first."""
    return first_per_key(spy, ["appid"], ascending_nulls_first(SPY_FIELDS[1:]))


def pick_store(store: DataFrame) -> DataFrame:
    """One store row per ``steam_appid``: smallest ``(coming_soon, date)``, false before true."""
    return first_per_key(store, ["steam_appid"], ascending_nulls_first(["coming_soon", "date"]))


def release_dates(store: DataFrame) -> DataFrame:
    """``steam_appid, release_date`` for store rows whose date text parses; ``coming_soon`` is ignored."""
    parsed = store.select("steam_appid", month_day_year("date").alias("release_date"))
    return parsed.where(F.col("release_date").isNotNull())


def kept_releases(store: DataFrame) -> DataFrame:
    """Store rows announced as coming soon or carrying a parseable date, unchanged."""
    return store.where(F.col("coming_soon") | month_day_year("date").isNotNull())


def combine(spy: DataFrame, store: DataFrame) -> DataFrame:
    """One game row per id found in both catalogs.

    One row is picked per id on each side first; then the picked store row's
    date is parsed, and a failed parse drops the game even if another store
    row for the id would parse.
    """
    s = dedupe_spy(spy)
    r = pick_store(store)
    joined = s.join(r, s["appid"] == r["steam_appid"], "inner")
    return joined.select(
        F.col("appid").alias("game_id"),
        "name",
        "positive",
        "negative",
        "owners",
        "ccu",
        month_day_year("date").alias("release_date"),
    ).where(F.col("release_date").isNotNull())


def unmatched(spy: DataFrame, store: DataFrame) -> DataFrame:
    """Ids present in exactly one catalog, with the side that lacks them.

    One aggregation over the union of both id lists (partial aggregation keeps
    repeated ids cheap) instead of two anti joins.
    """
    ids = spy.select(F.col("appid").alias("game_id"), F.lit(1).alias("in_spy"), F.lit(0).alias("in_store"))
    ids = ids.unionByName(
        store.select(F.col("steam_appid").alias("game_id"), F.lit(0).alias("in_spy"), F.lit(1).alias("in_store"))
    )
    sides = ids.groupBy("game_id").agg(F.max("in_spy").alias("s"), F.max("in_store").alias("r"))
    return sides.where(F.col("s") != F.col("r")).select(
        "game_id", F.when(F.col("s") == 1, F.lit("store")).otherwise(F.lit("spy")).alias("missing_side")
    )


def released_before(games: DataFrame, year: int = RELEASED_BEFORE_YEAR) -> DataFrame:
    """Games released before 1 January of ``year``."""
    return games.where(F.col("release_date") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))


def _well_reviewed(positive: int, ratio: float):
    pos = F.col("positive").cast("double")
    share = F.try_divide(pos, (F.col("positive") + F.col("negative")).cast("double"))
    return (F.col("positive") > positive) & F.coalesce(share > ratio, F.lit(False))


def well_reviewed(games: DataFrame, positive: int = MIN_POSITIVE, ratio: float = MIN_POSITIVE_SHARE) -> DataFrame:
    """``positive`` above the cutoff and a positive share above ``ratio``; no reviews never raises."""
    return games.where(_well_reviewed(positive, ratio))


def many_owners(games: DataFrame, owners: int = MIN_OWNERS) -> DataFrame:
    """Games whose owners range starts above ``owners``; an unparseable range fails."""
    return games.where(F.coalesce(owners_lower_bound("owners") > owners, F.lit(False)))


def choose(
    games: DataFrame,
    year: int = RELEASED_BEFORE_YEAR,
    positive: int = MIN_POSITIVE,
    ratio: float = MIN_POSITIVE_SHARE,
    ccu: int = MIN_CCU,
    owners: int = MIN_OWNERS,
) -> DataFrame:
    """Popular, well-reviewed, widely owned games released before ``year``, in one filter."""
    return many_owners(well_reviewed(released_before(games, year), positive, ratio), owners).where(
        F.col("ccu") > ccu
    )


def take_first(games: DataFrame, n: int = TAKE_N) -> DataFrame:
    """The first ``n`` games ordered by id compared as text, with their names (a bounded top-k)."""
    return games.orderBy(F.col("game_id").cast("string")).limit(n).select("game_id", "name")


def top_by_ccu(games: DataFrame, n: int = TAKE_N) -> DataFrame:
    """The ``n`` games with the most concurrent players, ties by id, with their 1-based rank.

    ``limit`` plans as a per-partition top-k merged in one task; the rank is
    numbered over those ``n`` rows only.
    """
    order = [F.col("ccu").desc(), F.col("game_id").asc()]
    top = games.orderBy(*order).limit(n).select("game_id", "name", "ccu")
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dropouts(spy: DataFrame, store: DataFrame, games: DataFrame, chosen: DataFrame, steps: DataFrame) -> DataFrame:
    """For each game of either catalog, why it isn't in the daily player statistics, or ``counted``.

    ``games`` are the combined catalogs, ``chosen`` the games to request (a bounded number), and ``steps`` tells of each chosen
    game what became of it (``game_id``, ``outcome``).
    """
    names = dedupe_spy(spy).select(F.col("appid").alias("game_id"), "name", F.lit(True).alias("in_spy"))
    stored = store.select(F.col("steam_appid").alias("game_id")).distinct().withColumn("in_store", F.lit(True))
    cutoff = F.make_date(F.lit(RELEASED_BEFORE_YEAR), F.lit(1), F.lit(1))
    unselected = (
        F.when(F.col("release_date") >= cutoff, "too_recent")
        .when(~_well_reviewed(MIN_POSITIVE, MIN_POSITIVE_SHARE), "poorly_reviewed")
        .when(F.col("ccu") <= MIN_CCU, "few_players")
        .when(~F.coalesce(owners_lower_bound("owners") > MIN_OWNERS, F.lit(False)), "few_owners")
        .otherwise("not_taken")
    )
    combined = games.select("game_id", unselected.alias("unselected"))
    outcome = (
        F.when(F.col("in_spy").isNull(), "no_statistics")
        .when(F.col("in_store").isNull(), "no_store_record")
        .when(F.col("unselected").isNull(), "no_release_date")
        .otherwise(F.coalesce("outcome", "unselected"))
    )
    later = F.broadcast(chosen.select("game_id").join(steps, "game_id"))
    joined = names.join(stored, "game_id", "full").join(combined, "game_id", "left").join(later, "game_id", "left")
    return joined.select("game_id", "name", outcome.alias("outcome"))
