"""What trends, for how long and along with what: runs of trending days, tags against the epidemic, games in titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import written_day
from trendlake.functions.numbers import integer_or_default
from trendlake.operators.dedupe import ascending_nulls_first, first_per_key
from trendlake.plans.youtube import VIDEO_RAW_COLUMNS

COUNTS = ("view_count", "likes", "dislikes", "comment_count")
_WORD = r"([\p{L}\p{N}]+)"


def _dated(videos: DataFrame) -> DataFrame:
    """Trending rows with the ``date`` written in them; others are left out."""
    return videos.withColumn("date", written_day("trending_date")).where("date IS NOT NULL")


def trending_runs(videos: DataFrame) -> DataFrame:
    """Per video and unbroken run of trending days: its first and last day, length and gain in views.

    Rows are reduced to one per video and day before the window, so a video's
    window holds no more rows than the calendar has days.
    """
    daily = _dated(videos).groupBy("video_id", "date").agg(F.max(integer_or_default("view_count")).alias("views"))
    nth = F.row_number().over(Window.partitionBy("video_id").orderBy("date"))
    # Within a run the date and the row number grow together, so their difference names the run.
    runs = daily.withColumn("run", F.date_sub("date", nth)).groupBy("video_id", "run")
    first, last = F.min(F.struct("date", "views")), F.max(F.struct("date", "views"))
    return runs.agg(first.alias("first"), last.alias("last"), F.count("*").alias("n_days")).select(
        "video_id",
        F.col("first.date").alias("first_day"),
        F.col("last.date").alias("last_day"),
        "n_days",
        (F.col("last.views") - F.col("first.views")).alias("views_gained"),
    )


def epidemic_days(videos: DataFrame, country_days: DataFrame) -> DataFrame:
    """Per trending day with epidemic rows: its distinct videos and the mean of new cases per million."""
    cases = country_days.groupBy("date").agg(F.avg("new_cases_per_million").alias("cases"))
    return _dated(videos).groupBy("date").agg(F.countDistinct("video_id").alias("day_videos")).join(cases, "date")


def tag_correlations(videos: DataFrame, days: DataFrame) -> DataFrame:
    """Per tag, the correlation of its share of a day's videos with the day's cases; give written ``epidemic_days``.

    A tag's share is 0 on days without it. Those days add nothing to the sum of
    products once the cases are centred, so no row is made for them.

    Most videos keep their tags while they trend. So a video's days are gathered
    per text of tags before the text is split, and only videos with several texts
    need their days gathered again per tag.
    """
    tagged = _dated(videos).select("date", "video_id", F.lower("tags").alias("tags")).where("tags != '[none]'")
    tagged = tagged.join(days.select("date"), "date", "left_semi")
    texts = tagged.groupBy("video_id", "tags").agg(F.collect_set("date").alias("dates"))
    texts = texts.withColumn("n_texts", F.count("*").over(Window.partitionBy("video_id")))
    tag = F.explode(F.array_distinct(F.split("tags", r"\|"))).alias("tag")
    steady = texts.where("n_texts = 1").select(tag, "dates")
    changed = texts.where("n_texts > 1").select("video_id", tag, "dates").groupBy("tag", "video_id")
    changed = changed.agg(F.array_distinct(F.flatten(F.collect_set("dates"))).alias("dates")).select("tag", "dates")
    # One row per tag and video, dealt anew because splitting makes many rows of few: tasks then count about equally much.
    seen = steady.union(changed).where("tag != ''").repartition("tag", "dates")
    # The first of its days counts a video for the tag as a whole.
    shown = seen.select("tag", F.posexplode("dates").alias("nth", "date"))
    counted = shown.groupBy("tag", "date").agg(F.count("*").alias("n"), F.count_if(F.col("nth") == 0).alias("new"))
    centred = F.col("cases") - days.agg(F.avg("cases")).scalar()
    shares = counted.join(days, "date").select("tag", "new", (F.col("n") / F.col("day_videos")).alias("share"), centred.alias("x"))
    sums = shares.groupBy("tag").agg(
        F.count("*").alias("n_days"),
        F.sum("new").alias("n_videos"),
        F.sum(F.col("share") * F.col("x")).alias("products"),
        F.avg("share").alias("mean"),
        F.var_pop("share").alias("variance"),
        (F.min("share") == F.max("share")).alias("even"),
    )
    all_days = days.agg(F.count("*")).scalar()
    squares_x = days.agg(F.when(F.min("cases") < F.max("cases"), F.var_pop("cases") * F.count("*"))).scalar()
    n = F.col("n_days")
    squares_y = n * F.col("variance") + n * F.col("mean") * F.col("mean") * (1 - n / all_days)
    varies = ~(F.col("even") & (n == all_days))
    correlation = F.when(varies, F.try_divide("products", F.sqrt(squares_x * squares_y)))
    return sums.select("tag", "n_days", "n_videos", correlation.alias("correlation"))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD))


def _spaced(text: Column) -> Column:
    """``text`` between spaces, so that one run of whole words can be looked for in another."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def name_phrases(games: DataFrame) -> DataFrame:
    """``game_id, phrase, n_words``: the words of each game's name; names without words are left out."""
    words = games.select("game_id", _words("name").alias("words"))
    named = words.select("game_id", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n_words"))
    return named.where("n_words > 0")


def game_mentions(videos: DataFrame, phrases: DataFrame, daily_players: DataFrame) -> DataFrame:
    """Per game and day with a title that names it: the videos, their views and the game's players.

    Titles are cut into their runs of words, of the lengths that names have, and joined to the names on the whole run.
    A video keeps its title for days, so each different title is cut once and what it names is joined back to its rows.
    The many runs carry a hash of the title instead of its text; the words are compared again in the end, so titles with
    the same hash aren't mixed up. Give written ``name_phrases``: Spark then knows their size and needn't shuffle the
    runs while they are small.
    """
    rows = _dated(videos).where("title IS NOT NULL").withColumn("title_hash", F.xxhash64("title"))
    titles = rows.select("title_hash", "title").distinct().withColumn("words", _words("title"))
    lengths = F.coalesce(phrases.agg(F.collect_set("n_words")).scalar(), F.array().cast("array<int>"))
    cut = titles.withColumn("n_words", F.explode(lengths)).where(F.col("n_words") <= F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("n_words") + 1)
    runs = F.transform(starts, lambda at: F.array_join(F.slice("words", at, F.col("n_words")), " "))
    said = cut.select("title_hash", F.explode(F.array_distinct(runs)).alias("phrase"))
    naming = rows.join(said.join(phrases, "phrase"), "title_hash")
    naming = naming.where(F.contains(_spaced(F.array_join(_words("title"), " ")), _spaced(F.col("phrase"))))
    named = naming.groupBy("game_id", "date", "video_id").agg(F.max(integer_or_default("view_count")).alias("views"))
    totals = named.groupBy("game_id", "date").agg(F.count("*").alias("n_videos"), F.sum("views").alias("views"))
    return totals.join(daily_players, ["game_id", "date"], "left").select(
        "game_id", "date", "n_videos", "views", "player_count"
    )


def version_history(videos: DataFrame) -> DataFrame:
    """Per video, each period in which its descriptive data stayed the same on all days it trended.

    Data that return after a change start a new version; days on which a video doesn't trend end none. Of several rows
    of a day, the one with the smallest ``trending_date`` counts, then the first by the other columns. A video's window
    holds one row per day.
    """
    described = [name for name in VIDEO_RAW_COLUMNS if name not in ("video_id", "trending_date", *COUNTS)]
    others = [name for name in VIDEO_RAW_COLUMNS if name not in ("video_id", "trending_date")]
    days = first_per_key(_dated(videos), ["video_id", "date"], ascending_nulls_first(["trending_date", *others]))
    days = days.select("video_id", "date", F.struct(*described).alias("data"))
    series = Window.partitionBy("video_id").orderBy("date")
    changed = ~F.col("data").eqNullSafe(F.lag("data").over(series))
    versions = days.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(series))
    periods = versions.groupBy("video_id", "version").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("n_days"), F.first("data").alias("data")
    )
    return periods.select("video_id", "first_day", "last_day", "n_days", "data.*")


def epidemic_lags(players: DataFrame, country_days: DataFrame, most_days: int = 28) -> DataFrame:
    """Per game and lag in days, the correlation of its daily players with new cases per million that long before.

    The epidemic has one row per day and lag here, as many as the calendar allows; written by the caller or not, it is reduced
    before the join. A constant side, or a single day, has no correlation.
    """
    cases = country_days.groupBy("date").agg(F.avg("new_cases_per_million").alias("x"))
    lagged = cases.select("x", "date", F.explode(F.sequence(F.lit(0), F.lit(most_days))).alias("lag_days"))
    lagged = lagged.select("x", "lag_days", F.date_add("date", F.col("lag_days")).alias("date"))
    pairs = players.select("game_id", "date", F.col("player_count").cast("double").alias("y")).join(lagged, "date")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return pairs.groupBy("game_id", "lag_days").agg(
        F.count(F.lit(1)).alias("n_days"), F.when(varied, correlation).alias("correlation")
    )
