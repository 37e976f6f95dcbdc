"""Player-count entry points over ``chart_responses`` (and ``covid_daily`` for the calendar)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.jobs._io import calendar_days, publish, run_dir
from trendlake.operators import daily_fill
from trendlake.operators.calendar import in_calendar
from trendlake.plans import playcounts, steam
from trendlake.sinks.files import write_csv
from trendlake.sources import responses as resp
from trendlake.sources.envelopes import unwrap_spy, unwrap_store
from trendlake.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chart_responses")


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playcounts.flatten(resp.histories(_responses(spark, tables_dir)))


def latest_response_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's most recent stored response."""
    return resp.latest_per_game(_responses(spark, tables_dir))


def decode_playcounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored response without a transport error, its body decoded to a series."""
    return resp.decode(_responses(spark, tables_dir))


def fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose latest request failed in transport, with the message."""
    return resp.transport_errors(_responses(spark, tables_dir))


def _fetched(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Write the latest response of each game, then from it the error report and the histories, which are returned."""
    latest = publish(spark, resp.latest_per_game(responses), f"{path}/latest")
    publish(spark, resp.failed(latest), f"{path}/errors")
    return publish(spark, resp.decode(latest).select("game_id", "playcounts"), f"{path}/histories")


def steam_fetch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one history per fetched game and the transport-error report apart."""
    path = run_dir(spark, "steam_fetch", out_dir)
    return _fetched(spark, _responses(spark, tables_dir), path)


def flatten_playcounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per player-count sample."""
    return _samples(spark, tables_dir)


def last_sample_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playcounts.last_sample_per_month(_samples(spark, tables_dir))


def last_sample_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playcounts.last_sample_per_day(_samples(spark, tables_dir))


def daily_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playcounts.daily_spine(_samples(spark, tables_dir))


def fill_month_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playcounts.fill_month_last(_samples(spark, tables_dir))


def fill_observed_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playcounts.fill_observed_first(_samples(spark, tables_dir))


def playcounts_in_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-last daily counts on epidemic calendar days."""
    return in_calendar(fill_month_last(spark, tables_dir), "date", calendar_days(spark, tables_dir))


def daily_player_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily leaders from the observed-first fill on calendar days."""
    filled = in_calendar(fill_observed_first(spark, tables_dir), "date", calendar_days(spark, tables_dir))
    return daily_fill.daily_leaders(filled)


def steam_merge_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily statistics over every fetched history, month-last fill, calendar days only; written."""
    path = run_dir(spark, "steam_merge", out_dir)
    stats = playcounts.daily_stats(resp.histories(_responses(spark, tables_dir)), calendar_days(spark, tables_dir))
    return publish(spark, stats, f"{path}/daily_stats")


def steam_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both catalogs and stored replies to daily statistics of the twenty chosen games.

    Every stage is written before the next reads it: the combined games, the
    selected and chosen games, the histories and error rows, and the daily
    statistics. The chosen games are at most ``steam.TAKE_N`` rows, so the
    semi join that picks their histories broadcasts a side of known size.
    """
    path = run_dir(spark, "steam_pipeline", out_dir)
    spy = unwrap_spy(read_table(spark, tables_dir, "spy_catalog"))
    store = unwrap_store(read_table(spark, tables_dir, "store_catalog"))
    games = publish(spark, steam.combine(spy, store), f"{path}/games")
    selected = publish(spark, steam.choose(games), f"{path}/selected")
    chosen = publish(spark, steam.take_first(selected), f"{path}/chosen")
    responses = _responses(spark, tables_dir).join(
        F.broadcast(chosen.select("game_id")), "game_id", "left_semi"
    )
    histories = _fetched(spark, responses, path)
    stats = playcounts.daily_stats(histories, calendar_days(spark, tables_dir))
    return publish(spark, stats, f"{path}/daily_stats")


def playcounts_to_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every sample as ``game_id,timestamp,player_count`` CSV with a header."""
    path = run_dir(spark, "playcounts_csv", out_dir)
    samples = _samples(spark, tables_dir)
    texts = [F.col(c).cast("string").alias(c) for c in ("game_id", "timestamp", "player_count")]
    rows = publish(spark, samples.select(*texts), f"{path}/rows")
    write_csv(rows, f"{path}/csv", header=True)
    return rows


def steam_fetch_live(
    spark: SparkSession, tables_dir: str, fetch, out_dir: str | None = None, partitions: int = 8
) -> DataFrame:
    """Request the chosen games' player-count charts, one request per game, and write the replies.

    ``fetch`` is a :data:`trendlake.sources.fetch.Fetcher`, for example
    ``http_fetcher("https://<service>/app/{game_id}/chart-data.json")``. The
    replies are written once (``responses``), with the transport failures
    reported apart (``errors``) and the decoded histories (``histories``).
    """
    from trendlake.sources.fetch import fetch_once

    path = run_dir(spark, "steam_fetch_live", out_dir)
    spy = unwrap_spy(read_table(spark, tables_dir, "spy_catalog"))
    store = unwrap_store(read_table(spark, tables_dir, "store_catalog"))
    chosen = publish(spark, steam.take_first(steam.choose(steam.combine(spy, store))), f"{path}/chosen")
    replies = fetch_once(spark, chosen, fetch, f"{path}/responses", partitions)
    _fetched(spark, replies, path)
    return replies


def game_monthly_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and month of its latest stored history: samples, lowest, mean, peak with its day, and last count."""
    return playcounts.monthly_summary(_samples(spark, tables_dir))


def game_dropout_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each game of either catalog, the step at which it drops out of the daily player statistics, or that it counts."""
    path = run_dir(spark, "game_dropouts", out_dir)
    spy = unwrap_spy(read_table(spark, tables_dir, "spy_catalog"))
    store = unwrap_store(read_table(spark, tables_dir, "store_catalog"))
    games = publish(spark, steam.combine(spy, store), f"{path}/games")
    chosen = publish(spark, steam.take_first(steam.choose(games)), f"{path}/chosen")
    outcomes = playcounts.request_outcomes(chosen, _responses(spark, tables_dir), calendar_days(spark, tables_dir))
    steps = publish(spark, outcomes, f"{path}/requests")
    return steam.dropouts(spy, store, games, chosen, steps)
