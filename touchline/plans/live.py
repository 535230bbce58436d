"""Live-feed jobs: the current incident table, live running counts, scores, windows and forecasts,
plus batch reports on feed quality and its agreement with the match sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import feed as fd
from touchline.operators import incidents as inc
from touchline.operators import shred
from touchline.operators import strength as st
from touchline.operators import timeline as tl
from touchline.plans.strength import RATING_COLUMNS
from touchline.schemas import PLAYER_SLOTS
from touchline.session import new_run_dir
from touchline.sources.tables import read_feed, read_matches, read_ratings, table_path
from touchline.streaming import feed as stream
from touchline.streaming import forecast

TEAM_COLUMNS = ["home_team_api_id", "away_team_api_id"]


def _tagged_view(matches: DataFrame):
    """Per-game view: sparse minute counts of the cleaned, side-tagged incidents read from payloads."""
    def view(current: DataFrame) -> DataFrame:
        tagged = inc.tagged_incidents(fd.parse_payloads(current), matches)
        return tl.sparse_minute_counts(tagged)
    return view


def _goals_view(matches: DataFrame):
    def view(current: DataFrame) -> DataFrame:
        tagged = inc.tagged_incidents(fd.parse_payloads(current), matches).filter(F.col("type") == "goal")
        return tagged.groupBy("game_id").agg(
            F.count_if(F.col("Team_HA") == "Home").alias("home_goals"), F.count_if(F.col("Team_HA") == "Away").alias("away_goals")
        )
    return view


def _windows_view(current: DataFrame) -> DataFrame:
    return fd.event_windows(current)


def run_live_views(spark: SparkSession, data_dir: str, work_dir: str, names: list[str], max_files_per_trigger: int | None = None) -> None:
    """Run the feed stream over ``data_dir``'s incident feed, maintaining the named per-game views."""
    matches = read_matches(spark, data_dir, columns=TEAM_COLUMNS)
    available = {"counts": _tagged_view(matches), "goals": _goals_view(matches), "windows": _windows_view}
    stream.run_feed(spark, table_path(data_dir, "incident_feed"), work_dir, {n: available[n] for n in names}, max_files_per_trigger)


def live_counts_from(spark: SparkSession, work_dir: str) -> DataFrame:
    sparse = stream.read_view(spark, work_dir, "counts").persist()
    return tl.long_counts(tl.grids_from_sparse(sparse, tl.observed_types(sparse)))


def upsert_incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incident table after merging every feed message in arrival order (repeats, amendments, voids)."""
    work = new_run_dir(spark, "live_incidents")
    stream.run_feed(spark, table_path(data_dir, "incident_feed"), work)
    return stream.read_current(spark, work)


def live_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per type, side and minute for every live game, kept current under late and amended messages."""
    work = new_run_dir(spark, "live_counts")
    run_live_views(spark, data_dir, work, ["counts"])
    return live_counts_from(spark, work)


def live_scoreline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score of every game in the feed (own goals to the other side, voided goals removed)."""
    work = new_run_dir(spark, "live_score")
    run_live_views(spark, data_dir, work, ["goals"])
    goals = stream.read_view(spark, work, "goals")
    return stream.read_stats(spark, work).join(goals, "game_id", "left").select(
        "game_id", F.coalesce("home_goals", F.lit(0)).cast("long").alias("home_goals"),
        F.coalesce("away_goals", F.lit(0)).cast("long").alias("away_goals"), "messages", "last_received",
    )


def live_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents per game, event key and 15-minute window of event time."""
    work = new_run_dir(spark, "live_windows")
    run_live_views(spark, data_dir, work, ["windows"])
    return stream.read_view(spark, work, "windows").select("game_id", "event_key", "window_start", F.col("incidents").cast("long"))


def live_forecast(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per live game and minute: goals so far and stand-in win/draw/loss probabilities, made by the stream itself.

    With the ``work_dir`` of an earlier run, only messages that have arrived since are read.
    """
    work = work_dir or new_run_dir(spark, "live_forecast")
    matches = read_matches(spark, data_dir, columns=[*TEAM_COLUMNS, "date", *PLAYER_SLOTS])
    strength = st.team_strength(st.asof_latest_rating(matches, read_ratings(spark, data_dir).select(*RATING_COLUMNS)))
    home, away = F.col("home_team_strength"), F.col("away_team_strength")
    gap = F.coalesce(home, away) - F.coalesce(away, home)
    games = matches.select(F.col("id").alias("game_id"), *TEAM_COLUMNS).join(strength, "game_id", "left")
    forecast.run_forecasts(spark, table_path(data_dir, "incident_feed"), games.select("game_id", *TEAM_COLUMNS, gap.alias("strength_gap")), work)
    return forecast.read_forecasts(spark, work)


def late_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: late, very late, repeated and untimed messages and the worst delay in seconds."""
    return fd.lateness_report(read_feed(spark, data_dir))


def feed_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-void messages whose payload is missing, malformed or not a ``<value>`` element."""
    return fd.payload_problems(read_feed(spark, data_dir))


def feed_vs_sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(game, incident) pairs only in the feed, only in the sheets, or under different event keys."""
    feed = read_feed(spark, data_dir)
    current = fd.current_incidents(fd.latest_per_incident(feed)).select("game_id", "incident_id", "event_key")
    fed_games = feed.select(F.col("game_id").alias("id")).distinct()
    # Keep only sheets of games in the feed before any XML is parsed.
    sheets = read_matches(spark, data_dir).join(fed_games, "id", "left_semi")
    sheet = (
        shred.explode_incidents(shred.shred_matches(sheets))
        .groupBy("game_id", F.col("id").alias("incident_id"))
        .agg(F.collect_set("type").alias("types"))
    )
    j = current.join(sheet, ["game_id", "incident_id"], "full_outer")
    status = (
        F.when(F.col("types").isNull(), F.lit("feed_only"))
        .when(F.col("event_key").isNull(), F.lit("sheet_only"))
        .when(~F.array_contains("types", F.col("event_key")), F.lit("key_mismatch"))
    )
    return j.select("game_id", "incident_id", status.alias("status")).filter(F.col("status").isNotNull())




# Expected-result SQL (DuckDB, over views named after the source tables) for the feed jobs.
UPSERT_INCIDENT_FEED_SQL = """
  SELECT game_id, incident_id, event_key, team_api_id, event_at, payload, feed_seq AS last_seq
  FROM (SELECT * FROM incident_feed WHERE incident_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY game_id, incident_id ORDER BY feed_seq DESC) = 1)
  WHERE action <> 'void'"""

LIVE_EVENT_WINDOWS_SQL = f"""
  SELECT game_id, event_key, time_bucket(INTERVAL 15 MINUTE, event_at) AS window_start, count(*) AS incidents
  FROM ({UPSERT_INCIDENT_FEED_SQL}) WHERE event_at IS NOT NULL GROUP BY ALL"""

LATE_FEED_REPORT_SQL = """
  WITH f AS (SELECT *, date_diff('microsecond', event_at, received_at) AS us FROM incident_feed),
  rep AS (SELECT game_id, sum(n - 1) AS repeats FROM (
            SELECT game_id, incident_id, payload, count(*) AS n FROM incident_feed
            WHERE action = 'new' AND incident_id IS NOT NULL GROUP BY ALL) GROUP BY game_id)
  SELECT f.game_id, count(*) AS messages,
         count(*) FILTER (WHERE us > 300000000) AS late_messages,
         count(*) FILTER (WHERE us > 21600000000) AS very_late_messages,
         CAST(coalesce(any_value(rep.repeats), 0) AS BIGINT) AS repeats,
         count(*) FILTER (WHERE event_at IS NULL) AS null_event_at,
         CAST(floor(max(us) / 1000000) AS BIGINT) AS max_lateness_s
  FROM f LEFT JOIN rep USING (game_id) GROUP BY f.game_id"""
