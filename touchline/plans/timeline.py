"""Jobs over cleaned, side-tagged incidents: running counts and minute profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import incidents as inc
from touchline.operators import timeline as tl
from touchline.operators import shred
from touchline.schemas import EVENT_KEYS, MINUTES
from touchline.session import new_run_dir
from touchline.sources.tables import DEFAULT_LEAGUE, read_matches

log = logging.getLogger(__name__)

TEAM_COLUMNS = ["home_team_api_id", "away_team_api_id"]


def _sheets_and_incidents(spark: SparkSession, data_dir: str, league: int | None, extra: list[str] | None = None):
    """One read of the distinct sheets serving both the XML shredding and the team lookup."""
    sheets = read_matches(spark, data_dir, league=league, columns=EVENT_KEYS + TEAM_COLUMNS + (extra or []))
    return sheets, shred.explode_incidents(shred.shred_matches(sheets))


def league_tagged(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Cleaned incidents of the league tagged Home/Away (one join with the league's match teams)."""
    sheets, raw = _sheets_and_incidents(spark, data_dir, league)
    return inc.tagged_incidents(raw, sheets)


def clean_incidents(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Valid, relabelled and re-attributed incidents of the league, minutes clipped to 1..90."""
    sheets, raw = _sheets_and_incidents(spark, data_dir, league)
    raw = raw.persist()
    left_out = inc.null_minute_rows(raw).count()
    if left_out:
        log.warning("clean_incidents: %d incidents left out for a missing minute", left_out)
    return inc.clean_incidents(raw, sheets)


def league_grids(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    tagged = league_tagged(spark, data_dir, league).persist()
    return tl.game_grids(tagged, tl.observed_types(tagged))


def cumulative_event_counts(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Long-form running counts per game, type, side and minute 1..90 of the league."""
    return tl.long_counts(league_grids(spark, data_dir, league))


def wide_event_counts(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """One row per game: a map from ``{side}_{type}_cum_{minute}`` to the running count."""
    return tl.wide_counts(league_grids(spark, data_dir, league))


def all_league_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged incidents of every league with its ``league_id``; each match carries its own teams."""
    matches, raw = _sheets_and_incidents(spark, data_dir, None, ["league_id"])
    cleaned = inc.clean_with_teams(raw, matches.drop("league_id"))
    leagues = matches.select(F.col("id").alias("_lg_id"), "league_id")
    tagged = inc.tag_sides(cleaned).select("game_id", "type", "team", "elapsed", "Team_HA")
    return tagged.join(leagues, F.col("game_id") == F.col("_lg_id")).drop("_lg_id")


def all_league_counts(spark: SparkSession, data_dir: str, minute: int | None = None) -> DataFrame:
    tagged = all_league_tagged(spark, data_dir).persist()
    per_league = tl.types_by_group(tagged, "league_id")
    if not per_league:
        return tl.long_counts(tl.game_grids(tagged, [], ["league_id"]), ["league_id"], minute)
    league_types = F.create_map(*[x for lg, ts in sorted(per_league.items()) for x in (F.lit(lg), tl.literal_types(ts))])
    grids = tl.game_grids(tagged, F.element_at(league_types, F.col("league_id")), ["league_id"])
    return tl.long_counts(grids, ["league_id"], minute)


def all_league_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of every league with event data, each over its own grid; written partitioned by league."""
    out_dir = new_run_dir(spark, "all_league_counts")
    # Sorting inside each task makes it write one file per league it holds, without moving rows.
    all_league_counts(spark, data_dir).sortWithinPartitions("league_id").write.partitionBy("league_id").parquet(out_dir)
    return spark.read.parquet(out_dir).select(
        F.col("league_id").cast("long"), "game_id", "type", "Team_HA", "elapsed", "cumulative_count"
    )


def team_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each type credited to each team per season over every league's grid."""
    counts = all_league_counts(spark, data_dir, MINUTES)
    matches = read_matches(spark, data_dir, columns=["season"] + TEAM_COLUMNS)
    side_team = F.when(F.col("Team_HA") == "Home", F.col("home_team_api_id")).otherwise(F.col("away_team_api_id"))
    joined = counts.join(matches, counts["game_id"] == matches["id"]).select(
        side_team.alias("team_api_id"), "season", "type", "game_id", "cumulative_count"
    )
    return joined.groupBy("team_api_id", "season", "type").agg(
        F.count(F.lit(1)).alias("games"), F.sum("cumulative_count").cast("long").alias("events")
    )


def event_minute_profile(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Total tagged events per type, side and clipped minute across the league's matches."""
    tagged = league_tagged(spark, data_dir, league)
    return tagged.groupBy("type", "Team_HA", "elapsed").agg(F.count(F.lit(1)).alias("total"))


def approx_event_minute_quantiles(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the event minute per type (Greenwald-Khanna sketches, mergeable per partition)."""
    tagged = league_tagged(spark, data_dir, league)
    q = F.percentile_approx("elapsed", [0.25, 0.5, 0.75], accuracy)
    return tagged.groupBy("type").agg(F.count(F.lit(1)).alias("incidents"), q.alias("q")).select(
        "type", "incidents", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
    )


def goal_difference(counts: DataFrame) -> DataFrame:
    """Per game and minute of a long-form grid: goals so far per side and the clamped difference."""
    goals = F.col("type") == "goal"
    per_minute = counts.groupBy("game_id", "elapsed").agg(
        F.sum(F.when(goals & (F.col("Team_HA") == "Home"), F.col("cumulative_count")).otherwise(0)).cast("long").alias("home_goals"),
        F.sum(F.when(goals & (F.col("Team_HA") == "Away"), F.col("cumulative_count")).otherwise(0)).cast("long").alias("away_goals"),
    )
    diff = F.col("home_goals") - F.col("away_goals")
    return per_minute.select(
        "game_id", "elapsed", "home_goals", "away_goals", diff.alias("goal_diff"),
        F.least(F.greatest(diff, F.lit(-3)), F.lit(3)).cast("int").alias("goal_diff_band"),
    )


def goal_difference_by_minute(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """The scoreline of every game at every minute of its grid."""
    return goal_difference(cumulative_event_counts(spark, data_dir, league))
