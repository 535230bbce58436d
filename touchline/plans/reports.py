"""Data-quality checks and season reports over match sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import strict_timestamp
from touchline.operators import incidents as inc
from touchline.operators import possession as ps
from touchline.operators.shred import strip_ws
from touchline.plans.extraction import league_incidents
from touchline.schemas import EVENT_KEYS, PLAYER_SLOTS
from touchline.sources.tables import DEFAULT_LEAGUE, read_matches, read_table


def match_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (match id, problem) a feature run would trip on, each listed once."""
    m = read_table(spark, data_dir, "match_records").select(
        "id", "date", "home_team_goal", "away_team_goal", "home_team_api_id", "away_team_api_id", *PLAYER_SLOTS
    )
    flags = m.select(
        "id",
        strict_timestamp("date").isNull().alias("bad_date"),
        (F.col("home_team_goal").isNull() | F.col("away_team_goal").isNull()).alias("missing_score"),
        F.coalesce(F.col("home_team_api_id") == F.col("away_team_api_id"), F.lit(False)).alias("same_teams"),
        F.greatest(*[F.col(c).isNull() for c in PLAYER_SLOTS]).alias("empty_slot"),
    )
    per_id = flags.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.bool_or(c).alias(c) for c in ("bad_date", "missing_score", "same_teams", "empty_slot")],
    )
    problems = F.array(
        F.when(F.col("bad_date"), F.lit("bad_date")),
        F.when(F.col("missing_score"), F.lit("missing_score")),
        F.when(F.col("same_teams"), F.lit("same_teams")),
        F.when(F.col("rows") > 1, F.lit("repeated_row")),
        F.when(F.col("empty_slot"), F.lit("empty_slot")),
    )
    return per_id.select("id", F.explode(problems).alias("problem")).filter(F.col("problem").isNotNull())


def goal_total_check(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Matches whose recorded score differs from the goals counted in their event cells."""
    matches = read_matches(spark, data_dir, league=league)
    has_cell = F.greatest(*[F.coalesce(F.length(strip_ws(F.col(k))) > 0, F.lit(False)) for k in EVENT_KEYS])
    checked = matches.filter(F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull() & has_cell)
    goals = inc.clean_with_teams(league_incidents(spark, data_dir, league), matches).filter(F.col("type") == "goal")
    per_game = goals.groupBy("game_id").agg(
        F.count_if(F.col("team") == F.col("_home")).alias("event_home"),
        F.count_if(F.col("team") == F.col("_away")).alias("event_away"),
    )
    joined = checked.join(per_game, checked["id"] == per_game["game_id"], "left").select(
        "id", "home_team_goal", "away_team_goal",
        F.coalesce("event_home", F.lit(0)).cast("long").alias("event_home"),
        F.coalesce("event_away", F.lit(0)).cast("long").alias("event_away"),
    )
    return joined.filter((F.col("home_team_goal") != F.col("event_home")) | (F.col("away_team_goal") != F.col("event_away")))


def possession_profile(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Mean home share of possession per game and quarter of an hour."""
    return ps.possession_by_band(ps.snapshots(read_matches(spark, data_dir, league=league, columns=["possession"])))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home wins, draws, away wins and unscored matches per league and season."""
    m = read_matches(spark, data_dir, columns=["league_id", "season", "home_team_goal", "away_team_goal"])
    d = F.col("home_team_goal") - F.col("away_team_goal")
    return m.groupBy("league_id", "season").agg(
        F.count_if(d > 0).alias("home_wins"), F.count_if(d == 0).alias("draws"), F.count_if(d < 0).alias("away_wins"),
        F.count_if(d.isNull()).alias("no_score"),
    )


def approx_distinct_players(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Matches (exact) and distinct players fielded (HyperLogLog++, about 1% error) per team and season."""
    m = read_matches(spark, data_dir, columns=["season", "home_team_api_id", "away_team_api_id"] + PLAYER_SLOTS)
    sides = F.array(
        F.struct(F.col("home_team_api_id").alias("team_api_id"), F.array(*[c for c in PLAYER_SLOTS if c.startswith("home")]).alias("p")),
        F.struct(F.col("away_team_api_id").alias("team_api_id"), F.array(*[c for c in PLAYER_SLOTS if c.startswith("away")]).alias("p")),
    )
    per_side = m.select("season", F.inline(sides))
    slots = per_side.select("team_api_id", "season", F.posexplode("p").alias("pos", "player"))
    return slots.groupBy("team_api_id", "season").agg(
        F.count_if(F.col("pos") == 0).alias("matches"),
        F.approx_count_distinct("player", rsd).alias("distinct_players"),
    )


# Expected-result SQL (DuckDB, over views named after the source tables) for the checks above.
MATCH_RECORD_VALIDATION_SQL = """
  WITH r AS (SELECT *, CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                         THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts FROM match_records)
  SELECT DISTINCT id, problem FROM (
    SELECT id, 'bad_date' AS problem FROM r WHERE ts IS NULL
    UNION ALL SELECT id, 'missing_score' FROM r WHERE home_team_goal IS NULL OR away_team_goal IS NULL
    UNION ALL SELECT id, 'same_teams' FROM r WHERE home_team_api_id = away_team_api_id
    UNION ALL SELECT id, 'repeated_row' FROM r GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT id, 'empty_slot' FROM r WHERE """ + " OR ".join(f"{c} IS NULL" for c in PLAYER_SLOTS) + """)"""

OUTCOME_DISTRIBUTION_SQL = """
  SELECT league_id, season,
         count(*) FILTER (WHERE home_team_goal > away_team_goal) AS home_wins,
         count(*) FILTER (WHERE home_team_goal = away_team_goal) AS draws,
         count(*) FILTER (WHERE home_team_goal < away_team_goal) AS away_wins,
         count(*) FILTER (WHERE home_team_goal IS NULL OR away_team_goal IS NULL) AS no_score
  FROM (SELECT DISTINCT * FROM match_records) GROUP BY ALL"""
