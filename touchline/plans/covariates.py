"""Jobs for further match covariates and for the league tables that put them in context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import covariates as cv
from touchline.plans.extraction import league_incidents
from touchline.plans.strength import slot_ratings
from touchline.sources.tables import DEFAULT_LEAGUE, read_matches, read_table

SCORE_COLUMNS = ["home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal"]


def team_form_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each side in its five latest matches before kick-off, over all leagues; they hold for every minute."""
    return cv.team_form(read_matches(spark, data_dir, columns=["date", *SCORE_COLUMNS]))


def card_adjusted_strength(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Strength of both sides at every minute, without the players sent off until then."""
    teams = read_matches(spark, data_dir, league=league, columns=SCORE_COLUMNS[:2])
    return cv.adjusted_strength(slot_ratings(spark, data_dir, league), cv.dismissals(league_incidents(spark, data_dir, league), teams))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final table of every league and season, by points, goal difference and goals scored; equals share a position."""
    played = read_matches(spark, data_dir, columns=["league_id", "season", *SCORE_COLUMNS]).where("home_team_api_id <> away_team_api_id and home_team_goal + away_team_goal is not null")
    sides = F.array(*(
        F.struct(F.col(f"{own}_team_api_id").alias("team_api_id"), F.col(f"{own}_team_goal").alias("own"), F.col(f"{other}_team_goal").alias("other"))
        for own, other in (("home", "away"), ("away", "home"))
    ))
    teams = played.select("league_id", "season", F.inline(sides)).groupBy("league_id", "season", "team_api_id").agg(
        F.count("*").alias("played"), F.count_if(F.col("own") > F.col("other")).alias("won"), F.count_if(F.col("own") == F.col("other")).alias("drawn"),
        F.count_if(F.col("own") < F.col("other")).alias("lost"), F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"),
        F.sum(cv.points(F.col("own"), F.col("other"))).cast("long").alias("points"),
    )
    order = Window.partitionBy("league_id", "season").orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    leagues = read_table(spark, data_dir, "competitions").select("league_id", "league_name")
    names = read_table(spark, data_dir, "team_register").groupBy("team_api_id").agg(F.min_by("team_long_name", "id").alias("team_name"))
    table = teams.withColumn("position", F.rank().over(order)).join(leagues, "league_id", "left").join(names, "team_api_id", "left")
    return table.select(
        "league_id", "season", "team_api_id", "league_name", "team_name", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points", "position"
    )


# Expected-result SQL (DuckDB, over views named after the source tables).
TEAM_FORM_SQL = """
  WITH m AS (SELECT DISTINCT id, date, home_team_api_id AS h, away_team_api_id AS a, home_team_goal AS hg, away_team_goal AS ag FROM match_records),
  d AS (SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS day FROM m WHERE regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')),
  p AS (SELECT id, day, h AS team, CASE WHEN hg > ag THEN 3 WHEN hg = ag THEN 1 ELSE 0 END AS pts FROM d WHERE hg + ag IS NOT NULL AND h <> a
        UNION ALL SELECT id, day, a, CASE WHEN ag > hg THEN 3 WHEN hg = ag THEN 1 ELSE 0 END FROM d WHERE hg + ag IS NOT NULL AND h <> a),
  s AS (SELECT id, day, h AS team, 'h' AS side FROM d WHERE day IS NOT NULL UNION ALL SELECT id, day, a, 'a' FROM d WHERE day IS NOT NULL),
  l AS (SELECT s.id, s.side, p.pts FROM s LEFT JOIN p ON p.team = s.team AND p.day < s.day
        QUALIFY row_number() OVER (PARTITION BY s.id, s.side ORDER BY p.day DESC NULLS LAST, p.id DESC) <= 5)
  SELECT id AS game_id, CAST(sum(pts) FILTER (WHERE side = 'h') AS BIGINT) AS home_form, CAST(sum(pts) FILTER (WHERE side = 'a') AS BIGINT) AS away_form
  FROM l GROUP BY id"""

LEAGUE_STANDINGS_SQL = """
  WITH m AS (SELECT DISTINCT id, league_id, season, home_team_api_id AS h, away_team_api_id AS a, home_team_goal AS hg, away_team_goal AS ag FROM match_records),
  s AS (SELECT league_id, season, h AS team_api_id, hg AS own, ag AS other FROM m WHERE h <> a AND hg IS NOT NULL AND ag IS NOT NULL
        UNION ALL SELECT league_id, season, a, ag, hg FROM m WHERE h <> a AND hg IS NOT NULL AND ag IS NOT NULL),
  t AS (SELECT league_id, season, team_api_id, count(*) AS played, count(*) FILTER (WHERE own > other) AS won, count(*) FILTER (WHERE own = other) AS drawn,
               count(*) FILTER (WHERE own < other) AS lost, CAST(sum(own) AS BIGINT) AS goals_for, CAST(sum(other) AS BIGINT) AS goals_against FROM s GROUP BY ALL),
  n AS (SELECT team_api_id, arg_min(team_long_name, id) AS team_name FROM team_register GROUP BY team_api_id)
  SELECT t.league_id, season, t.team_api_id, league_name, team_name, played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points,
         CAST(rank() OVER (PARTITION BY t.league_id, season ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS position
  FROM t LEFT JOIN competitions c USING (league_id) LEFT JOIN n USING (team_api_id)"""
