"""Jobs over line-ups and rating histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.dates import strict_timestamp
from touchline.operators import strength as st
from touchline.schemas import PLAYER_SLOTS
from touchline.sources.tables import DEFAULT_LEAGUE, read_matches, read_ratings

RATING_COLUMNS = ["player_api_id", "date", "overall_rating"]


def slot_ratings(spark: SparkSession, data_dir: str, league: int | None = DEFAULT_LEAGUE) -> DataFrame:
    matches = read_matches(spark, data_dir, league=league, columns=["date"] + PLAYER_SLOTS)
    return st.asof_latest_rating(matches, read_ratings(spark, data_dir).select(*RATING_COLUMNS))


def asof_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid rating strictly before the match for every filled slot of every league."""
    return slot_ratings(spark, data_dir, league=None)


def team_strength(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Mean point-in-time rating of each side's starting eleven for the league's matches."""
    return st.team_strength(slot_ratings(spark, data_dir, league))


def lineup_rating_coverage(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Filled and rated line-up slots per dated match and side."""
    matches = read_matches(spark, data_dir, league=league, columns=["date"] + PLAYER_SLOTS)
    dated = matches.filter(strict_timestamp("date").isNotNull())
    sides = []
    for side, prefix in (("Home", "home"), ("Away", "away")):
        slots = [c for c in PLAYER_SLOTS if c.startswith(prefix)]
        filled = sum((F.col(c).isNotNull().cast("long") for c in slots), F.lit(0).cast("long"))
        sides.append(F.struct(F.lit(side).alias("Team_HA"), filled.alias("filled_slots")))
    filled = dated.select(F.col("id").alias("game_id"), F.inline(F.array(*sides)))
    rated = (
        st.asof_latest_rating(dated, read_ratings(spark, data_dir).select(*RATING_COLUMNS))
        .groupBy("game_id", st.side_of_slot().alias("Team_HA"))
        .agg(F.count(F.lit(1)).alias("rated_slots"))
    )
    return filled.join(rated, ["game_id", "Team_HA"], "left").select(
        "game_id", "Team_HA", F.col("filled_slots").cast("long"), F.coalesce("rated_slots", F.lit(0)).cast("long").alias("rated_slots")
    )


def team_strength_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean side strength of every team per season over its matches with a rated side."""
    strength = st.team_strength(slot_ratings(spark, data_dir, league=None))
    matches = read_matches(spark, data_dir, columns=["season", "home_team_api_id", "away_team_api_id"])
    joined = strength.join(matches, strength["game_id"] == matches["id"])
    sides = F.array(
        F.struct(F.col("home_team_api_id").alias("team_api_id"), F.col("home_team_strength").alias("s")),
        F.struct(F.col("away_team_api_id").alias("team_api_id"), F.col("away_team_strength").alias("s")),
    )
    per_side = joined.select("season", F.inline(sides)).filter(F.col("s").isNotNull())
    return per_side.groupBy("team_api_id", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("s").alias("mean_strength")
    )


def player_rating_snapshot(spark: SparkSession, data_dir: str, as_of: str = "2012-07-01 00:00:00") -> DataFrame:
    """Each player's latest valid rating before ``as_of`` and the number of valid ratings before it."""
    rates = st.valid_ratings(read_ratings(spark, data_dir).select(*RATING_COLUMNS))
    before = rates.filter(F.col("rating_date") < F.lit(as_of).cast("timestamp_ntz"))
    return before.groupBy("player_api_id").agg(
        F.max(F.struct("rating_date", "overall_rating")).alias("b"), F.count(F.lit(1)).alias("ratings_before")
    ).select("player_api_id", "b.rating_date", "b.overall_rating", "ratings_before")


def rating_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows a point-in-time join must skip, repeated deliveries and same-day conflicts, per id."""
    r = read_ratings(spark, data_dir).select("id", "player_api_id", "date", "overall_rating")
    r = r.withColumn("ts", strict_timestamp("date"))
    per_id = r.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("ts").isNull().cast("int")).alias("bad_date"),
        F.max(F.col("overall_rating").isNull().cast("int")).alias("null_rating"),
    )
    day = Window.partitionBy("player_api_id", "ts")
    rated = r.filter(F.col("ts").isNotNull() & F.col("overall_rating").isNotNull() & F.col("player_api_id").isNotNull())
    conflicts = (
        rated.withColumn("lo", F.min("overall_rating").over(day)).withColumn("hi", F.max("overall_rating").over(day))
        .filter(F.col("lo") != F.col("hi")).select("id").distinct().select("id", F.lit("same_day_conflict").alias("problem"))
    )
    flags = per_id.select(
        "id",
        F.explode(F.array(
            F.when(F.col("bad_date") == 1, F.lit("bad_date")),
            F.when(F.col("null_rating") == 1, F.lit("null_rating")),
            F.when(F.col("n") > 1, F.lit("repeated_row")),
        )).alias("problem"),
    ).filter(F.col("problem").isNotNull())
    return flags.unionByName(conflicts)


# Expected-result SQL (DuckDB, over views named after the source tables) stating what the rating jobs
# return; the tests compare each job with it.
_STRICT_DATE = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)
_SLOT_LIST = ", ".join(PLAYER_SLOTS)
_VALID_RATINGS = f"""
  SELECT player_api_id, rating_date, overall_rating FROM (
    SELECT player_api_id, overall_rating, {_STRICT_DATE.format(c='date')} AS rating_date FROM player_ratings)
  WHERE rating_date IS NOT NULL AND overall_rating IS NOT NULL AND player_api_id IS NOT NULL"""


def _asof_sql(match_filter: str) -> str:
    return f"""
  WITH m AS (SELECT DISTINCT * FROM match_records WHERE {match_filter}),
  d AS (SELECT id, {_STRICT_DATE.format(c='date')} AS match_date, {_SLOT_LIST} FROM m),
  s AS (UNPIVOT (SELECT * FROM d WHERE match_date IS NOT NULL) ON {_SLOT_LIST} INTO NAME player_slot VALUE player_api_id),
  r AS ({_VALID_RATINGS})
  SELECT s.id AS game_id, s.player_slot, CAST(s.player_api_id AS BIGINT) AS player_api_id, r.rating_date, r.overall_rating
  FROM s JOIN r ON r.player_api_id = s.player_api_id AND r.rating_date < s.match_date
  QUALIFY row_number() OVER (PARTITION BY s.id, s.player_slot ORDER BY r.rating_date DESC, r.overall_rating DESC) = 1"""


ASOF_LATEST_RATING_SQL = _asof_sql("TRUE")

TEAM_STRENGTH_SQL = f"""
  WITH a AS ({_asof_sql('country_id = 1729')})
  SELECT game_id,
         avg(overall_rating) FILTER (WHERE player_slot LIKE 'home%') AS home_team_strength,
         avg(overall_rating) FILTER (WHERE player_slot LIKE 'away%') AS away_team_strength
  FROM a GROUP BY game_id"""

LINEUP_RATING_COVERAGE_SQL = f"""
  WITH m AS (SELECT DISTINCT * FROM match_records WHERE country_id = 1729),
  d AS (SELECT * FROM m WHERE {_STRICT_DATE.format(c='date')} IS NOT NULL),
  f AS (SELECT id AS game_id, 'Home' AS Team_HA, {' + '.join(f'CAST({c} IS NOT NULL AS BIGINT)' for c in PLAYER_SLOTS[:11])} AS filled_slots FROM d
        UNION ALL
        SELECT id, 'Away', {' + '.join(f'CAST({c} IS NOT NULL AS BIGINT)' for c in PLAYER_SLOTS[11:])} FROM d),
  a AS ({_asof_sql('country_id = 1729')}),
  r AS (SELECT game_id, CASE WHEN player_slot LIKE 'home%' THEN 'Home' ELSE 'Away' END AS Team_HA, count(*) AS rated_slots
        FROM a GROUP BY ALL)
  SELECT f.game_id, f.Team_HA, f.filled_slots, CAST(coalesce(r.rated_slots, 0) AS BIGINT) AS rated_slots
  FROM f LEFT JOIN r USING (game_id, Team_HA)"""

TEAM_STRENGTH_BY_SEASON_SQL = f"""
  WITH a AS ({ASOF_LATEST_RATING_SQL}),
  s AS (SELECT game_id,
               avg(overall_rating) FILTER (WHERE player_slot LIKE 'home%') AS hs,
               avg(overall_rating) FILTER (WHERE player_slot LIKE 'away%') AS aws
        FROM a GROUP BY game_id),
  m AS (SELECT DISTINCT id, season, home_team_api_id, away_team_api_id FROM match_records),
  sides AS (SELECT m.home_team_api_id AS team_api_id, m.season, s.hs AS v FROM s JOIN m ON m.id = s.game_id
            UNION ALL
            SELECT m.away_team_api_id, m.season, s.aws FROM s JOIN m ON m.id = s.game_id)
  SELECT team_api_id, season, count(*) AS matches, avg(v) AS mean_strength FROM sides WHERE v IS NOT NULL GROUP BY ALL"""

PLAYER_RATING_SNAPSHOT_SQL = f"""
  WITH r AS ({_VALID_RATINGS})
  SELECT player_api_id, arg_max(rating_date, (rating_date, overall_rating)) AS rating_date,
         arg_max(overall_rating, (rating_date, overall_rating)) AS overall_rating, count(*) AS ratings_before
  FROM r WHERE rating_date < TIMESTAMP '2012-07-01 00:00:00' GROUP BY player_api_id"""

RATING_VALIDATION_SQL = f"""
  WITH r AS (SELECT *, {_STRICT_DATE.format(c='date')} AS ts FROM player_ratings),
  p AS (SELECT id, 'bad_date' AS problem FROM r WHERE ts IS NULL
        UNION SELECT id, 'null_rating' FROM r WHERE overall_rating IS NULL
        UNION SELECT id, 'repeated_row' FROM r GROUP BY id HAVING count(*) > 1
        UNION SELECT a.id, 'same_day_conflict' FROM r a JOIN r b
              ON a.player_api_id = b.player_api_id AND a.ts = b.ts AND a.overall_rating <> b.overall_rating)
  SELECT DISTINCT id, problem FROM p"""
