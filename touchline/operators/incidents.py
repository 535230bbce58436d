"""Cleaning and side attribution of extracted incidents.

One left join of the incidents with the match teams serves both the own-goal re-attribution and
the Home/Away tagging, so the match table is joined once per run.  Every predicate is written
null-safe: a row whose tested column is null is never dropped by accident.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REQUIRED_INCIDENT_COLUMNS = ["game_id", "id", "type", "subtype1", "team", "elapsed"]
REQUIRED_MATCH_COLUMNS = ["id", "home_team_api_id", "away_team_api_id"]
VALID_GOAL_SUBTYPES = ["n", "o", "p"]  # normal, own goal, penalty


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")


def _is(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def clip_minute(col: Column, first: int = 1, last: int = 90) -> Column:
    """Clip the match minute to ``first..last``; null stays null (stoppage time is ignored)."""
    return F.when(col < first, F.lit(first)).when(col > last, F.lit(last)).otherwise(col).cast("int")


def valid_event() -> Column:
    """False for goals of an unknown kind (a null kind counts), cards with no colour and possession snapshots."""
    t, s = F.col("type"), F.col("subtype1")
    bad_goal = _is((t == "goal") & s.isNotNull() & ~s.isin(VALID_GOAL_SUBTYPES))
    bad_card = _is((t == "card") & s.isNull())
    special = _is(t == "special")
    return ~bad_goal & ~bad_card & ~special


def valid_event_filter(incidents: DataFrame) -> DataFrame:
    return incidents.filter(valid_event())


def card_colour(incidents: DataFrame) -> DataFrame:
    """A yellow card becomes type ``card_y``; every other card stays ``card`` (a red one)."""
    is_yellow = _is((F.col("type") == "card") & (F.col("subtype1") == "y"))
    return incidents.withColumn("type", F.when(is_yellow, F.lit("card_y")).otherwise(F.col("type")))


def match_teams(matches: DataFrame) -> DataFrame:
    require_columns(matches, REQUIRED_MATCH_COLUMNS, "match table")
    return matches.select(
        F.col("id").alias("_match_id"),
        F.col("home_team_api_id").alias("_home"),
        F.col("away_team_api_id").alias("_away"),
    )


def credited_team() -> Column:
    """The incident's team, or for own goals the other team of the match (``_home``, ``_away``)."""
    own_goal = _is((F.col("type") == "goal") & (F.col("subtype1") == "o"))
    return (
        F.when(own_goal & _is(F.col("team") == F.col("_home")), F.col("_away"))
        .when(own_goal & _is(F.col("team") == F.col("_away")), F.col("_home"))
        .otherwise(F.col("team"))
    )


def clean_with_teams(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Cleaned incidents with their match's two teams (``_home``, ``_away``; null for unknown games).

    Own goals are credited to the other side of the match.  Rows with a null minute are left out
    (see :func:`null_minute_rows`); the rest get the minute clipped to 1..90.
    """
    require_columns(incidents, REQUIRED_INCIDENT_COLUMNS, "incident table")
    ev = card_colour(valid_event_filter(incidents.select(*REQUIRED_INCIDENT_COLUMNS)))
    joined = ev.join(match_teams(matches), F.col("game_id") == F.col("_match_id"), "left")
    return joined.filter(F.col("elapsed").isNotNull()).select(
        "game_id", "type", credited_team().alias("team"), clip_minute(F.col("elapsed")).alias("elapsed"), "_home", "_away"
    )


def clean_incidents(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """``(game_id, type, team, elapsed)``: valid, relabelled, re-attributed incidents; repeats kept."""
    return clean_with_teams(incidents, matches).select("game_id", "type", "team", "elapsed")


def null_minute_rows(incidents: DataFrame) -> DataFrame:
    """Incidents that cleaning leaves out because their minute is missing."""
    return card_colour(valid_event_filter(incidents)).filter(F.col("elapsed").isNull())


def side_of(team: Column) -> Column:
    """'Home' (tested first) or 'Away'; null for a null or third team."""
    return F.when(_is(team == F.col("_home")), F.lit("Home")).when(_is(team == F.col("_away")), F.lit("Away"))


def tag_sides(cleaned: DataFrame) -> DataFrame:
    """Add ``Team_HA`` ('Home' tested first, then 'Away'); drop null teams, third teams and unknown games."""
    return cleaned.withColumn("Team_HA", side_of(F.col("team"))).filter(F.col("Team_HA").isNotNull() & F.col("type").isNotNull())


def tagged_incidents(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """``(game_id, type, team, elapsed, Team_HA)`` for cleaned incidents of a known side."""
    return tag_sides(clean_with_teams(incidents, matches)).select("game_id", "type", "team", "elapsed", "Team_HA")
