"""Declared schemas of the source tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()

# The eight XML event cells of a match sheet, in their stored order.
EVENT_KEYS = ["goal", "shoton", "shotoff", "foulcommit", "card", "cross", "corner", "possession"]

# The 22 starting line-up slots: home_player_1..11, then away_player_1..11.
PLAYER_SLOTS = [f"{side}_player_{i}" for side in ("home", "away") for i in range(1, 12)]

SIDES = ["Home", "Away"]
MINUTES = 90


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPETITIONS = _struct([("league_id", L), ("country_id", L), ("league_name", S), ("country_name", S)])

TEAM_REGISTER = _struct(
    [("id", L), ("team_api_id", L), ("team_fifa_api_id", D), ("team_long_name", S), ("team_short_name", S)]
)

PLAYER_REGISTER = _struct(
    [("player_api_id", L), ("player_name", S), ("player_fifa_api_id", L), ("birthday", S), ("height", D), ("weight", L)]
)

PLAYER_RATINGS = _struct(
    [("id", L), ("player_fifa_api_id", L), ("player_api_id", L), ("date", S), ("overall_rating", D), ("potential", D),
     ("preferred_foot", S), ("attacking_work_rate", S), ("defensive_work_rate", S), ("crossing", D), ("finishing", D),
     ("short_passing", D), ("dribbling", D), ("stamina", D), ("strength", D), ("marking", D), ("gk_diving", D)]
)

MATCH_RECORDS = _struct(
    [("id", L), ("country_id", L), ("league_id", L), ("season", S), ("stage", L), ("date", S), ("match_api_id", L),
     ("home_team_api_id", L), ("away_team_api_id", L), ("home_team_goal", L), ("away_team_goal", L)]
    + [(c, L) for c in PLAYER_SLOTS]
    + [(k, S) for k in EVENT_KEYS]
)

INCIDENT_FEED = _struct(
    [("feed_seq", L), ("game_id", L), ("incident_id", L), ("event_key", S), ("team_api_id", L), ("action", S),
     ("event_at", TS), ("received_at", TS), ("payload", S)]
)

SOURCE_SCHEMAS = {
    "competitions": COMPETITIONS,
    "team_register": TEAM_REGISTER,
    "player_register": PLAYER_REGISTER,
    "player_ratings": PLAYER_RATINGS,
    "match_records": MATCH_RECORDS,
    "incident_feed": INCIDENT_FEED,
}

INCIDENTS = _struct(
    [("game_id", L), ("id", L), ("type", S), ("subtype1", S), ("subtype2", S), ("player1", L), ("player2", L),
     ("team", L), ("lon", L), ("lat", L), ("elapsed", L), ("elapsed_plus", L)]
)

FEATURES = T.StructType(
    [T.StructField("game_id", L), T.StructField("counts", T.MapType(S, L)), T.StructField("home_team_strength", D),
     T.StructField("away_team_strength", D), T.StructField("intercept", L), T.StructField("Outcome", T.IntegerType())]
)

PREDICTIONS = T.StructType(
    [T.StructField("game_id", L), T.StructField("minute", T.IntegerType()), T.StructField("true_outcome", T.IntegerType()),
     T.StructField("predicted_outcome", T.IntegerType()), T.StructField("prob_loss", D), T.StructField("prob_draw", D),
     T.StructField("prob_win", D)]
)

METRICS = T.StructType(
    [T.StructField("minute", T.IntegerType()), T.StructField("outcome", T.IntegerType()), T.StructField("sensitivity", D),
     T.StructField("specificity", D), T.StructField("f1_paper", D), T.StructField("f1_usual", D), T.StructField("brier", D)]
)
