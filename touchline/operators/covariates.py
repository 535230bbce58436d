"""Further match covariates: recent form before kick-off, and side strength after dismissals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import strict_timestamp
from touchline.operators import incidents as inc
from touchline.operators.strength import side_of_slot
from touchline.schemas import MINUTES

FORM_MATCHES = 5


def points(own: Column, other: Column) -> Column:
    """3 for a win, 1 for a draw, 0 for a defeat; null without a score."""
    return F.when(own > other, 3).when(own == other, 1).when(own < other, 0)


def team_form(matches: DataFrame, latest: int = FORM_MATCHES) -> DataFrame:
    """``(game_id, home_form, away_form)``: points of each side in its ``latest`` scored matches of earlier dates.

    Among matches of one date the one with the higher id is the later one, and none of them counts for another. A side
    without an earlier match has null. Each team's matches are sorted once: every scored match carries the sum up to
    and including itself, and each match takes the one before its date. No match is paired with its predecessors.
    """
    valid = F.col("home_team_api_id") != F.col("away_team_api_id")
    sides = [
        F.struct(F.lit(own).alias("side"), F.col(f"{own}_team_api_id").alias("team"), F.when(valid, points(F.col(f"{own}_team_goal"), F.col(f"{other}_team_goal"))).alias("points"))
        for own, other in (("home", "away"), ("away", "home"))
    ]
    dated = matches.select(F.col("id").alias("game_id"), F.unix_micros(strict_timestamp("date").cast("timestamp")).alias("at"), F.inline(F.array(*sides))).where("at is not null")
    scored = F.col("points").isNotNull()
    own_kind = Window.partitionBy("team", "scored").orderBy("at", "game_id").rowsBetween(1 - latest, 0)
    earlier = Window.partitionBy("team").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    sums = dated.withColumn("scored", scored).repartition("team").withColumn("sum", F.when(scored, F.struct("at", "game_id", F.sum("points").over(own_kind).alias("sum"))))
    form = sums.withColumn("form", F.max("sum").over(earlier)["sum"])
    return form.groupBy("game_id").agg(*(F.max(F.when(F.col("side") == s, F.col("form"))).cast("long").alias(f"{s}_form") for s in ("home", "away")))


def dismissals(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """``(game_id, Team_HA, player_api_id, off)``: the first minute from which a dismissed player is off."""
    cards = inc.card_colour(incidents.filter(inc.valid_event())).filter((F.col("type") == "card") & F.col("elapsed").isNotNull() & F.col("player1").isNotNull())
    teams = inc.match_teams(matches)
    tagged = cards.join(teams, F.col("game_id") == F.col("_match_id")).withColumn("Team_HA", inc.side_of(F.col("team"))).filter(F.col("Team_HA").isNotNull())
    return tagged.groupBy("game_id", "Team_HA", F.col("player1").alias("player_api_id")).agg(F.min(inc.clip_minute(F.col("elapsed"))).alias("off"))


def adjusted_strength(slot_ratings: DataFrame, off: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """``(game_id, minute, home_team_strength, away_team_strength)`` for every game with a rated slot.

    The ratings of all players still on, divided by the number of rated slots at kick-off; null for a side without
    any. One row holds the 22 slots of a game at most, and its minutes are worked out there.
    """
    slots = slot_ratings.withColumn("Team_HA", side_of_slot()).join(off, ["game_id", "Team_HA", "player_api_id"], "left")
    games = slots.groupBy("game_id").agg(F.collect_list(F.struct("Team_HA", "overall_rating", "off")).alias("slots"))

    def strength(side: str) -> Column:
        own = F.filter("slots", lambda s: s["Team_HA"] == side)
        on = F.filter(own, lambda s: s["off"].isNull() | (s["off"] > F.col("minute")))
        return F.try_divide(F.aggregate(on, F.lit(0.0), lambda total, s: total + s["overall_rating"]), F.size(own))

    per_minute = games.select("game_id", "slots", F.explode(F.sequence(F.lit(1), F.lit(minutes))).alias("minute"))
    return per_minute.select("game_id", "minute", strength("Home").alias("home_team_strength"), strength("Away").alias("away_team_strength"))
