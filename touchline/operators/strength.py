"""Point-in-time player ratings for line-up slots and the resulting side strength.

The as-of join is done without pairing every slot with every earlier rating: line-up rows and
rating rows are unioned, partitioned by player and ordered by time, with line-up rows sorted
before ratings of the same instant (a rating at kick-off is not used) and ratings of the same
instant sorted by value (the highest wins).  ``last(..., ignorenulls)`` over the preceding rows
then yields the latest earlier rating in one shuffle by player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import strict_timestamp
from touchline.operators.incidents import require_columns
from touchline.schemas import PLAYER_SLOTS


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """``(player_api_id, rating_date, overall_rating)`` for rows with a strict date, a rating and a player."""
    require_columns(ratings, ["player_api_id", "date", "overall_rating"], "rating table")
    return ratings.select(
        "player_api_id", strict_timestamp("date").alias("rating_date"), F.col("overall_rating")
    ).filter(F.col("rating_date").isNotNull() & F.col("overall_rating").isNotNull() & F.col("player_api_id").isNotNull())


def lineup_slots(matches: DataFrame) -> DataFrame:
    """``(game_id, match_date, player_slot, player_api_id)`` for the filled slots of matches with a valid date."""
    require_columns(matches, ["id", "date"] + PLAYER_SLOTS, "match table")
    dated = matches.select(F.col("id").alias("game_id"), strict_timestamp("date").alias("match_date"), *PLAYER_SLOTS)
    dated = dated.filter(F.col("match_date").isNotNull())
    long = dated.unpivot(["game_id", "match_date"], PLAYER_SLOTS, "player_slot", "player_api_id")
    return long.filter(F.col("player_api_id").isNotNull()).withColumn("player_api_id", F.col("player_api_id").cast("long"))


def asof_latest_rating(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per filled slot whose player has a valid rating strictly before the match."""
    slots = lineup_slots(matches).select(
        "player_api_id", F.col("match_date").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("double").alias("r"),
        "game_id", "player_slot",
    )
    rates = valid_ratings(ratings).select(
        "player_api_id", F.col("rating_date").alias("at"), F.lit(1).alias("kind"), F.col("overall_rating").alias("r"),
        F.lit(None).cast("long").alias("game_id"), F.lit(None).cast("string").alias("player_slot"),
    )
    w = (
        Window.partitionBy("player_api_id")
        .orderBy("at", "kind", "r")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rating_struct = F.when(F.col("kind") == 1, F.struct(F.col("at").alias("rating_date"), F.col("r").alias("overall_rating")))
    latest = slots.unionByName(rates).withColumn("latest", F.last(rating_struct, ignorenulls=True).over(w))
    return latest.filter((F.col("kind") == 0) & F.col("latest").isNotNull()).select(
        "game_id", "player_slot", "player_api_id",
        F.col("latest.rating_date").alias("rating_date"), F.col("latest.overall_rating").alias("overall_rating"),
    )


def asof_latest_rating_by_join(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """The same result by a range join and a top-1 per slot; a brute-force check of the window plan."""
    slots = lineup_slots(matches)
    rates = valid_ratings(ratings).withColumnRenamed("player_api_id", "_pid")
    pairs = slots.join(rates, (slots["player_api_id"] == rates["_pid"]) & (rates["rating_date"] < slots["match_date"]))
    best = pairs.groupBy("game_id", "player_slot", "player_api_id").agg(
        F.max(F.struct("rating_date", "overall_rating")).alias("b")
    )
    return best.select("game_id", "player_slot", "player_api_id", "b.rating_date", "b.overall_rating")


def side_of_slot(slot_col: str = "player_slot"):
    return F.when(F.col(slot_col).startswith("home"), F.lit("Home")).otherwise(F.lit("Away"))


def team_strength(slot_ratings: DataFrame) -> DataFrame:
    """Mean slot rating per side; one row per game with any rated slot, an unrated side null."""
    is_home = F.col("player_slot").startswith("home")
    return slot_ratings.groupBy("game_id").agg(
        F.avg(F.when(is_home, F.col("overall_rating"))).alias("home_team_strength"),
        F.avg(F.when(~is_home, F.col("overall_rating"))).alias("away_team_strength"),
    )
