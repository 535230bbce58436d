"""Train/test assignments that depend only on a game's id, never on layout or run order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_BUCKETS = 10  # one bucket of ten is the test share of the 90/10 hold-out


def holdout_role(game_id: Column, seed: int = 20080816) -> Column:
    """'test' for one in ten games by a seeded 64-bit hash of the id, otherwise 'train'."""
    bucket = F.pmod(F.xxhash64(game_id, F.lit(seed)), F.lit(TEST_BUCKETS))
    return F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train"))


def holdout_split(games: DataFrame) -> DataFrame:
    return games.select("game_id", holdout_role(F.col("game_id")).alias("role"))


def leave_one_team_out_folds(games: DataFrame) -> DataFrame:
    """``(fold, game_id, role)``: per team, its games are test and every other game is train.

    The fold list is the set of teams (bounded by the team register, collected); each game row
    expands to one row per fold with a projection, so no join is needed.
    """
    teams = sorted(r[0] for r in games.select(F.explode(F.array("home_team_api_id", "away_team_api_id")).alias("t")).distinct().collect())
    folds = F.array(*[F.lit(t).cast("long") for t in teams]) if teams else F.array().cast("array<bigint>")
    rows = games.select("game_id", "home_team_api_id", "away_team_api_id", F.explode(folds).alias("fold"))
    plays = (F.col("fold") == F.col("home_team_api_id")) | (F.col("fold") == F.col("away_team_api_id"))
    return rows.select("fold", "game_id", F.when(plays, F.lit("test")).otherwise(F.lit("train")).alias("role"))


def temporal_split(games: DataFrame) -> DataFrame:
    """``(fold, game_id, role)``: for each season but the first, earlier seasons train and it tests.

    Seasons are few (collected); each game expands to the folds of its own and later seasons.
    """
    seasons = sorted(r[0] for r in games.select("season").distinct().collect() if r[0] is not None)
    folds = F.array(*[F.lit(s) for s in seasons[1:]]) if len(seasons) > 1 else F.array().cast("array<string>")
    rows = games.select("game_id", "season", F.explode(folds).alias("fold")).filter(F.col("season") <= F.col("fold"))
    role = F.when(F.col("season") == F.col("fold"), F.lit("test")).otherwise(F.lit("train"))
    return rows.select("fold", "game_id", role.alias("role"))
