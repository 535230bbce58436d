"""Possession shares from the snapshots in match sheets, which the running counts leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import shred
from touchline.operators.incidents import clip_minute

BAND_MINUTES = 15


def snapshots(matches: DataFrame) -> DataFrame:
    """``(game_id, elapsed, home, away)``: the possession figures of every readable snapshot with an id.

    Only the possession cells are read and parsed, where the sheets lie; nothing is shuffled.
    """
    cells = shred.normalize_cells(shred.unpivot_event_cells(matches, ["possession"]))
    parsed = shred.parse_cells(cells, more=("homepos", "awaypos")).filter(F.col(f"parsed.{shred.CORRUPT}").isNull())
    values = parsed.select("game_id", F.explode("parsed.value").alias("v")).filter(shred.first_int(F.col("v.id")).isNotNull())
    return values.select("game_id", *(shred.first_int(F.col(f"v.{field}")).alias(name) for field, name in (("elapsed", "elapsed"), ("homepos", "home"), ("awaypos", "away"))))


def possession_by_band(snapshots: DataFrame, minutes: int = BAND_MINUTES) -> DataFrame:
    """``(game_id, band, snapshots, home_share)`` for every band of ``minutes`` match minutes with a usable snapshot.

    A snapshot counts with a minute and two figures that are not negative and not both 0.
    """
    usable = snapshots.filter("elapsed is not null and home >= 0 and away >= 0 and (home > 0 or away > 0)")
    band = F.ceil(clip_minute(F.col("elapsed")) / minutes).cast("int")
    share = F.col("home") / (F.col("home").cast("double") + F.col("away"))
    return usable.groupBy("game_id", band.alias("band")).agg(F.count(F.lit(1)).alias("snapshots"), F.avg(share).alias("home_share"))
