"""Assembly of the per-match feature table and the per-minute design rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import timeline as tl
from touchline.schemas import MINUTES, SIDES


def outcome_label(home_goals: Column, away_goals: Column) -> Column:
    """1 for a home win, 0 for a draw, otherwise -1 (a null total is labelled -1)."""
    return F.when(home_goals > away_goals, F.lit(1)).when(home_goals == away_goals, F.lit(0)).otherwise(F.lit(-1)).cast("int")


def assemble_from_entries(entries: DataFrame, types: list[str], strength: DataFrame, matches: DataFrame) -> DataFrame:
    """Like :func:`assemble`, but joins the sparse per-game entries and builds the count map last.

    The joins then move a few dozen sparse counts per game instead of a 1,440-entry map. The joined rows are
    kept, so statistics of the strengths and the table itself come from one run of the joins, and no map is stored.
    """
    outcomes = matches.select(
        F.col("id").alias("game_id"), outcome_label(F.col("home_team_goal"), F.col("away_team_goal")).alias("Outcome")
    )
    joined = entries.join(strength, "game_id", "left").join(outcomes, "game_id", "left").persist()
    names = F.lit([f"{side}_{t}_cum_{m}" for t in types for side in SIDES for m in range(1, MINUTES + 1)]) if types else F.array().cast("array<string>")
    return joined.select(
        "game_id", F.map_from_arrays(names, tl.running_totals(F.col("entries"), tl.literal_types(types))).alias("counts"),
        "home_team_strength", "away_team_strength", F.lit(1).cast("long").alias("intercept"), "Outcome",
    )


def assemble(wide: DataFrame, strength: DataFrame, matches: DataFrame) -> DataFrame:
    """Counts, side strengths, intercept and outcome, one row per game of the count grid.

    Both joins are left joins driven by the counts, on ``game_id``; all three inputs are keyed by
    game, so Spark co-partitions them (or broadcasts a side AQE measures as small).
    """
    outcomes = matches.select(
        F.col("id").alias("game_id"), outcome_label(F.col("home_team_goal"), F.col("away_team_goal")).alias("Outcome")
    )
    return (
        wide.join(strength, "game_id", "left")
        .join(outcomes, "game_id", "left")
        .select(
            "game_id", "counts", "home_team_strength", "away_team_strength",
            F.lit(1).cast("long").alias("intercept"), "Outcome",
        )
    )


def name_minute(name: Column) -> Column:
    """The minute at the end of a count name such as ``Home_goal_cum_12``."""
    return F.substring_index(name, "_", -1).cast("int")


def ordered_entries(counts: Column) -> Column:
    """Map entries as ``(m, k, v)`` structs sorted by minute and then by name (the export order).

    One native sort of the entry array replaces per-name map lookups, which scan the map.
    """
    entries = F.transform(F.map_entries(counts), lambda e: F.struct(name_minute(e["key"]).alias("m"), e["key"].alias("k"), e["value"].alias("v")))
    return F.sort_array(entries)


def lexical_values(counts: Column) -> Column:
    """The map's values ordered by key text (entries sort natively as (key, value) structs)."""
    return F.transform(F.sort_array(F.map_entries(counts)), lambda e: e["value"])


def features_at_minute(features: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """One row per game and minute k: counts up to minute k (by minute, then name), strengths and intercept."""
    ordered, k = F.col("ordered"), F.col("minute")
    base = features.select(
        "game_id", F.array(*[F.col(c).cast("double") for c in ("home_team_strength", "away_team_strength", "intercept")]).alias("statics"),
        "Outcome", ordered_entries(F.col("counts")).alias("ordered"),
    )
    # The entries are in order of minute, so those up to minute k are the ones before the first later minute.
    parts = base.select("game_id", "statics", "Outcome", ordered["m"].alias("m"), F.transform(ordered, lambda o: o["v"].cast("double")).alias("v"))
    with_minute = parts.select("*", F.explode(F.sequence(F.lit(1), F.lit(minutes))).alias("minute"))
    upto = F.when(F.array_position("m", k + 1) > 0, F.slice("v", 1, F.array_position("m", k + 1).cast("int") - 1)).otherwise(
        F.slice("v", 1, F.size(F.filter("m", lambda m: m <= k)))
    )
    return with_minute.select("game_id", k.cast("int"), F.concat(upto, "statics").alias("features"), "Outcome")
