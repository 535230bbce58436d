"""Minute-by-minute running counts of events per game, type and side.

Plan: a partially aggregated count per ``(game, type, side, minute)``; then one row per game
holding those sparse counts (at most types x 2 x 90 entries, whatever the raw volume); then the
dense running totals are built inside that row, in time that follows the sparse counts, so no grid
is joined, cross-multiplied or sorted.  When the incidents arrive hash-partitioned by game (the
sort-merge join with the match table does this) both aggregations run without another exchange.

The long form ``(game_id, type, Team_HA, elapsed, cumulative_count)`` is canonical; the wide
form is a ``MAP<STRING,BIGINT>`` from ``{side}_{type}_cum_{minute}`` to the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.shred import computed_once
from touchline.schemas import MINUTES, SIDES


def observed_types(tagged: DataFrame) -> list[str]:
    """The sorted event types among the tagged rows (a short list, collected to the driver)."""
    return sorted(r[0] for r in tagged.select("type").distinct().collect())


def types_by_group(tagged: DataFrame, key: str) -> dict:
    """Observed types per value of ``key`` (for example per league); small, collected."""
    rows = tagged.groupBy(key).agg(F.array_sort(F.collect_set("type")).alias("types")).collect()
    return {r[0]: list(r[1]) for r in rows}


def sparse_minute_counts(tagged: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = (extra_keys or []) + ["game_id", "type", "Team_HA", "elapsed"]
    return tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def per_game_entries(sparse: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = (extra_keys or []) + ["game_id"]
    return sparse.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("type", "Team_HA", "elapsed", "n"))).alias("entries"))


def literal_types(types: list[str]) -> Column:
    return F.array(*[F.lit(t) for t in types]) if types else F.array().cast("array<string>")


def running_totals(entries: Column, types: Column, minutes: int = MINUTES) -> Column:
    """Running counts of every type, side and minute as one array, ordered by type, side (Home first) and minute.

    ``entries`` are in order, as :func:`per_game_entries` gives them. Each fills the minutes since the one before
    it, so a game costs what its own entries cost.
    """
    no_totals = F.array().cast("array<bigint>")

    def of_pair(kind: Column, side: str) -> Column:
        events = F.filter(entries, lambda e: (e["type"] == kind) & (e["Team_HA"] == side) & (e["elapsed"] <= minutes))
        return F.aggregate(
            events, F.struct(F.lit(0).cast("long").alias("n"), no_totals.alias("totals")),
            lambda a, e: F.struct(
                (a["n"] + e["n"]).alias("n"),
                F.concat(a["totals"], F.array_repeat(a["n"], (e["elapsed"] - 1 - F.size(a["totals"])).cast("int"))).alias("totals"),
            ),
            lambda a: F.concat(a["totals"], F.array_repeat(a["n"], F.lit(minutes) - F.size(a["totals"]))),
        )

    return F.flatten(F.transform(types, lambda t: F.flatten(F.array(*[of_pair(t, s) for s in SIDES]))))


def total_names(types: Column, minutes: int = MINUTES) -> Column:
    """The wide names ``{side}_{type}_cum_{minute}`` in the order of :func:`running_totals`."""
    ends = F.array(*[F.lit(f"_cum_{m}") for m in range(1, minutes + 1)])
    pairs = F.flatten(F.transform(types, lambda t: F.array(*[F.concat(F.lit(f"{s}_"), t) for s in SIDES])))
    return F.flatten(F.transform(pairs, lambda pair: F.transform(ends, lambda end: F.concat(pair, end))))


def game_grids(tagged: DataFrame, types: list[str] | Column, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per game with the event ``types`` of its grid and the ``totals`` over that grid."""
    types_col = literal_types(types) if isinstance(types, list) else types
    return _grids(per_game_entries(sparse_minute_counts(tagged, extra_keys), extra_keys), types_col, extra_keys)


def grids_from_sparse(sparse: DataFrame, types: list[str]) -> DataFrame:
    """Grids from already counted ``(game_id, type, Team_HA, elapsed, n)`` rows."""
    return _grids(per_game_entries(sparse), literal_types(types))


def _grids(per_game: DataFrame, types: Column, extra_keys: list[str] | None = None) -> DataFrame:
    keys = (extra_keys or []) + ["game_id"]
    # Spark would compute a plain column again for the checks that it puts before an explode of it.
    return per_game.select(*keys, types.alias("types"), computed_once(running_totals(F.col("entries"), types)).alias("totals"))


def long_counts(grids: DataFrame, extra_keys: list[str] | None = None, minute: int | None = None) -> DataFrame:
    """One row per game, type, side and minute of the grid, or of the one ``minute`` alone.

    The other minutes are left out inside a game's row, before it is taken apart.
    """
    keys = (extra_keys or []) + ["game_id"]
    at = F.col("_at") if minute is None else F.col("_at") * MINUTES + (minute - 1)
    pair = F.floor(at / MINUTES).cast("int")
    totals = F.col("totals") if minute is None else F.filter("totals", lambda n, k: k % MINUTES == minute - 1)
    return grids.select(*keys, "types", F.posexplode(totals).alias("_at", "cumulative_count")).select(
        *keys, F.get("types", F.floor(pair / 2).cast("int")).alias("type"), F.when(pair % 2 == 0, SIDES[0]).otherwise(SIDES[1]).alias("Team_HA"),
        (at % MINUTES + 1).alias("elapsed"), "cumulative_count",
    )


def wide_counts(grids: DataFrame) -> DataFrame:
    return grids.select("game_id", F.map_from_arrays(total_names(F.col("types")), "totals").alias("counts"))


def running_counts(tagged: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Long-form running counts over the grid of games with a tagged row x observed types x sides x minutes."""
    types = observed_types(tagged) if types is None else types
    return long_counts(game_grids(tagged, types))


def count_names(types: list[str], minutes: int = MINUTES) -> list[str]:
    """Wide column names ordered by minute and then by name, as in the exported header."""
    names = [f"{s}_{t}_cum_{m}" for m in range(1, minutes + 1) for s in SIDES for t in types]
    return sorted(names, key=lambda n: (int(n.rsplit("_", 1)[1]), n))
