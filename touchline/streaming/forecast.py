"""Win, draw and loss forecasts of live games, kept current by the feed stream itself.

The state of a game is small: the deciding message of each incident, reduced to its minute and the side
it scores for, and the running goals that were last sent out. A batch touches only the games it has
messages for, so its cost does not depend on how long the feed has run. A late, amended or withdrawn goal
sends out the minutes that it changes, with their forecasts. The sink keeps every revision; readers take
the latest one of each minute. State, sink and read positions share one checkpoint, so a stopped run goes
on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from touchline.operators import feed as fd
from touchline.operators import scoring as sc
from touchline.schemas import MINUTES
from touchline.session import ship_package
from touchline.streaming.feed import feed_source

#: A game without messages for so many days is closed: its incidents are forgotten, its forecasts stay.
CLOSE_AFTER_DAYS = 30
GAMES_PER_PART = 5000
# State by key lives in RocksDB. Timers wait for the next message, or a run over the files at hand would never end.
_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

GOALS = "game_id long, minute int, home_goals long, away_goals long, revision long"
_STATE = "closed boolean, incidents array<bigint>, seqs array<bigint>, minutes array<int>, goals array<int>, home array<int>, away array<int>, revision bigint"


def running_goals(effects: Iterator[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Goals of both sides by minute from (minute, side) of each counted incident; empty lists if none counts.

    The minute is 0 for an incident that counts for nothing; the side is 1 for a home goal, -1 for an
    away goal and 0 for any other incident.
    """
    home, away, seen = [0] * MINUTES, [0] * MINUTES, False
    for minute, goal in effects:
        if minute:
            seen = True
            for side in [home] * (goal > 0) + [away] * (goal < 0):
                side[minute - 1] += 1
    for side in (home, away):
        for k in range(1, MINUTES):
            side[k] += side[k - 1]
    return (home, away) if seen else ([], [])


class GameGoals(StatefulProcessor):
    """Running goals per game from messages (incident_id, feed_seq, minute, goal), in any order and repeated at will."""

    def __init__(self, close_after_days: float = CLOSE_AFTER_DAYS):
        self.idle = int(close_after_days * 86_400_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.game = handle.getValueState("game", _STATE)

    def handleInputRows(self, key, rows, timerValues):
        closed, ids, seqs, minutes, goals, home, away, revision = self.game.get() if self.game.exists() else (False, [], [], [], [], [], [], 0)
        if closed:
            return
        incidents = dict(zip(ids, zip(seqs, minutes, goals)))
        for frame in rows:
            for incident, seq, minute, goal in zip(*(frame[c].tolist() for c in ("incident_id", "feed_seq", "minute", "goal"))):
                if incident not in incidents or seq > incidents[incident][0]:
                    incidents[incident] = (seq, int(minute), int(goal))
        new_home, new_away = running_goals((m, g) for _, m, g in incidents.values())
        before = list(zip(home, away)) or [(None, None)] * MINUTES
        after = list(zip(new_home, new_away)) or [(None, None)] * MINUTES
        changed = [k for k in range(MINUTES) if before[k] != after[k]]
        revision += bool(changed)
        values = list(zip(*incidents.values()))
        self.game.update((False, list(incidents), *(list(v) for v in values), new_home, new_away, revision))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.idle)
        if changed:
            yield pd.DataFrame({
                "game_id": key[0], "minute": [k + 1 for k in changed], "home_goals": pd.array([after[k][0] for k in changed], "Int64"),
                "away_goals": pd.array([after[k][1] for k in changed], "Int64"), "revision": revision,
            })

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        self.game.update((True, [], [], [], [], [], [], 0))
        yield from ()

    def close(self) -> None:
        pass


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    """Queries started inside take these settings; the session's own ones are put back afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_forecasts(spark: SparkSession, feed_path: str, games: DataFrame, work_dir: str, goal_weight: float = 0.5, strength_weight: float = 0.03,
                  d1: float = -0.35, d2: float = 0.35, max_files_per_trigger: int | None = None, close_after_days: float = CLOSE_AFTER_DAYS) -> None:
    """Process every feed file that is there and stop; run again with the same ``work_dir`` to go on.

    ``games`` has game_id, both team ids and ``strength_gap``, home minus away. It is written once a run, as
    every batch joins it.
    """
    ship_package(spark)
    path = f"{work_dir}/games"
    games.write.mode("overwrite").parquet(path)
    games = spark.read.schema(games.schema).parquet(path)
    effects = fd.message_effects(feed_source(spark, feed_path, max_files_per_trigger), games)
    goals = effects.groupBy("game_id").transformWithStateInPandas(GameGoals(close_after_days), GOALS, "Append", "ProcessingTime")
    m = F.lit(goal_weight) * (F.col("home_goals") - F.col("away_goals")) + F.lit(strength_weight) * F.coalesce("strength_gap", F.lit(0.0))
    forecasts = goals.join(games.select("game_id", "strength_gap"), "game_id", "left").select(
        "game_id", "minute", "home_goals", "away_goals", *sc.class_probabilities(m, F.lit(d1), F.lit(d2)), "revision"
    )
    writer = forecasts.writeStream.format("parquet").option("path", f"{work_dir}/forecasts").option("checkpointLocation", f"{work_dir}/checkpoint")
    # Every part of the state costs a store and a worker in each batch; the first run fixes their number.
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(spark.sparkContext.defaultParallelism, games.count() // GAMES_PER_PART))
    with _settings(spark, _SETTINGS | {"spark.sql.shuffle.partitions": str(parts)}):
        query = writer.outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()


def read_forecasts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest forecast of every game and minute; games whose incidents were all withdrawn have none."""
    rows = spark.read.parquet(f"{work_dir}/forecasts")
    values = [c for c in rows.columns if c not in ("game_id", "minute", "revision")]
    latest = rows.groupBy("game_id", "minute").agg(F.max_by(F.struct(*values), "revision").alias("last"))
    return latest.select("game_id", "minute", "last.*").where("home_goals is not null")
