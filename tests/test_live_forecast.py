"""Forecasts of the feed stream: late and withdrawn goals, restarts, and agreement with a batch computation."""

import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from touchline.operators import feed as fd
from touchline.operators import incidents as inc
from touchline.plans import live
from touchline.sources.tables import read_feed, read_matches
from touchline.streaming import forecast as fc

FEED = "feed_seq long, game_id long, incident_id long, event_key string, team_api_id long, action string, event_at timestamp_ntz, received_at timestamp_ntz, payload string"


def message(seq, incident, key, team, minute, action="new", kind=""):
    """A feed message made up for the test."""
    payload = f"<value><id>{incident}</id>{kind}<team>{team}</team><elapsed>{minute}</elapsed></value>" if action != "void" else None
    return (seq, 7, incident, key, team, action, None, None, payload)


def deliver(spark, folder, name, rows):
    part = folder.parent / f"part-{name}"
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(str(part))
    shutil.copy(next(part.glob("*.parquet")), folder / f"{name}.parquet")


def test_only_changed_minutes_are_sent_again(spark, tmp_path):
    feed, work = tmp_path / "feed", str(tmp_path / "work")
    feed.mkdir()
    games = spark.createDataFrame([(7, 10, 20, 2.0)], "game_id long, home_team_api_id long, away_team_api_id long, strength_gap double")

    def run():
        fc.run_forecasts(spark, str(feed), games, work)
        rows = spark.read.parquet(f"{work}/forecasts")
        last = rows.agg(F.max("revision")).first()[0]
        sent = sorted((r.minute, r.home_goals, r.away_goals) for r in rows.where(F.col("revision") == last).collect())
        return last, sent, {r.minute: r for r in fc.read_forecasts(spark, work).collect()}

    deliver(spark, feed, "a", [message(1, 1, "corner", 10, 5), message(2, 2, "goal", 10, 30), message(3, 3, "goal", 99, 8)])
    revision, sent, current = run()
    assert revision == 1 and sent == [(k, int(k >= 30), 0) for k in range(1, 91)]
    assert current[1].prob_win > current[1].prob_loss and current[30].prob_win > current[29].prob_win
    # A goal that arrives late, and an own goal credited to the other side.
    deliver(spark, feed, "b", [message(5, 4, "goal", 20, 12), message(6, 5, "goal", 20, 80, kind="<goal_type>o</goal_type>")])
    revision, sent, current = run()
    assert revision == 2 and sent == [(k, int(k >= 30) + int(k >= 80), 1) for k in range(12, 91)]
    assert len(current) == 90 and current[11].away_goals == 0
    # The first goal is withdrawn; an older message about it, delivered after that, changes nothing.
    deliver(spark, feed, "c", [message(8, 2, "goal", 10, 30, "void"), message(7, 2, "goal", 10, 31, "amend")])
    assert run()[1] == [(k, int(k >= 80), 1) for k in range(30, 91)]
    # When no incident counts any more, the game has no forecasts.
    deliver(spark, feed, "e", [message(10 + k, k, "goal", 10, 30, "void") for k in (1, 4, 5)])
    assert run()[2] == {}


def expected_goals(spark, folder):
    matches = read_matches(spark, folder, columns=live.TEAM_COLUMNS)
    tagged = inc.tagged_incidents(fd.parse_payloads(fd.current_incidents(fd.latest_per_incident(read_feed(spark, folder)))), matches).toPandas()
    rows = []
    for game, own in tagged.groupby("game_id"):
        goals = own[own.type == "goal"]
        rows += [(game, k, *(int(((goals.Team_HA == side) & (goals.elapsed <= k)).sum()) for side in ("Home", "Away"))) for k in range(1, 91)]
    return sorted(rows)


def test_stream_equals_batch(spark, data_root, tmp_path, parts=4):
    """Four files of messages, with a stop after the third one."""
    source = tmp_path / "tables"
    (source / "incident_feed.parquet").mkdir(parents=True)
    for name in ("match_records", "player_ratings"):
        shutil.copy(f"{data_root}/odd/{name}.parquet", source)
    table = pq.read_table(f"{data_root}/odd/incident_feed.parquet").sort_by("feed_seq")
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), source / "incident_feed.parquet" / f"{k}.parquet")
        if k in (parts // 2, parts - 1):
            found = live.live_forecast(spark, str(source), work_dir=str(tmp_path / "work")).collect()
    assert sorted((r.game_id, r.minute, r.home_goals, r.away_goals) for r in found) == expected_goals(spark, f"{data_root}/odd")
    assert all(abs(r.prob_loss + r.prob_draw + r.prob_win - 1) < 1e-9 for r in found)
