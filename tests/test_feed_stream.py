"""The feed stream gives the same tables in one batch or many, and across a stop and restart."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from touchline.operators import feed as fd
from touchline.operators import incidents as inc
from touchline.operators import timeline as tl
from touchline.plans import live
from touchline.sources.tables import read_feed, read_matches
from touchline.streaming import feed as stream


def _split_feed(src: str, folder, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(src).sort_by("feed_seq")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = folder / f"feed-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(str(p))
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def odd_dir(data_root):
    return f"{data_root}/odd"


def test_many_batches_and_restart_equal_one_batch(spark, odd_dir, tmp_path):
    src = f"{odd_dir}/incident_feed.parquet"
    expected = _rows(fd.current_incidents(fd.latest_per_incident(read_feed(spark, odd_dir))))

    one = tmp_path / "one"
    stream.run_feed(spark, src, str(one))
    assert _rows(stream.read_current(spark, str(one))) == expected

    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    staging = tmp_path / "staging"
    staging.mkdir()
    paths = _split_feed(src, staging, 6)
    for p in paths[:3]:
        (feed_dir / p.split("/")[-1]).write_bytes(open(p, "rb").read())
    work = tmp_path / "many"
    stream.run_feed(spark, str(feed_dir), str(work), max_files_per_trigger=1)
    for p in paths[3:]:
        (feed_dir / p.split("/")[-1]).write_bytes(open(p, "rb").read())
    stream.run_feed(spark, str(feed_dir), str(work), max_files_per_trigger=1)
    assert _rows(stream.read_current(spark, str(work))) == expected
    # Running the finished stream again applies nothing twice.
    stream.run_feed(spark, str(feed_dir), str(work), max_files_per_trigger=1)
    assert _rows(stream.read_current(spark, str(work))) == expected


def test_live_counts_in_batches_equal_batch_counts(spark, odd_dir, tmp_path):
    src = f"{odd_dir}/incident_feed.parquet"
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    _split_feed(src, feed_dir, 5)
    matches = read_matches(spark, odd_dir, columns=["home_team_api_id", "away_team_api_id"])
    work = str(tmp_path / "work")
    views = {"counts": live._tagged_view(matches)}
    stream.run_feed(spark, str(feed_dir), work, views, max_files_per_trigger=1)
    got = live.live_counts_from(spark, work)
    current = fd.current_incidents(fd.latest_per_incident(read_feed(spark, odd_dir)))
    tagged = inc.tagged_incidents(fd.parse_payloads(current), matches)
    expected = tl.running_counts(tagged)
    assert _rows(got) == _rows(expected)


def test_voids_and_amendments(spark, tmp_path):
    # Made-up feed messages for one game: a repeat, an amendment, a void and a late re-delivery.
    rows = [
        (1, 7, 100, "goal", 10, "new", None, "2010-01-01 15:00:00", "<value><id>100</id></value>"),
        (2, 7, 100, "goal", 10, "new", None, "2010-01-01 15:00:01", "<value><id>100</id></value>"),
        (3, 7, 101, "card", 10, "new", None, "2010-01-01 15:00:02", "<value><id>101</id></value>"),
        (4, 7, 101, "card", 20, "amend", None, "2010-01-01 15:00:03", "<value><id>101</id><team>20</team></value>"),
        (5, 7, 102, "corner", 10, "new", None, "2010-01-01 15:00:04", "<value><id>102</id></value>"),
        (6, 7, 102, "corner", None, "void", None, "2010-01-01 15:00:05", None),
        (7, 7, None, "cross", 10, "new", None, "2010-01-01 15:00:06", "<value><id>x</id></value>"),
    ]
    df = spark.createDataFrame(rows, "feed_seq long, game_id long, incident_id long, event_key string, team_api_id long, action string, event_at timestamp_ntz, received_at string, payload string")
    df = df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    cur = {r.incident_id: r for r in fd.current_incidents(fd.latest_per_incident(df)).collect()}
    assert sorted(cur) == [100, 101]
    assert cur[100].last_seq == 2 and cur[101].team_api_id == 20
    report = fd.lateness_report(df).first()
    assert (report.messages, report.repeats, report.null_event_at, report.max_lateness_s) == (7, 1, 7, None)


def _payload_reason(action, payload):
    import xml.etree.ElementTree as ET

    if action == "void":
        return None
    if payload is None:
        return "null_payload"
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return "malformed"
    return None if root.tag == "value" else "wrong_root"


def test_payload_quarantine_matches_brute_force(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    expected = sorted(
        (r.feed_seq, r.game_id, reason, None if r.payload is None else r.payload[:100])
        for r in feed.collect()
        if (reason := _payload_reason(r.action, r.payload)) is not None
    )
    assert _rows(fd.payload_problems(feed)) == expected
