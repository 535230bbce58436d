"""Repeated sheets, XML that goes on after its root, and the CSV round trip (rows are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from touchline.operators import feed, shred
from touchline.sources.tables import read_matches, read_table

VALUE = "<value><id>7</id><elapsed>3</elapsed><coordinates><value>1</value><value>2</value></coordinates></value>"


def test_repeated_sheets_count_once(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "match_records")
    sheets = read_matches(spark, f"{data_root}/odd")
    assert raw.count() > sheets.count() == raw.select("id").distinct().count()
    assert sheets.columns == raw.columns


def test_all_cores_get_sheets_however_files_are_laid_out(spark, data_root, tmp_path):
    """One row group can't be cut, so all but one of the scan's parts are empty; evenly filled files are left as they are."""
    source = f"{data_root}/sf0.01"
    read_table(spark, source, "match_records").repartition(8).write.parquet(f"{tmp_path}/match_records.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20000)
    try:
        assert read_table(spark, source, "match_records").rdd.getNumPartitions() > 8
        sheets = read_matches(spark, source)
        parts = [r["count"] for r in sheets.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(parts) == read_table(spark, source, "match_records").select("id").distinct().count()
        assert max(parts) < sum(parts) / 2
        spark.conf.set("spark.sql.files.maxPartitionBytes", 2000000)
        assert read_matches(spark, str(tmp_path)).rdd.getNumPartitions() == 8
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "cell, good",
    [
        (f"<goal>{VALUE}</goal>", True),
        (f"<goal>{VALUE}</goal>\n<!-- </goal> -->", True),
        (f"<goal><value><id>7</id><stats><goal>1</goal></stats></value></goal>", True),
        (f"<goal>{VALUE}</goal><goal>{VALUE}</goal>", False),
        (f"<goal>{VALUE}</goal>junk", False),
        (f"<goal>{VALUE}</goal><x/>", False),
        (f"<goal>{VALUE}", False),
        (VALUE + VALUE, True),
        ("<goal />", True),
    ],
)
def test_cells_hold_one_root(spark, cell, good):
    cells = spark.createDataFrame([(1, "goal", cell)], "game_id long, event_key string, cell string")
    parsed = shred.parse_cells(shred.normalize_cells(cells))
    assert shred.bad_cells(parsed).count() == (0 if good else 1)
    assert (shred.explode_incidents(parsed).count() > 0) == (good and "id" in cell)


@pytest.mark.parametrize(
    "payload, reason",
    [(VALUE, None), (VALUE + " <!-- sent twice -->", None), (VALUE + "junk", "malformed"), (VALUE + VALUE, "malformed"), ("<value><id>", "malformed"), ("<goal>1</goal>", "wrong_root"), (None, "null_payload")],
)
def test_payload_problems(spark, payload, reason):
    rows = spark.createDataFrame([(1, 2, "new", payload)], "feed_seq long, game_id long, action string, payload string")
    assert [r.reason for r in feed.payload_problems(rows).collect()] == ([reason] if reason else [])
