"""Operators over live feed messages: current-incident resolution, payload reading and feed checks.

The current state of an incident is decided by its message with the highest ``feed_seq``:
'void' withdraws it, 'new' and 'amend' set it.  Resolution is a ``max_by`` per
``(game_id, incident_id)``, so it gives the same table for any split of the messages into
batches, and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import incidents as inc
from touchline.operators import shred
from touchline.schemas import EVENT_KEYS

KEY = ["game_id", "incident_id"]
STATE_FIELDS = ["action", "event_key", "team_api_id", "event_at", "payload", "feed_seq"]
_ROOT = r"^\s*(?:<\?xml[^>]*\?>)?\s*(?:<!--.*?-->\s*)*<([A-Za-z_][-\w.:]*)"


def latest_per_incident(messages: DataFrame) -> DataFrame:
    """The deciding message per incident (highest ``feed_seq``), voids included; null ids ignored."""
    keyed = messages.filter(F.col("incident_id").isNotNull())
    best = keyed.groupBy(*KEY).agg(F.max_by(F.struct(*STATE_FIELDS), F.col("feed_seq")).alias("s"))
    return best.select(*KEY, *[F.col(f"s.{c}").alias(c) for c in STATE_FIELDS])


def current_incidents(latest: DataFrame) -> DataFrame:
    """Incidents whose deciding message is not a void, with ``last_seq``."""
    return latest.filter(F.col("action") != "void").select(
        *KEY, "event_key", "team_api_id", "event_at", "payload", F.col("feed_seq").alias("last_seq")
    )


def parse_payloads(current: DataFrame, keys: list[str] = EVENT_KEYS) -> DataFrame:
    """Incident rows read from each payload's single ``<value>`` element, typed as sheet incidents.

    The payload is parsed with ``from_xml`` using the ``<value>`` schema; a malformed payload
    or one without an integer ``<id>`` yields no row.  ``type`` is the message's event key.
    """
    return _with_values(current, keys).filter(_readable()).select("game_id", *shred.typed_fields(F.col("v"), F.col("event_key"), keys)).filter(F.col("id").isNotNull())


def _with_values(messages: DataFrame, keys: list[str]) -> DataFrame:
    schema = shred.value_schema(keys).add(shred.CORRUPT, "string")
    return messages.withColumn("v", F.from_xml(F.col("payload"), schema, shred.XML_OPTIONS))


def _readable() -> Column:
    payload = F.col("payload")
    return payload.isNotNull() & F.col(f"v.{shred.CORRUPT}").isNull() & _whole(payload) & (root_name(payload) == "value")


def message_effects(messages: DataFrame, games: DataFrame, keys: list[str] = EVENT_KEYS) -> DataFrame:
    """``(game_id, incident_id, feed_seq, minute, goal)``: what each message says its incident counts for.

    ``games`` has game_id and both team ids. The minute is 0 where nothing counts: a void, an unreadable
    payload, or an incident that cleaning or side tagging would drop. ``goal`` is 1 for the home side, -1 for
    the away side and 0 for other incidents. Messages without an incident id are left out.
    """
    fields = ["id", "type", "subtype1", "team", "elapsed"]
    typed = [c for c in shred.typed_fields(F.col("v"), F.col("event_key"), keys)]
    read = _with_values(messages.filter(F.col("incident_id").isNotNull()), keys).select(
        "game_id", "incident_id", "feed_seq", (_readable() & (F.col("action") != "void")).alias("_read"), *typed
    ).select("game_id", "incident_id", "feed_seq", "_read", *fields)
    teams = games.select("game_id", F.col("home_team_api_id").alias("_home"), F.col("away_team_api_id").alias("_away"))
    side = inc.side_of(inc.credited_team())
    counts = F.col("_read") & F.col("id").isNotNull() & inc.valid_event() & F.col("elapsed").isNotNull() & side.isNotNull()
    goal = F.when(counts & (F.col("type") == "goal"), F.when(side == "Home", 1).otherwise(-1)).otherwise(0)
    return read.join(teams, "game_id", "left").select(
        "game_id", "incident_id", "feed_seq", F.when(counts, inc.clip_minute(F.col("elapsed"))).otherwise(0).alias("minute"), goal.alias("goal")
    )


def _whole(payload: Column) -> Column:
    """False when anything but white space, comments or instructions follows the payload's element."""
    body = shred.without_remarks(payload)
    empty = body.rlike(r"^\s*<[^<>]*/>\s*$")
    return F.coalesce(empty | shred.single_root(payload, root_name(payload), ["value"]) | (root_name(payload) != "value"), F.lit(True))


def root_name(payload: Column) -> Column:
    """Name of the first element of an XML text (after a declaration or comments)."""
    return F.nullif(F.regexp_extract(payload, _ROOT, 1), F.lit(""))


def payload_problems(messages: DataFrame, excerpt_chars: int = 100) -> DataFrame:
    """``(feed_seq, game_id, reason, excerpt)`` for non-void messages whose payload cannot be read."""
    schema = shred.value_schema(EVENT_KEYS).add(shred.CORRUPT, "string")
    live = messages.filter(F.col("action") != "void")
    parsed = live.withColumn("v", F.from_xml(F.col("payload"), schema, shred.XML_OPTIONS))
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(F.col(f"v.{shred.CORRUPT}").isNotNull() | root_name(F.col("payload")).isNull() | ~_whole(F.col("payload")), F.lit("malformed"))
        .when(F.coalesce(root_name(F.col("payload")), F.lit("")) != "value", F.lit("wrong_root"))
    )
    return parsed.select("feed_seq", "game_id", reason.alias("reason"), F.substring("payload", 1, excerpt_chars).alias("excerpt")).filter(
        F.col("reason").isNotNull()
    )


def lateness_report(messages: DataFrame) -> DataFrame:
    """Per game: messages, late (> 5 min), very late (> 6 h), repeated 'new' deliveries, no event time, worst delay."""
    us = F.timestamp_diff("MICROSECOND", F.col("event_at"), F.col("received_at"))
    per_msg = messages.select("game_id", us.alias("us"), F.col("event_at").isNull().alias("no_time"))
    stats = per_msg.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("us") > 5 * 60 * 1_000_000).alias("late_messages"),
        F.count_if(F.col("us") > 6 * 3600 * 1_000_000).alias("very_late_messages"),
        F.count_if("no_time").alias("null_event_at"),
        F.max("us").alias("max_us"),
    )
    # Repeats: within a game, 'new' messages sharing (incident_id, payload) beyond the first one.
    copies = (
        messages.filter((F.col("action") == "new") & F.col("incident_id").isNotNull())
        .groupBy("game_id", "incident_id", "payload").count()
        .groupBy("game_id").agg(F.sum(F.col("count") - 1).alias("repeats"))
    )
    return stats.join(copies, "game_id", "left").select(
        "game_id", "messages", "late_messages", "very_late_messages",
        F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"), "null_event_at",
        F.floor(F.col("max_us") / F.lit(1_000_000)).cast("long").alias("max_lateness_s"),
    )


def event_windows(current: DataFrame, minutes: int = 15) -> DataFrame:
    """Current incidents with an event time counted per game, event key and aligned window."""
    timed = current.filter(F.col("event_at").isNotNull())
    w = F.window("event_at", f"{minutes} minutes")
    return timed.groupBy("game_id", "event_key", w.alias("w")).agg(F.count(F.lit(1)).alias("incidents")).select(
        "game_id", "event_key", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "incidents"
    )
