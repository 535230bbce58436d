"""Shredding of the XML event cells of match sheets into one typed row per incident.

The work is one narrow projection per match row: unpivot the event cells, normalise each cell's
root, parse it with Spark's built-in ``from_xml`` against a fixed schema, and explode the
``<value>`` children.  No shuffle takes place, so the incidents of a match stay in the partition
of its sheet.  Malformed cells are caught by ``from_xml``'s permissive mode and reported by
:func:`bad_cells` instead of failing the job.

Field rules: every leaf is read as an array of texts, so the first of repeated tags wins; text is
not trimmed; an empty tag counts as absent; integer fields keep only texts that cast to an
integer.  When a ``<key>_type`` tag exists it becomes ``subtype1`` and ``subtype`` moves to
``subtype2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import EVENT_KEYS

CORRUPT = "_corrupt_record"
_LEAF = T.ArrayType(T.StringType())
_VALUE_FIELDS = ["id", "subtype", "player1", "player2", "team", "elapsed", "elapsed_plus"]
# Characters Python's str.strip() treats as white space, as a Java regex class.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}


def value_schema(keys: list[str], more: tuple[str, ...] = ()) -> T.StructType:
    """Schema of one ``<value>`` element, with a ``<key>_type`` leaf for every event key and the leaves ``more``."""
    fields = [T.StructField(f, _LEAF) for f in (*_VALUE_FIELDS, *more)]
    fields += [T.StructField(f"{k}_type", _LEAF) for k in keys]
    coords = T.StructType([T.StructField("value", _LEAF)])
    fields.append(T.StructField("coordinates", T.ArrayType(coords)))
    return T.StructType(fields)


def cell_schema(keys: list[str], more: tuple[str, ...] = ()) -> T.StructType:
    """Schema of a whole cell: the root's ``<value>`` children plus the corrupt-record column."""
    return T.StructType([
        T.StructField("value", T.ArrayType(value_schema(keys, more))),
        T.StructField(CORRUPT, T.StringType()),
    ])


def strip_ws(col: Column) -> Column:
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def unpivot_event_cells(matches: DataFrame, keys: list[str] = EVENT_KEYS, id_col: str = "id") -> DataFrame:
    """``(game_id, event_key, cell)``: one row per match and event column."""
    return (
        matches.select(id_col, *keys)
        .unpivot([id_col], keys, "event_key", "cell")
        .withColumnRenamed(id_col, "game_id")
    )


def computed_once(expression: Column) -> Column:
    """The value of a costly expression as a column of its own, for use in a ``select``.

    Spark copies the text of a plain column into every later filter and projection that names it, which would
    parse a cell a dozen times. What ``explode`` returns is a stored value and is never computed again.
    """
    return F.explode(F.array(expression))


def normalize_cells(cells: DataFrame) -> DataFrame:
    """Keep parseable candidates and give each a ``<key>`` root.

    A cell that is null, blank after stripping white space, or does not start with ``<`` is
    dropped.  Unless the stripped text starts with exactly ``<key>`` the original text is
    wrapped in ``<key>...</key>``; a root with attributes is therefore wrapped too.
    """
    open_tag = F.concat(F.lit("<"), F.col("event_key"), F.lit(">"))
    close_tag = F.concat(F.lit("</"), F.col("event_key"), F.lit(">"))
    rooted = F.regexp_replace("cell", f"^{_WS}+", "").startswith(open_tag)
    xml = F.when(rooted, F.col("cell")).otherwise(F.concat(open_tag, F.col("cell"), close_tag))
    return cells.filter(F.col("cell").rlike(f"^{_WS}*<")).select("game_id", "event_key", computed_once(xml).alias("xml"))


def without_remarks(xml: Column) -> Column:
    """XML text without comments and processing instructions."""
    return F.when(xml.contains("<!--") | xml.contains("<?"), F.regexp_replace(xml, r"(?s)<!--.*?-->|<\?.*?\?>", "")).otherwise(xml)


def single_root(xml: Column, root: Column, names: list[str]) -> Column:
    """True when nothing but white space follows the first root element of parseable XML.

    ``from_xml`` stops reading there. The text must end in the root's end tag; where that tag occurs
    more than once, a parse inside an outer element tells a second root from a nested element.
    """
    body = without_remarks(xml)
    ends = body.contains("</") & (F.regexp_extract(F.substring_index(body, "</", -1), r"^([^<>\s]+)\s*>\s*$", 1) == root)
    several = F.regexp_count(body, F.concat(F.lit("</"), root, F.lit(r"\s*>"))) > 1
    outer = T.StructType([T.StructField(n, _LEAF) for n in names])
    inside = F.from_xml(F.concat(F.lit("<all>"), body, F.lit("</all>")), outer, {"mode": "PERMISSIVE"})
    roots = F.transform(F.array(inside), lambda p: sum((F.coalesce(F.size(p[n]), F.lit(0)) for n in names), F.lit(0)))[0]
    return ends & F.when(several, roots == 1).otherwise(True)


def parse_cells(cells: DataFrame, keys: list[str] = EVENT_KEYS, more: tuple[str, ...] = ()) -> DataFrame:
    """Add ``parsed``: the cell's ``<value>`` children, or a corrupt-record text when malformed.

    ``more`` names leaves of ``<value>`` to read besides those of the incident columns.
    """
    parsed = F.from_xml(F.col("xml"), cell_schema(keys, more), XML_OPTIONS)
    whole = single_root(F.col("xml"), F.col("event_key"), keys)
    read = cells.select("*", computed_once(F.struct(parsed.alias("cell"), whole.alias("whole"))).alias("_read"))
    corrupt = F.when(F.col("_read.whole"), F.col(f"_read.cell.{CORRUPT}")).otherwise(F.col("xml"))
    return read.withColumn("parsed", F.col("_read.cell").withField(CORRUPT, corrupt)).drop("_read")


def first_text(leaf: Column) -> Column:
    """First text of a repeated leaf; null when absent or empty."""
    return F.nullif(F.get(leaf, 0), F.lit(""))


def first_int(leaf: Column, index: int = 0) -> Column:
    return F.nullif(F.get(leaf, index), F.lit("")).try_cast("long")


def typed_fields(v: Column, key: Column, keys: list[str]) -> list[Column]:
    """The typed incident fields (after ``game_id``) of one ``<value>`` struct ``v`` of cell ``key``."""
    key_type = F.lit(None).cast("string")
    for k in reversed(keys):
        key_type = F.when(key == F.lit(k), first_text(v[f"{k}_type"])).otherwise(key_type)
    subtype = first_text(v["subtype"])
    coords = F.flatten(F.transform(v["coordinates"], lambda c: F.coalesce(c["value"], F.array().cast(_LEAF))))
    return [
        first_int(v["id"]).alias("id"),
        key.alias("type"),
        F.coalesce(key_type, subtype).alias("subtype1"),
        F.when(key_type.isNotNull(), subtype).alias("subtype2"),
        first_int(v["player1"]).alias("player1"),
        first_int(v["player2"]).alias("player2"),
        first_int(v["team"]).alias("team"),
        first_int(coords, 0).alias("lon"),
        first_int(coords, 1).alias("lat"),
        first_int(v["elapsed"]).alias("elapsed"),
        first_int(v["elapsed_plus"]).alias("elapsed_plus"),
    ]


def project_values(values: DataFrame, keys: list[str], key_col: str = "event_key") -> DataFrame:
    """Turn exploded ``v`` structs into the typed incident columns (``id`` may still be null)."""
    return values.select(F.col("game_id"), *typed_fields(F.col("v"), F.col(key_col), keys))


def explode_incidents(parsed: DataFrame, keys: list[str] = EVENT_KEYS) -> DataFrame:
    """One row per ``<value>`` child of a well-formed cell whose first ``<id>`` is an integer."""
    values = parsed.filter(F.col(f"parsed.{CORRUPT}").isNull()).select(
        "game_id", "event_key", F.explode("parsed.value").alias("v")
    )
    return project_values(values, keys).filter(F.col("id").isNotNull())


def bad_cells(parsed: DataFrame, excerpt_chars: int = 100) -> DataFrame:
    """``(game_id, event_key, excerpt)`` for every cell that is not well-formed XML."""
    return parsed.filter(F.col(f"parsed.{CORRUPT}").isNotNull()).select(
        "game_id", "event_key", F.substring("xml", 1, excerpt_chars).alias("excerpt")
    )


def shred_matches(matches: DataFrame, keys: list[str] = EVENT_KEYS) -> DataFrame:
    """Parsed cells of the given match sheets, ready for :func:`explode_incidents` and :func:`bad_cells`."""
    return parse_cells(normalize_cells(unpivot_event_cells(matches, keys)), keys)
