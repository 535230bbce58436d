"""Quality rules evaluated once into a ledger of failure bits.

Each document gets its measurements and one integer in which bit k says that rule k fails. A policy
is a set of rules, stored as a mask, so a changed policy or the effect of leaving a rule out is a
bitwise operation on the ledger and never reads a text again. All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[ \x09-\x0D]+"
NO_SPACE_RUN = r"[^ \x09-\x0D]+"

#: Rule k is bit k. Each condition says that a document fails; bits are never reused for another rule.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
}
BASE = ("few_words", "repeated_windows")

#: Policies by version. A new version is added; an old one stays as it was applied.
POLICIES: dict[int, tuple[str, ...]] = {
    1: BASE,
    2: tuple(RULES),
}


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the measurements of each whole text; a null text measures as an empty one.

    A word is a run of characters other than space and the controls 0x09 to 0x0D. ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the words inside any
    three-word window that the text holds twice or more (windows compare by hash).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"))
    without = lambda pattern: F.length(F.regexp_replace("body", pattern, "")).cast("long")
    rows = rows.select(
        "doc_id",
        F.array_remove(F.split("body", SPACE_RUN), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"),
        (F.length("body") - without(NO_SPACE_RUN)).alias("word_chars"),
        without(r"[^#*$%&|<>]+").alias("n_symbols"),
        without(r"[^\p{Lu}]+").alias("n_capitals"),
        (F.length("body") - without(r"\p{L}+")).alias("n_letters"),
    )
    counts = ["doc_id", "word_chars", "n_symbols", "n_capitals", "n_letters"]
    # A window becomes one long: its position in the low bits that the text needs, the rest a hash.
    rows = rows.withColumn("last", F.greatest(F.size("words") - 2, F.lit(0))).withColumn("bits", F.length(F.bin("last")))
    windows = F.arrays_zip(*(F.slice("words", k, F.col("last")).alias(f"w{k}") for k in (1, 2, 3)))
    shift = lambda way, x: F.call_function(way, x, F.col("bits"))
    packed = F.transform(windows, lambda w, i: shift("shiftleft", F.xxhash64(w["w1"], w["w2"], w["w3"])).bitwiseOR(i.cast("long")))
    rows = rows.select(
        *counts,
        "bits",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(packed).alias("windows"),
    )
    counts += ["n_words", "n_lines", "n_dup_lines"]
    # Equal windows are neighbours once sorted.
    neighbours = F.arrays_zip(F.col("windows").alias("x"), F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))).alias("y"))
    rows = rows.select(*counts, "bits", F.filter(neighbours, lambda p: shift("shiftright", p["x"]) == shift("shiftright", p["y"])).alias("twice"))
    place = lambda x: x.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1)
    spots = F.transform("twice", lambda p: F.array(*(place(p[side]) + k for side in "xy" for k in range(3))))
    rows = rows.select(*counts, F.size(F.array_distinct(F.flatten(spots))).cast("long").alias("n_repeat_words"))
    # Filters on measurements stay above a generator; pushed below it, they would measure each text again per rule.
    return rows.select("doc_id", F.inline(F.array(F.struct(*(c for c in rows.columns if c != "doc_id")))))


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of every document and ``failures``, the bits of the rules that it fails.

    Rows with equal or null ids stay rows of their own; an empty table gives an empty ledger.
    """
    bits = (F.expr(condition).cast("long") * (1 << k) for k, condition in enumerate(RULES.values()))
    return measure(docs, doc_id, text).withColumn("failures", reduce(Column.__add__, bits))


def mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def fails(rules: tuple[str, ...]) -> Column:
    """True where a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules)).cast("long")) != 0


def ablations(entries: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects.

    The ledger is first counted by failure bits, so at most 2^rules rows remain to be examined.
    """
    chosen = POLICIES[version]
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(chosen)).cast("long")).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in chosen)))
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        patterns.select("bits", "count", rules.alias("r"))
        .select("bits", "count", "r.*")
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(failed, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only_this"),
        )
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, whether it fails the base rules, and the current policy's verdict."""
    entries = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"), (~fails(POLICIES[max(POLICIES)])).alias("kept"), "failures",
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the current policy, with all their columns and no others."""
    whole = docs.select(F.struct("*").alias("row"), F.col(text).alias("body"))
    return ledger(whole, "row", "body").where(~fails(POLICIES[max(POLICIES)])).select("doc_id.*")
