"""Periodic runs of words: stretches of a text that repeat one phrase at least four times in a row.

A run of period q is a stretch in which words q apart are identical and which no neighbouring word extends.
It shows as a maximal pair: two equal word sequences q apart, with different words before and after them.
For each text the nodes of the suffix tree are visited bottom-up, as intervals of longest common prefixes,
and every maximal pair at least three times as long as its distance is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import mix
from touchline.session import ship_package

#: A run has at least four periods and six words, so that its two equal sequences share five words or more.
PERIODS = 4
LEAST_WORDS = 6
_SHARED = LEAST_WORDS - 1
_BLOCK_WORDS = 1 << 18

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suspects(ids: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words outside which no run lies; ``ids`` are the words of several texts, ``text`` their text numbers.

    Every place of a run but its last four begins five words that the text holds again a period away. So a run
    lies in a stretch of such places, and somewhere in it they recur within a quarter of its length. The five
    words are compared by hash, which can only add ranges.
    """
    places = len(ids) - _SHARED + 1
    if places < 2:
        return []
    code = mix(ids.astype(np.uint64) + np.uint64(1))
    five = mix(text[:places].astype(np.uint64) + np.uint64(1 << 40))
    for k in range(_SHARED):
        five = five * np.uint64(0xD6E8FEB86659FD93) + code[k : k + places]
    order = np.argsort(five, kind="stable")
    again = np.flatnonzero((five[order[1:]] == five[order[:-1]]) & (text[order[1:]] == text[order[1:] + _SHARED - 1]) & (text[order[:-1]] == text[order[:-1] + _SHARED - 1]))
    repeated = np.zeros(places + 2, bool)
    repeated[order[again] + 1] = repeated[order[again + 1] + 1] = True
    near = np.full(places + 1, len(ids))
    near[order[again + 1]] = order[again + 1] - order[again]
    # A stretch ends where a text does: its last four places begin no five words.
    borders = np.flatnonzero(np.diff(repeated))
    starts, ends = borders[::2], borders[1::2]
    if not len(starts):
        return []
    least = np.minimum.reduceat(near, np.stack([starts, ends], axis=1).ravel())[::2]
    ends = ends + _SHARED - 1
    kept = least * PERIODS <= ends - starts
    return list(zip(starts[kept].tolist(), ends[kept].tolist()))


def sorted_suffixes(ids: np.ndarray, part: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of all words in the order of the suffixes that begin there, part by part.

    ``part`` numbers the sequences that ``ids`` holds one after the other, ``ends`` gives each word's end of
    its sequence. Prefixes double in length each time, and only suffixes that still tie are sorted again.
    """
    n = len(ids)
    place, width = np.arange(n), 1
    order = np.lexsort((ids, part))
    new = np.ones(n, bool)
    new[1:] = (ids[order[1:]] != ids[order[:-1]]) | (part[order[1:]] != part[order[:-1]])
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    open_slots = place
    while True:
        # Slots of the order whose suffix shares its rank with a neighbour.
        ranks = rank[order[open_slots]]
        tied = np.zeros(len(ranks), bool)
        same = ranks[1:] == ranks[:-1]
        tied[1:] = same
        tied[:-1] |= same
        open_slots, ranks = open_slots[tied], ranks[tied]
        if not len(open_slots):
            return order
        suffix = order[open_slots]
        after = suffix + width
        key = ranks * (n + 1) + np.where(after < ends[suffix], rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        suffix, key = suffix[by_key], key[by_key]
        order[open_slots] = suffix
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        rank[suffix] = np.maximum.accumulate(np.where(new, open_slots, 0))
        width *= 2


def common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """Number of words that each suffix of one sequence shares with the one before it in the order."""
    before = [-1] * len(order)
    for a, b in zip(order, order[1:]):
        before[b] = a
    shared, h, n = [0] * len(order), 0, len(words)
    for place, other in enumerate(before):
        if other < 0:
            h = 0
            continue
        end = n - max(place, other)
        while h < end and words[place + h] == words[other + h]:
            h += 1
        shared[place] = h
        h = max(h - 1, 0)
    return [shared[place] for place in order]


def maximal_pair_runs(words: list[int], order: list[int], before: int = -1) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of one sequence of words; ``before`` is the word ahead of it, or -1.

    Each node keeps its suffixes by place. Equal sequences less than a third of their length apart lie in
    one periodic stretch, where all suffixes but the first follow the same word. So of all suffixes of the
    other subtree only the nearest one on each side can make a maximal pair whose distance is the period.
    """
    left = [before, *words]
    runs = []

    def merge(depth: int, a: list[int], b: list[int]) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        for place in b:
            at = bisect_left(a, place)
            for other in a[max(at - 1, 0) : at + 1]:
                distance = abs(place - other)
                if distance * (PERIODS - 1) <= depth and depth + distance >= LEAST_WORDS and left[place] != left[other]:
                    runs.append((min(place, other), depth + distance, distance))
        if len(b) * 8 < len(a):
            for place in b:
                a.insert(bisect_left(a, place), place)
            return a
        return sorted(a + b)

    stack: list[tuple[int, list[int]]] = []
    shared = [*common_prefixes(words, order)[1:], 0]
    for place, depth in zip(order, shared):
        node = [place]
        while stack and stack[-1][0] > depth:
            node = merge(*stack.pop(), node)
        if depth < _SHARED:
            continue
        if stack and stack[-1][0] == depth:
            node = merge(*stack.pop(), node)
        stack.append((depth, node))
    return runs


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as lists of words, by start and then period."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    ids = pa.array(chain.from_iterable(texts), pa.large_binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), lengths)
    first = np.cumsum(lengths) - lengths
    ranges = suspects(ids, text)
    if not ranges:
        return found
    sizes = np.array([b - a for a, b in ranges])
    ends = np.cumsum(sizes)
    chosen = np.concatenate([ids[a:b] for a, b in ranges])
    order = sorted_suffixes(chosen, np.repeat(np.arange(len(ranges)), sizes), np.repeat(ends, sizes)).tolist()
    for (a, b), end in zip(ranges, ends.tolist()):
        shift, k = end - (b - a), int(text[a])
        before = int(ids[a - 1]) if a > first[k] else -1
        own = maximal_pair_runs(ids[a:b].tolist(), [place - shift for place in order[shift:end]], before)
        found[k] += [(a - int(first[k]) + start, length, period) for start, length, period in own]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run cut down to its first period."""
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [w for w, n in zip(words, np.cumsum(dropped).tolist()) if not n]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, its runs (start, length, period; by start, then period) and its text without their repeats.

    Words are separated by spaces and the control characters 0x09 to 0x0D, and compared as they are written. Null
    and empty texts have no words. Repeated rows stay rows of their own; other columns are ignored. Documents
    are read in blocks, so that memory is bounded by a block or the longest text.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

        def rows(keys: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
            found = find_runs(texts)
            flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
            values = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(schema))
            borders = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            collapsed = pa.array([collapse(t, r) for t, r in zip(texts, found)], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(borders, values), collapsed], ["doc_id", "runs", "collapsed"])

        for batch in batches:
            texts, first, size = [], 0, 0
            for k, value in enumerate(batch.column(1)):
                texts.append((value.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= _BLOCK_WORDS:
                    yield rows(batch.column(0).slice(first, len(texts)), texts)
                    texts, first, size = [], k + 1, 0
            if texts:
                yield rows(batch.column(0).slice(first, len(texts)), texts)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with the most periods (ties: the earliest, then the shortest period), and digests of all runs and of the collapsed text."""
    most = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN CAST(sign(b.length * a.period - a.length * b.period) AS INT)
        WHEN a.start <> b.start THEN CAST(sign(a.start - b.start) AS INT)
        ELSE CAST(sign(a.period - b.period) AS INT) END)""")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = periodic_runs(docs).withColumn("top", F.get(most, F.lit(0)))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
