"""Alignment of two tokenizers' ids over a corpus.

A byte-level BPE (A) and a piece model with byte fallback (B) cut the same text differently. Byte offsets
where tokens of both end cut it into groups, and every A token of a group is linked with every B token of
it. The number of documents that hold an id pair linked tells how well the two ids match.

Ids whose tokens have the same bytes are paired ahead of time. Their links, which are most of all, are
counted in vectors as long as the vocabulary; only the other pairs are shuffled. No token of either model
runs from a word into the white space after it, so texts are aligned word by word, each distinct word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace

#: So many of the most frequent pairs are sent to all tasks; rarer ones are joined.
FREQUENT_PAIRS = 1 << 20
_CACHED_WORDS = 1 << 17
_JOINED_WORDS = 256
_BLOCK_CHARS = 1 << 18
_PENDING_PAIRS = 1 << 22
_SPACE = "▁"
#: White space that the next word's leading space or line break would continue, and white space at the end.
_RUN_ON = re.compile(r"\s[ \n]|\s\Z")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and for each A id the B id of the same bytes (or -1)."""

    def __init__(self, byte_bpe_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only take memory
        self.a = Tokenizer.from_str(byte_bpe_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(re.search(rf"[^{_SPACE}]{_SPACE}|[^\n]\n", p) for p in pieces):
            raise ValueError("pieces that run from a word into white space are not supported")
        characters = _byte_characters()
        special = {k for k, t in self.a.get_added_tokens_decoder().items() if t.special}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            self.bytes_a[k] = token.encode() if k in special else bytes(characters[c] for c in token)
        # A control piece gets a byte that no text holds.
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else b"\xff" if self.b.is_control(k) or self.b.is_unknown(k) else p.replace(_SPACE, " ").encode()
            for k, p in enumerate(pieces)
        ]
        by_bytes = {p: k for k, p in reversed(list(enumerate(self.bytes_b))) if self.b.is_byte(k)}
        by_bytes |= {p: k for k, p in reversed(list(enumerate(self.bytes_b))) if not self.b.is_byte(k)}
        self.same = np.array([by_bytes.get(p, -1) for p in self.bytes_a], np.int64)
        self.length_a, self.length_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.bytes_a, self.bytes_b))
        self.names = np.array([f"{k}{mark}" for k in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in (",", "|", ";", "")], object)


def words_with_space(text: str) -> list[str]:
    """The text after one more space, cut before white space that follows a word.

    A part that begins with a space or a line break stands for itself, any other one for itself after a space.
    """
    parts = text.replace("\n", " \n").split(" ")
    if not _RUN_ON.search(" " + text):
        return parts
    joined, run = [], ""
    for part in parts:
        if not run and part and not part[-1].isspace():
            joined.append(part)
            continue
        run += part if part[:1] == "\n" else " " + part
        if not run[-1].isspace():
            joined.append(run)
            run = ""
    return [*joined, run] if run else joined


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class WordAlignments:
    """Groups and links of every word met so far; emptied between blocks of texts when it is full."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes, self.links, self.link_at = np.zeros((0, 5), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet. ``sizes`` tells whether the bytes fit, and counts A ids, B ids, groups and links."""
        texts = {w: w if w[:1] in (" ", "\n") and w else " " + w for w in words}
        # Words can be encoded together, as no token runs from one into the next; white space at an end would run on.
        open_ended = [w for w, t in texts.items() if t[-1].isspace()]
        words = [w for w, t in texts.items() if not t[-1].isspace()]
        batches = ["".join([texts[w] for w in words[k : k + _JOINED_WORDS]]) for k in range(0, len(words), _JOINED_WORDS)]
        words += open_ended
        found = self.pair.a.encode_batch_fast(batches + [texts[w] for w in open_ended], add_special_tokens=False)
        ids_a = np.fromiter(chain.from_iterable(e.ids for e in found), np.int64)
        found = [ids[1:] for ids in self.pair.b.encode(["x" + texts[w] for w in words], num_threads=1)]
        ids_b, n_b = np.fromiter(chain.from_iterable(found), np.int64), np.fromiter(map(len, found), np.int64, len(found))
        raw = [texts[w].encode() for w in words]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        n_a = np.diff(np.searchsorted(np.cumsum(self.pair.length_a[ids_a]), np.cumsum(length), "right"), prepend=0)
        fits = np.diff(np.concatenate([[0], np.cumsum(self.pair.length_b[ids_b])])[np.cumsum(n_b)], prepend=0) == length
        if b"".join(map(self.pair.bytes_b.__getitem__, ids_b.tolist())) != b"".join(raw):
            fits &= np.array([b"".join(map(self.pair.bytes_b.__getitem__, ids)) == r for ids, r in zip(found, raw)])
        ids_a, ids_b, n_a, n_b = ids_a[np.repeat(fits, n_a)], ids_b[np.repeat(fits, n_b)], n_a * fits, n_b * fits

        ends_a, ends_b = np.cumsum(self.pair.length_a[ids_a]), np.cumsum(self.pair.length_b[ids_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, cuts) + 1, np.searchsorted(ends_b, cuts) + 1
        in_a, in_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        # Each A token meets all B tokens of its group.
        partners = np.repeat(in_b, in_a)
        links = np.repeat(ids_a, partners) * len(self.pair.bytes_b) + ids_b[_ranges(np.repeat(last_b - in_b, in_a), partners)]
        borders = np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)]), "right")
        n_links = np.diff(np.concatenate([[0], np.cumsum(in_a * in_b)])[borders])

        # Names of all ids in the order of the groups, each with the mark that follows it.
        mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        mark_a[last_a - 1], mark_b[last_b - 1] = 1, 2
        mark_b[np.cumsum(n_b)[n_b > 0] - 1] = 3
        codes = np.zeros(len(ids_a) + len(ids_b), np.int64)
        codes[np.arange(len(ids_a)) + np.repeat(last_b - in_b, in_a)] = ids_a * 4 + mark_a
        codes[np.arange(len(ids_b)) + np.repeat(last_a, in_b)] = ids_b * 4 + mark_b
        names, ends = self.pair.names[codes].tolist(), [0, *np.cumsum(n_a + n_b).tolist()]
        self.index |= zip(words, range(len(self.groups), len(self.groups) + len(words)))
        self.groups += ["".join(names[i:j]) for i, j in zip(ends, ends[1:])]
        self.sizes = np.concatenate([self.sizes, np.stack([fits, n_a, n_b, np.diff(borders), n_links], axis=1)])
        self.links = np.concatenate([self.links, links])
        self.link_at = np.concatenate([self.link_at, self.link_at[-1] + np.cumsum(n_links)])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its sizes and groups; then text number, code and number of every distinct linked pair."""
        parts = [words_with_space(t) if t else [] for t in texts]
        fresh = set().union(*parts).difference(self.index)
        if fresh:
            self.learn(list(fresh))
        numbers = list(map(self.index.__getitem__, chain.from_iterable(parts)))
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        names = list(map(self.groups.__getitem__, numbers))
        number, text = np.array(numbers, np.int64), np.repeat(np.arange(len(parts)), np.diff(ends, prepend=0))
        fits = np.ones(len(parts), bool)
        fits[text[self.sizes[number, 0] == 0]] = False
        groups = [";".join(names[i:j]) if ok else "" for i, j, ok in zip([0, *ends.tolist()], ends.tolist(), fits.tolist())]
        number, text = number[fits[text]], text[fits[text]]
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.sizes[number, 1:], axis=0)])
        borders = np.searchsorted(text, np.arange(len(parts) + 1))
        n = self.sizes[number, 4]
        width = len(self.pair.bytes_a) * len(self.pair.bytes_b)
        found, times = np.unique(np.repeat(text, n) * width + self.links[_ranges(self.link_at[number], n)], return_counts=True)
        if len(self.index) > _CACHED_WORDS:
            self.clear()
        return np.diff(sums[borders], axis=0), groups, found // width, found % width, times


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and end row of consecutive blocks of about ``_BLOCK_CHARS`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _BLOCK_CHARS)) + 1
        yield first, min(end, len(texts))
        first = end


def _lists(row: np.ndarray, rows: int, *values: np.ndarray) -> list[pa.ListArray]:
    """List columns of ``rows`` rows from values sorted by row."""
    borders = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(borders, pa.array(v.astype(np.int32))) for v in values]


def align(docs: DataFrame, byte_bpe_json: str, piece_model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: a row number, doc_id, n_a, n_b, n_groups, n_links, groups and its distinct linked pairs (a, b, times).

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that either
    tokenizer does not give back byte by byte, have no tokens. Memory is bounded by a block of texts or the longest one.
    """
    sent = docs.sparkSession.sparkContext.broadcast((byte_bpe_json, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordAlignments(TokenizerPair(*sent.value))
        for batch in batches:
            texts = batch.column(2)
            for first, end in _blocks(texts):
                sizes, groups, row, code, times = words.align(texts.slice(first, end - first).to_pylist())
                ids = divmod(code, len(words.pair.bytes_b))
                columns = [*(batch.column(k).slice(first, end - first) for k in (0, 1)), *map(pa.array, sizes.T), pa.array(groups), *_lists(row, end - first, *ids, times)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text))
    return rows.mapInArrow(run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<int>")


def pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """(a, b, n): in how many documents each id pair is linked.

    Pairs of equal bytes are counted in one vector a task, others in sorted arrays that are sent on when they are full.
    """
    sent = aligned.sparkSession.sparkContext.broadcast(same)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(sent.value), np.int64)
        codes, counts, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(n)], ["a", "b", "n"])

        def merge() -> None:
            nonlocal codes, counts
            merged, place = np.unique(np.concatenate([codes, *waiting]), return_inverse=True)
            total = np.bincount(place[len(codes) :], minlength=len(merged))
            total[place[: len(codes)]] += counts
            codes, counts = merged, total
            waiting.clear()

        for batch in batches:
            a, b = (batch.column(k).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            equal = sent.value[a] == b
            vector += np.bincount(a[equal], minlength=len(vector))
            waiting.append((a << 32 | b)[~equal])
            if sum(map(len, waiting)) > _PENDING_PAIRS:
                merge()
                if len(codes) > _PENDING_PAIRS:
                    yield rows(codes >> 32, codes & 0xFFFFFFFF, counts)
                    codes, counts = codes[:0], counts[:0]
        merge()
        yield rows(codes >> 32, codes & 0xFFFFFFFF, counts)
        a = np.flatnonzero(vector)
        yield rows(a, sent.value[a], vector[a])

    return aligned.select("a", "b").mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` without its pairs, but with n_best and count_sum.

    ``n_best`` counts a document's links whose pair no other pair of the same A id exceeds; ``count_sum`` adds up
    the documents of all its links. Tasks look up the most frequent pairs, ``frequent`` at most, in a table of
    their own; a document's other pairs are joined with ``counts``.
    """
    spark = aligned.sparkSession
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # as many rows as A has ids
    ranked = counts.join(F.broadcast(highest), "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))
    bits = F.length(F.bin("n"))
    least, total = 65, 0
    for level, pairs in sorted(counts.groupBy(bits).count().collect(), reverse=True):
        total += pairs
        if total > frequent:
            break
        least = level
    known = ranked.where(bits >= least).toArrow()
    code = known["a"].to_numpy().astype(np.int64) << 32 | known["b"].to_numpy()
    order = np.argsort(code)
    sent = spark.sparkContext.broadcast((code[order], known["n"].to_numpy()[order], known["best"].to_numpy()[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n, best = sent.value
        for batch in batches:
            lists = [batch.column(k) for k in (-3, -2, -1)]
            row = np.repeat(np.arange(len(batch)), lists[0].value_lengths().to_numpy(zero_copy_only=False))
            a, b, times = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in lists)
            code = a << 32 | b
            at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            found = codes[at] == code if len(codes) else np.zeros(len(code), bool)
            sums = np.zeros((len(code) + 1, 2), np.int64)
            if len(codes):
                np.cumsum(np.stack([found * best[at] * times, found * n[at] * times], axis=1), axis=0, out=sums[1:])
            sums = np.diff(sums[np.searchsorted(row, np.arange(len(batch) + 1))], axis=0)
            rest = _lists(row[~found], len(batch), a[~found], b[~found], times[~found])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *map(pa.array, sums.T), *rest], [*batch.schema.names[:-3], "n_best", "count_sum", "a", "b", "times"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema.fields[:-3])
    scored = Workspace(spark, "link_scores").store(aligned.mapInArrow(run, f"{fields}, n_best long, count_sum long, a array<int>, b array<int>, times array<int>"))
    rare = scored.select("row", F.inline(F.arrays_zip("a", "b", "times"))).join(ranked, ["a", "b"])
    rare = rare.groupBy("row").agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum"))
    total = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))]
    return scored.join(rare, "row", "left").select(*aligned.columns[1:-3], *total)


def align_documents(docs: DataFrame, byte_bpe: str | None = None, pieces: str | None = None, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Align with the tokenizer files given, by default byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR names.

    One row per document: doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (hash of the groups, empty without
    tokens), n_best and count_sum. Repeated rows count as documents of their own; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "alignment")
    with open(byte_bpe or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_bpe_json = f.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    aligned = align(docs, byte_bpe_json, piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = work.store(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
    counts = work.store(pair_counts(aligned, TokenizerPair(byte_bpe_json, piece_model).same))
    return score_links(aligned, counts, frequent)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer line up on every document."""
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
