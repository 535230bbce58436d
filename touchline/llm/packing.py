"""Order-preserving packing of token streams into fixed windows.

Documents keep their order. Each window is cut where a document or a sentence ends, and a dynamic
program over these boundaries minimises padding plus a penalty for every document that a cut divides.
As the cost of a window separates into its two ends, the best start for each end comes from a monotone
queue in constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import words
from touchline.session import ship_package

WINDOW = 2048
END_ID = 1
SENTENCE_CUT = 8
FORCED_CUT = 16
#: A run of this many ids without a sentence end may also be cut at every multiple of it.
LONG_RUN = 64
_CACHED_WORDS = 1 << 20
_SENTENCE_ENDS = np.zeros(256, bool)
_SENTENCE_ENDS[list(b".!?")] = True
_MARKS, _LETTERS = np.zeros(256, bool), np.zeros(256, bool)
_MARKS[list(b",.;:!?")] = True
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


class WordTokens:
    """Token ids by whole words, each distinct word encoded once.

    Only for tokenizers that drop white space and ignore the case of A to Z, so that the ids of a text
    are those of its words. The store of known words is emptied when it is full.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only take memory
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.known, self.index = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for words not yet known.

        Words of letters alone end in exactly one word-end token, so many are encoded as one text and
        told apart by these; where the ends do not add up, and for all other words, each is encoded alone.
        """
        text = data.tobytes()
        fresh = [text[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        found: list[list[int]] = [[]] * len(fresh)
        plain = [k for k, word in enumerate(fresh) if word.isalpha()]
        groups = [plain[k : k + 256] for k in range(0, len(plain), 256)]
        alone = [k for k, word in enumerate(fresh) if not word.isalpha()]
        for group, e in zip(groups, self.tokenizer.encode_batch([" ".join(fresh[k] for k in g) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, np.int64)
            stops = np.flatnonzero(self.word_end[ids]) + 1
            if len(stops) != len(group):
                alone.extend(group)
                continue
            ids, begin = ids.tolist(), 0
            for k, stop in zip(group, stops.tolist()):
                found[k] = ids[begin:stop]
                begin = stop
        for k, e in zip(alone, self.tokenizer.encode_batch([fresh[k] for k in alone], add_special_tokens=False)):
            found[k] = e.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum())), lengths

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each word.

        Words that hold a special token, whose case matters, are encoded alone and not remembered.
        """
        text, marked = data.tobytes(), set()
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                marked.add(int(np.searchsorted(starts, at, "right")) - 1)
                at = text.find(token, at + len(token))
        if not marked:
            return self._encode(data, starts, ends)
        place = np.array(sorted(marked))
        self.tokenizer.encode_special_tokens = False
        special = [self.tokenizer.encode(text[starts[k] : ends[k]].decode("utf-8", "replace"), add_special_tokens=False).ids for k in place]
        self.tokenizer.encode_special_tokens = True
        plain = np.ones(len(starts), bool)
        plain[place] = False
        lengths = np.zeros(len(starts), np.int64)
        known, lengths[plain] = self._encode(data, starts[plain], ends[plain])
        lengths[place] = [len(x) for x in special]
        ids, own = np.zeros(lengths.sum(), np.uint32), np.repeat(plain, lengths)
        ids[own], ids[~own] = known, np.concatenate(special)
        return ids, lengths

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A mark after a letter is a token of its own: without it, more words are known already.
        last = np.maximum(ends - 1, starts)
        marked = _MARKS[data[last]] & (last > starts) & _LETTERS[data[last - 1]] if len(starts) else np.zeros(0, bool)
        if marked.any():
            place = np.flatnonzero(marked)
            ids, lengths = self._encode(data, np.insert(starts, place + 1, last[place]), np.insert(np.where(marked, last, ends), place + 1, ends[place]))
            return ids, np.add.reduceat(lengths, np.arange(len(starts)) + np.cumsum(marked) - marked)
        hashes, first, inverse = np.unique(words.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > _CACHED_WORDS:
            self._clear()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            ids, lengths = self._encode_new(data, starts[first[new]], ends[first[new]])
            index = np.arange(len(lengths)) + len(self.offsets) - 1
            self.ids = np.concatenate([self.ids, ids])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
            self.known = np.insert(self.known, at[new], hashes[new])
            self.index = np.insert(self.index, at[new], index)
            at = np.searchsorted(self.known, hashes)
        word = self.index[at][inverse]
        lengths = self.offsets[word + 1] - self.offsets[word]
        shift = np.repeat(self.offsets[word] - (np.cumsum(lengths) - lengths), lengths)
        return self.ids[shift + np.arange(len(shift))], lengths


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The tokenizer of this Python worker, loaded once for all tasks that it runs: memory of discarded ones is not given back."""
    return WordTokens(tokenizer_json)


def best_cuts(ends: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cuts of a stream of ``ends[-1]`` tokens at some of the sorted boundaries ``ends``; the rest after the last cut fits one window.

    The sum of padding and penalties of all windows but that open rest is least. Neighbouring
    boundaries, and the first one and 0, are at most ``window`` apart.
    """
    at = [0, *ends.tolist()]
    penalty = [0, *penalties.tolist()]
    cost, back = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, boundary), rising
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        value, back[j] = queue[0]
        cost[j] = value + window - here + penalty[j]
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    j = len(at) - 1
    start = j
    best = None
    while start >= 0 and at[start] >= at[-1] - window:
        if best is None or cost[start] < best:
            best, j = cost[start], start
        start -= 1
    cuts = []
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _boundaries(lengths: np.ndarray, sentence: np.ndarray, doc_ends: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, with penalties; runs longer than ``run`` ids are cut evenly."""
    stops = np.cumsum(lengths)[sentence]
    at = np.union1d(stops, doc_ends)
    at = at[at > 0]
    penalty = np.where(np.isin(at, doc_ends), 0, SENTENCE_CUT)
    gaps = np.diff(at, prepend=0)
    forced = [np.arange(e - g + run, e, run) for e, g in zip(at[gaps > run], gaps[gaps > run])]
    if forced:
        extra = np.concatenate(forced)
        order = np.argsort(np.concatenate([at, extra]), kind="stable")
        at, penalty = np.concatenate([at, extra])[order], np.concatenate([penalty, np.full(len(extra), FORCED_CUT)])[order]
    return at, penalty


def pack(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (unsigned 32-bit, little-endian), doc_tokens, sequence_id, offset.

    ``start`` is the piece's place among its document's ids, which end with ``end_id``; ``offset`` its
    place in the sequence. Null and empty texts are documents of one id. Each partition of ``docs`` is
    packed as a stream of its own, in memory bounded by a block of texts or the longest one; only its
    last sequence can be short, and is split at powers of two, which need no padding, where that costs
    less than padding it. Equal rows stay rows of their own, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(shared.value)
        sequence = TaskContext.get().partitionId() << 33
        # The open rest of the stream: ids, and per document its key, length, and where its first id here lies in it.
        ids, keys, sizes, skipped, doc_at = np.zeros(0, np.uint32), pa.array([], pa.int64()), *(np.zeros(0, np.int64) for _ in range(3))
        ends, penalties = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def pieces(cuts: np.ndarray) -> pa.RecordBatch:
            """The pieces up to the last cut."""
            nonlocal sequence
            begin = np.union1d(np.concatenate([[0], cuts[:-1]]), doc_at[doc_at < cuts[-1]])
            length = np.diff(begin, append=cuts[-1])
            doc = np.searchsorted(doc_at, begin, "right") - 1
            number = np.searchsorted(cuts, begin, "right")
            offset = begin - np.concatenate([[0], cuts])[number]
            raw = ids[: cuts[-1]].astype("<u4").tobytes()
            own = pa.array([raw[4 * b : 4 * (b + n)] for b, n in zip(begin.tolist(), length.tolist())], pa.binary())
            start = begin - doc_at[doc] + skipped[doc]
            columns = [keys.take(pa.array(doc)), start, length, own, sizes[doc], number + sequence, offset]
            sequence += len(cuts)
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

        for batch in batches:
            for first, _, data, offsets in words.column_blocks(batch.column(1)):
                starts, stops, counts = words.word_spans(data, offsets)
                new, lengths = tokens.encode(data, starts, stops)
                last_word = np.cumsum(counts)
                before = np.concatenate([[0], np.cumsum(lengths)])
                own = before[last_word] - before[last_word - counts]
                new = np.insert(new, before[last_word], end_id)
                size = own + 1
                doc_ends = np.cumsum(size)
                sentence = _SENTENCE_ENDS[data[stops - 1]] if len(stops) else np.zeros(0, bool)
                # Words lie in the stream after the end ids of all earlier documents.
                row = np.repeat(np.arange(len(counts)), counts)
                places = np.cumsum(lengths) + row
                closing = np.zeros(len(places), bool)
                closing[(last_word - 1)[counts > 0]] = True
                at, penalty = _boundaries(np.diff(places, prepend=0), sentence & ~closing, doc_ends, min(LONG_RUN, window))
                shift = len(ids)
                keys = pa.concat_arrays([keys, batch.column(0).slice(first, len(counts))])
                doc_at = np.concatenate([doc_at, doc_ends - size + shift])
                sizes, skipped = np.concatenate([sizes, size]), np.concatenate([skipped, np.zeros(len(size), np.int64)])
                ids = np.concatenate([ids, new.astype(np.uint32)])
                ends, penalties = np.concatenate([ends, at + shift]), np.concatenate([penalties, penalty])
                cuts = np.array(best_cuts(ends, penalties, window), np.int64)
                if not len(cuts):
                    continue
                yield pieces(cuts)
                done = cuts[-1]
                keep = max(int(np.searchsorted(doc_at, done, "right")) - 1, 0) if done < len(ids) else len(doc_at)
                keys, sizes, skipped, doc_at = keys.slice(keep), sizes[keep:], skipped[keep:], doc_at[keep:] - done
                skipped, doc_at = skipped + np.maximum(-doc_at, 0), np.maximum(doc_at, 0)
                ids = ids[done:]
                later = ends > done
                ends, penalties = ends[later] - done, penalties[later]
        if len(ids):
            cuts, done = [], 0
            while done < len(ids):
                rest = len(ids) - done
                whole = 1 << rest.bit_length() - 1
                split = whole <= window and window - rest > SENTENCE_CUT * rest.bit_count()
                done += whole if split else rest
                cuts.append(done)
            yield pieces(np.array(cuts, np.int64))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack with the tokenizer file ``tokenizer``, by default word_bpe_49k.json in the folder TOKENIZER_DIR names.

    Pieces carry the CRC-32 of their ids instead of the ids.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = pack(docs, f.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
