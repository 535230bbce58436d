"""Benchmark decontamination by latent semantic retrieval.

Passages of words become TF-IDF vectors in hashed dimensions. A randomised singular value
decomposition of the passages of all texts and of the benchmark gives a latent space: Spark multiplies all
passages with a narrow random basis, and once more with the result. Every passage of every text is compared there with every benchmark item by
cosine. Complete copies are also looked up by a run of the item's rarest words, so they are candidates
wherever they begin and whatever surrounds them. Each candidate is then checked on its words: the longest common subsequence must cover most of the item,
and the words that carry its answer must be present. Edited and re-ordered copies pass these checks;
texts that only share common words do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import words
from touchline.llm.jaccard_join import shingle_counts
from touchline.session import ship_package

DIMENSIONS = 1 << 12
LATENT = 128
OVERSAMPLED = 16
PRODUCT_ROWS = 64
COUNTERS = 1 << 20
HALF_PASSAGE = 16
BLOCK_BYTES = 1 << 19
ITEMS_PER_SCAN = 20_000
LEAST_COSINE = 0.35
LEAST_COMMON = 0.6
SHORT_ITEM = 8
#: Entries of the table of cosines that a task holds at once.
COSINES = 1 << 21
#: Half passages that a task gathers before it adds up their products by dimension.
PASSAGES_SUMMED = 1 << 14
#: Half passages whose words' rows of the latent space are held at once, so that they stay in the processor's cache.
PASSAGES_AT_ONCE = 1 << 7
RUN_WORDS = 4
RUN_SLOTS_BITS = 20


@dataclass
class Items:
    """A bounded block of benchmark items with their words, answer words and latent vectors.

    ``runs`` holds, by number of words and code, the items that a run of words stands for and its place in them.
    ``answer_words`` are the sorted answer words of all items; ``answers`` holds every item's places in them,
    ``answer_ends`` where each item's places end.
    """

    ids: list[int]
    words: list[np.ndarray]
    vectors: np.ndarray
    runs: dict[int, dict[int, list[tuple[int, int]]]]
    answer_words: np.ndarray
    answers: np.ndarray
    answer_ends: np.ndarray


def _idf(counts: np.ndarray) -> np.ndarray:
    """Weight of a word by its counter, steep enough that common words do not span the latent space."""
    return (1 / np.sqrt(1 + counts / max(counts.sum() * 1e-6, 1))).astype(np.float32)


def _weights(hashes: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and signed weight of each word."""
    weight = idf[(hashes >> np.uint64(64 - len(idf).bit_length() + 1)).astype(np.int64)]
    return (hashes & np.uint64(DIMENSIONS - 1)).astype(np.int64), np.where(hashes & np.uint64(1 << 40), weight, -weight)


def _half_passages(rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of every run of ``HALF_PASSAGE`` words."""
    counts = np.bincount(rows, minlength=n_rows)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.flatnonzero(at % HALF_PASSAGE == 0)
    return start, rows[start]


def _half_vectors(hashes: np.ndarray, start: np.ndarray, idf: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Latent vectors of half passages: the weights of their words times the words' rows of ``space``."""
    slot, weight = _weights(hashes, idf)
    place = np.arange(HALF_PASSAGE)
    at = np.minimum(start[:, None] + place, len(hashes) - 1)
    weight = np.where(np.diff(start, append=len(hashes))[:, None] > place, weight[at], 0).astype(np.float32)
    slot = slot[at]
    total = np.empty((len(start), space.shape[1]), np.float32)
    for k in range(0, len(start), PASSAGES_AT_ONCE):
        own = slice(k, k + PASSAGES_AT_ONCE)
        total[own] = np.matmul(weight[own, None], space.take(slot[own], axis=0))[:, 0]
    return total


def _add_products(total: np.ndarray, rows: np.ndarray, hashes: np.ndarray, n_rows: int, idf: np.ndarray, basis: np.ndarray) -> None:
    """Add x x' basis for every half passage x, scaled to length one."""
    start, _ = _half_passages(rows, n_rows)
    passage = np.repeat(np.arange(len(start), dtype=np.int32), np.diff(start, append=len(rows)))
    slot, weight = _weights(hashes, idf)
    plain = np.bincount(passage, weight * weight, len(start))
    order = np.argsort(slot.astype(np.uint16), kind="stable")
    slot, passage, weight = slot[order], passage[order], weight[order]
    # Words of a half passage that share a dimension now stand side by side and count as one.
    first = np.flatnonzero((np.diff(slot, prepend=-1) != 0) | (np.diff(passage, prepend=-1) != 0))
    slot, passage, weight = slot[first], passage[first], np.add.reduceat(weight, first)
    square = np.bincount(passage, weight * weight, len(start))
    vectors = _half_vectors(hashes, start, idf, basis)
    vectors *= np.where(square > 1e-6 * plain, 1 / np.maximum(square, 1e-12), 0).astype(np.float32)[:, None]
    begin = np.flatnonzero(np.diff(slot, prepend=-1))
    for k, at, end in zip(slot[begin].tolist(), begin.tolist(), [*begin[1:].tolist(), len(slot)]):
        total[k] += weight[at:end] @ vectors.take(passage[at:end], axis=0)


def _gathered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Row and hash of every word of the first column, and the number of rows, for about ``PASSAGES_SUMMED`` half passages at a time."""
    rows, hashes, n_rows, n_words = [], [], 0, 0
    for batch in batches:
        for _, _, data, offsets in words.column_blocks(batch.column(0), BLOCK_BYTES):
            row, own = words.shingle_hashes(data, offsets, 1)
            rows.append(row + n_rows)
            hashes.append(own)
            n_rows, n_words = n_rows + len(offsets) - 1, n_words + len(own)
            if n_rows + n_words // HALF_PASSAGE >= PASSAGES_SUMMED:
                yield np.concatenate(rows), np.concatenate(hashes), n_rows
                rows, hashes, n_rows, n_words = [], [], 0, 0
    if n_words:
        yield np.concatenate(rows), np.concatenate(hashes), n_rows


def passage_products(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The Gram matrix of the TF-IDF half passages of all texts (one column), times ``basis``.

    The matrix itself is never formed. Every task sends sums of the size of ``basis``; Spark adds these up by rows.
    """
    shared = texts.sparkSession.sparkContext.broadcast((idf, basis.astype(np.float32)))
    schema, names = "part int, sums binary", ["part", "sums"]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, basis = shared.value
        total = np.zeros(basis.shape)
        for rows, hashes, n_rows in _gathered_words(batches):
            if len(rows):
                _add_products(total, rows, hashes, n_rows, idf, basis)
        if total.any():
            parts = [total[k : k + PRODUCT_ROWS].astype(np.float32).tobytes() for k in range(0, DIMENSIONS, PRODUCT_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(float)
        for k, part in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], names)

    result = np.zeros(basis.shape)
    for row in texts.mapInArrow(multiply, schema).repartition("part").mapInArrow(add, schema).toLocalIterator():
        result[row.part * PRODUCT_ROWS : (row.part + 1) * PRODUCT_ROWS] = np.frombuffer(row.sums).reshape(PRODUCT_ROWS, -1)
    shared.destroy()
    return result


def latent_space(texts: DataFrame, idf: np.ndarray, scans: int = 2, seed: int = 0) -> np.ndarray:
    """``DIMENSIONS`` x ``LATENT`` leading right singular vectors of the passages of all texts, by ``scans`` scans of them."""
    basis = np.random.default_rng(seed).normal(size=(DIMENSIONS, LATENT + OVERSAMPLED))
    for _ in range(scans):
        basis = np.linalg.svd(passage_products(texts, idf, np.linalg.qr(basis)[0]), full_matrices=False)[0]
    return basis[:, :LATENT].astype(np.float32)


def _run_codes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One number for every run of ``width`` words."""
    n = max(len(hashes) - width + 1, 0)
    code = np.zeros(n, np.uint64)
    for k in range(width):
        code = words.mix(code + hashes[k : k + n])
    return code


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-6)[:, None]


def read_items(benchmark: pa.Table, idf: np.ndarray, space: np.ndarray) -> Items:
    """Items of a table (item_id, text, answer). Without an answer, the item's rarest quarter of words stands for it.

    Null and blank items are left out.
    """
    found = Items([], [], np.zeros((0, space.shape[1]), np.float32), {}, *(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64)))
    vectors, answers = [], []
    hashed = lambda text: words.shingle_hashes(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]), 1)[1]
    for key, text, answer in zip(*(benchmark[c].to_pylist() for c in ("item_id", "text", "answer"))):
        own = hashed(text or "")
        if not len(own) or key is None:
            continue
        slot, weight = _weights(own, idf)
        found.ids.append(key)
        found.words.append(own)
        stated = hashed(answer or "")
        answers.append(np.unique(stated if len(stated) else own[np.argsort(-abs(weight), kind="stable")[: max(len(own) // 4, 1)]]))
        vectors.append(weight @ space[slot])
        width = min(len(own), RUN_WORDS)
        rarest = int(np.argmax(np.convolve(abs(weight), np.ones(width), "valid")))
        found.runs.setdefault(width, {}).setdefault(int(_run_codes(own, width)[rarest]), []).append((len(found.ids) - 1, rarest))
    if vectors:
        found.vectors = _unit(np.array(vectors, np.float32))
        found.answer_words, found.answers = np.unique(np.concatenate(answers), return_inverse=True)
        found.answer_ends = np.cumsum([len(a) for a in answers])
    return found


def _marked(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of all hashes that may be among ``known``, by a table of their leading bits."""
    shift = np.uint64(64 - RUN_SLOTS_BITS)
    taken = np.zeros(1 << RUN_SLOTS_BITS, bool)
    taken[known >> shift] = True
    return np.flatnonzero(taken[hashes >> shift])


def answer_places(items: Items, hashes: np.ndarray) -> np.ndarray:
    """Sorted codes of all answer words in a block: the answer word's number times the block's length + 1, plus its place."""
    at = _marked(items.answer_words, hashes)
    word = np.minimum(np.searchsorted(items.answer_words, hashes[at]), len(items.answer_words) - 1)
    hit = items.answer_words[word] == hashes[at]
    return np.sort(word[hit] * (len(hashes) + 1) + at[hit])


def answered(items: Items, places: np.ndarray, n_words: int, q: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For every candidate, whether half of the answer words of item ``q`` stand between the words ``low`` and ``high``."""
    sizes = np.diff(items.answer_ends, prepend=0)[q]
    own = np.repeat(np.arange(len(q)), sizes)
    last = np.cumsum(sizes)
    code = items.answers[np.arange(len(own)) + np.repeat(items.answer_ends[q] - last, sizes)] * (n_words + 1)
    present = np.searchsorted(places, code + high[own]) > np.searchsorted(places, code + low[own])
    return 2 * np.bincount(own, present, len(q)) >= sizes


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in passage.tolist():
        if hit := places.get(word, 0):
            both = row & hit
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


def complete_copies(items: Items, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First word and item of every place where all words of an item stand in order."""
    for width, runs in items.runs.items():
        codes = _run_codes(hashes, width)
        at = _marked(np.array(list(runs), np.uint64), codes)
        for place, code in zip(at.tolist(), codes[at].tolist()):
            for q, offset in runs.get(code, ()):
                begin = place - offset
                if begin >= 0 and np.array_equal(hashes[begin : begin + len(items.words[q])], items.words[q]):
                    yield begin, q


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", answer: str | None = None) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, cosine, common, first_word, last_word.

    ``cosine`` is 1 for a complete copy that only the look-up by words found.
    ``common`` is the share of the item's words in the longest common subsequence with the passage
    from ``first_word`` to ``last_word``. At least ``LEAST_COMMON`` is needed, and all of an item under
    ``SHORT_ITEM`` words, along with half of the answer's words. Null and empty texts hold nothing.
    Repeated rows are found each; a null document id is reported as null. An empty table on either
    side gives an empty result. A large benchmark is searched in blocks of ``ITEMS_PER_SCAN``.
    """
    ship_package(docs.sparkSession)
    # Words are hashed without regard to the case of A-Z only; lower() folds all other letters.
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.lower(text).alias("text"))
    counts = shingle_counts(rows, "text", 1, COUNTERS)
    idf = _idf(counts)
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.lower(item_text).alias("text"), F.lower(F.col(answer) if answer else F.lit(None).cast("string")).alias("answer"))
    n_items = items.count()
    space = latent_space(rows.select("text").unionByName(items.select("text")), idf)
    scans = max(-(-n_items // ITEMS_PER_SCAN), 1)
    found = [_search(rows, read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == k).toArrow(), idf, space), idf, space) for k in range(scans)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search(rows: DataFrame, items: Items, idf: np.ndarray, space: np.ndarray) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((items, idf, space))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, idf, space = shared.value
        for batch in batches:
            best: dict[tuple[int, int], tuple] = {}
            for first, _, data, offsets in words.column_blocks(batch.column(1), BLOCK_BYTES) if items.ids else ():
                row, hashes = words.shingle_hashes(data, offsets, 1)
                if not len(row):
                    continue
                ends = np.searchsorted(row, np.arange(len(offsets)))
                start, owner = _half_passages(row, len(offsets) - 1)
                half = _half_vectors(hashes, start, idf, space)
                whole = half.copy()
                joined = owner[1:] == owner[:-1]
                whole[:-1][joined] += half[1:][joined]
                # Short items fill half a passage better than a whole one.
                whole, start, owner = np.concatenate([whole, half]), np.tile(start, 2), np.tile(owner, 2)

                places = answer_places(items, hashes)
                lengths = np.array([len(w) for w in items.words])

                def check(doc: np.ndarray, q: np.ndarray, begin: np.ndarray, cosine: np.ndarray) -> None:
                    low = np.maximum(begin - lengths[q] // 2, ends[doc])
                    high = np.minimum(begin + 2 * HALF_PASSAGE + lengths[q], ends[doc + 1])
                    for k in np.flatnonzero(answered(items, places, len(hashes), q, low, high)).tolist():
                        item = items.words[q[k]]
                        share = common_words(item, hashes[low[k] : high[k]]) / len(item)
                        key = (first + int(doc[k]), int(q[k]))
                        if share >= (LEAST_COMMON if len(item) >= SHORT_ITEM else 1) and (key not in best or share > best[key][1]):
                            best[key] = (float(cosine[k]), share, int(low[k] - ends[doc[k]]), int(high[k] - ends[doc[k]]) - 1)

                step = max(COSINES // len(items.ids), 1)
                for at in range(0, len(whole), step):
                    cosine = _unit(whole[at : at + step]) @ items.vectors.T
                    p, q = np.divmod(np.flatnonzero(cosine >= LEAST_COSINE), len(items.ids))
                    check(owner[at + p], q, start[at + p], cosine[p, q])
                copies = [(begin, q) for begin, q in complete_copies(items, hashes) if best.get((first + int(row[begin]), q), (0, 0))[1] < 1]
                if copies:
                    begin, q = np.array(copies).T
                    check(row[begin], q, begin, np.ones(len(q)))
            keys = list(best)
            columns = list(zip(*best.values())) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([k for k, _ in keys], pa.int64())),
                    pa.array([items.ids[q] for _, q in keys], pa.int64()),
                    *(pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.float64(), pa.int64(), pa.int64()))),
                ],
                ["doc_id", "item_id", "cosine", "common", "first_word", "last_word"],
            )

    return rows.mapInArrow(run, "doc_id long, item_id long, cosine double, common double, first_word long, last_word long")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, edited or not, with the item."""
    return find_leaks(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
