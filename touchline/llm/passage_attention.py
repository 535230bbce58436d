"""Document quality by attention-based multiple-instance learning.

Labels belong to documents, while what makes one good or bad often sits in some of its passages. Each
passage is encoded; gated attention, learned from the document labels alone, says how much each passage
counts; and the weighted sum of passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import words
from touchline.llm.tables import bounded_sample
from touchline.session import ship_package

PASSAGE_WORDS = 64
PER_LABEL = 1500
HASHED = 32

_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", " \t\r\x0b\x0c", ".", ",;:", "!?", "|<>", "#*$%&", "@/_="]
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _k, _c in enumerate(_CLASSES):
    _CLASS_OF[list(_c.encode())] = _k
_CLASS_OF[0x80:0xC0] = len(_CLASSES) + 1
_CLASS_OF[0xC0:] = len(_CLASSES) + 2
_N_CLASSES = len(_CLASSES) + 3
FEATURES = _N_CLASSES + 3 + HASHED


def passages(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, encoded passages of all rows of a block, passages per row) of whole texts.

    A passage is a run of ``PASSAGE_WORDS`` words, the last one shorter; a text without words has one
    empty passage. It is encoded by the shares of character classes, mean word length, the share of its
    words in three-word runs that the text repeats, and a hashed bag of words.
    """
    for first, _, data, offsets in words.column_blocks(column):
        starts, ends, counts = words.word_spans(data, offsets)
        bags = np.maximum(-(-counts // PASSAGE_WORDS), 1)
        before = np.cumsum(bags) - bags
        n, rows = int(bags.sum()), np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        passage = before[rows] + at // PASSAGE_WORDS
        hashes = words.span_hashes(data, starts, ends)
        x = np.zeros((n, FEATURES), np.float32)
        size = np.maximum(np.bincount(passage, minlength=n), 1)
        first_word = np.flatnonzero(np.diff(passage, prepend=-1))
        edges = np.append(starts[first_word], len(data))
        where = np.repeat(passage[first_word], np.diff(edges))
        kinds = np.bincount(where * _N_CLASSES + _CLASS_OF[data[edges[0] :]], minlength=n * _N_CLASSES).reshape(n, _N_CLASSES)
        x[:, :_N_CLASSES] = np.sqrt(kinds / np.maximum(kinds.sum(1, keepdims=True), 1))
        x[:, _N_CLASSES] = np.bincount(passage, ends - starts, minlength=n) / size / 10
        if len(hashes) > 2:
            run = words.mix(hashes[:-2] * np.uint64(3) + words.mix(hashes[1:-1] * np.uint64(5) + hashes[2:]) + rows[:-2].astype(np.uint64))
            order = np.argsort(run)
            equal = run[order][1:] == run[order][:-1]
            again = np.zeros(len(run), bool)
            again[order[1:][equal]] = again[order[:-1][equal]] = True
            again &= rows[2:] == rows[:-2]
            x[:, _N_CLASSES + 1] = np.bincount(passage[:-2], again, minlength=n) / size
        x[:, _N_CLASSES + 2] = size / PASSAGE_WORDS
        sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
        bag = np.bincount(passage * HASHED + (hashes % np.uint64(HASHED)).astype(np.int64), sign, minlength=n * HASHED)
        x[:, -HASHED:] = bag.reshape(n, HASHED) / np.sqrt(size)[:, None] / 8
        yield first, x, bags


def forward(p: dict[str, np.ndarray], x: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
    """Hidden passages, attention and document score of consecutive bags."""
    start = np.cumsum(bags) - bags
    h = np.tanh(((x - p["mean"]) / p["spread"]) @ p["E"] + p["e"])
    t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
    logit = (t * g) @ p["w"]
    weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, start), bags))
    weight /= np.repeat(np.add.reduceat(weight, start), bags)
    z = np.add.reduceat(weight[:, None] * h, start)
    return {"h": h, "t": t, "g": g, "weight": weight, "z": z, "score": 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -50, 50)))}


def train(x: np.ndarray, bags: np.ndarray, y: np.ndarray, hidden: int = 24, gates: int = 12, steps: int = 400, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit encoder, gated attention and scorer to document labels by full-batch Adam; labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    normal = lambda *s: rng.normal(0, s[0] ** -0.5, s)
    learned = {"E": normal(x.shape[1], hidden), "e": np.zeros(hidden), "V": normal(hidden, gates), "U": normal(hidden, gates), "w": np.zeros(gates), "c": normal(hidden), "b": np.zeros(1)}
    fixed = {"mean": x.mean(0), "spread": x.std(0) + 0.05}
    share = 0.5 / np.maximum(np.bincount(y, minlength=2), 1)[y]
    m, v = ({k: np.zeros_like(a) for k, a in learned.items()} for _ in range(2))
    scaled = (x - fixed["mean"]) / fixed["spread"]
    for step in range(1, steps + 1):
        p = learned
        f = forward(p | fixed, x, bags)
        error = (f["score"] - y) * share
        dz = np.repeat(error[:, None] * p["c"], bags, axis=0)
        pull = (dz * f["h"]).sum(1)
        start = np.cumsum(bags) - bags
        dlogit = f["weight"] * (pull - np.repeat(np.add.reduceat(f["weight"] * pull, start), bags))
        dt, dg = dlogit[:, None] * p["w"] * f["g"] * (1 - f["t"] ** 2), dlogit[:, None] * p["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["weight"][:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        slope = {"E": scaled.T @ dh, "e": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg, "w": (f["t"] * f["g"]).T @ dlogit, "c": f["z"].T @ error, "b": error.sum(keepdims=True)}
        for k, d in slope.items():
            d = d + 1e-4 * p[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * d, 0.99 * v[k] + 0.01 * d * d
            p[k] -= 0.02 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    return learned | fixed


def fit(rows: DataFrame, text: str, label: str) -> dict[str, np.ndarray]:
    """Train on a bounded table of labelled rows; Spark encodes the passages, the small fit runs on the driver.

    Without labelled rows, the model scores every text 0.5.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x, bags in passages(batch.column(0)):
                ends = np.cumsum(bags)
                parts = [x[e - b : e].tobytes() for e, b in zip(ends, bags)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(bags)), pa.array(parts, pa.binary())], ["label", "x"])

    table = rows.select(text, F.col(label).cast("int").alias("label")).mapInArrow(encode, "label int, x binary").toArrow()
    if not table.num_rows:
        return {k: np.zeros_like(v) if k == "c" else v for k, v in train(np.zeros((1, FEATURES)), np.array([1]), np.array([0]), steps=0).items()}
    parts = table["x"].to_pylist()
    x = np.frombuffer(b"".join(parts), np.float32).reshape(-1, FEATURES).astype(float)
    return train(x, np.array([len(p) // (4 * FEATURES) for p in parts]), table["label"].to_numpy())


def score_documents(docs: DataFrame, model: dict[str, np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, score from 0 to 1, and the passage that counts most with its attention weight.

    Null and empty texts are scored as one empty passage. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast({k: v.astype(np.float32) for k, v in model.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x, bags in passages(batch.column(1)):
                f = forward(shared.value, x, bags)
                start = np.cumsum(bags) - bags
                rank = np.lexsort((-f["weight"], np.repeat(np.arange(len(bags)), bags)))[start]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bags)), pa.array(f["score"].astype(float)), pa.array(rank - start), pa.array(f["weight"][rank].astype(float))],
                    ["doc_id", "score", "top_passage", "top_weight"],
                )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(run, "doc_id long, score double, top_passage long, top_weight double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    ship_package(spark)
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    chosen = bounded_sample(labels.where(~held_out).select("doc_id", "quality"), "quality", "doc_id", PER_LABEL)
    model = fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text", "quality")
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "top_passage", "top_weight")
