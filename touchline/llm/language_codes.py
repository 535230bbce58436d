"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit predicts that bit from the text's
n-grams, and the language whose codeword loses least against all bits is chosen. A few wrong bits do
not change the choice, and close seconds are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import words
from touchline.llm.tables import bounded_sample
from touchline.session import ship_package

DIMENSIONS = 1 << 12
PER_LANGUAGE = 500
UNDETERMINED = "und"


@dataclass
class CodeModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # dimensions x bits
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit's loss


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """n codewords: every two-way split of up to 6 languages, else random bits with the widest gap of 200 draws."""
    if n <= 6:
        splits = [[1 if k >> i & 1 else -1 for i in range(n)] for k in range(1, 1 << max(n - 1, 0))]
        return np.array(splits, float).T.reshape(n, -1) if n > 1 else np.ones((n, 1))
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    draws = (rng.choice([-1.0, 1.0], (n, bits)) for _ in range(200))
    return max((d for d in draws if (abs(d.sum(0)) < n).all()), key=lambda d: -np.max(d @ d.T - 2 * bits * np.eye(n)))


def ngram_features(column: pa.Array, dimensions: int = DIMENSIONS) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, rows x dimensions) of hashed one- to three-byte grams of whole texts, as root frequencies."""
    for first, _, data, offsets in words.column_blocks(column, block_rows=512):
        n = len(offsets) - 1
        text = data.astype(np.uint32)
        text[(data >= 65) & (data <= 90)] += 32
        text[(data < 65) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 128))] = 32  # only letters tell languages apart
        rows = np.repeat(np.arange(n, dtype=np.int64) * dimensions, np.diff(offsets))
        counts, gram = np.zeros(n * dimensions), text
        for k in range(3):
            if k:
                gram = gram[:-1] * np.uint32(257) + text[k:]
            slot = ((gram * np.uint32(2654435761)) >> np.uint32(32 - dimensions.bit_length() + 1)).astype(np.int64)
            same = rows[: len(slot)] == rows[k:] if k else slice(None)
            counts += np.bincount((rows[: len(slot)] + slot)[same], minlength=n * dimensions)
        counts = np.sqrt(counts.reshape(n, dimensions))
        yield first, (counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)).astype(np.float32)


def fit(rows: DataFrame, text: str, label: str, steps: int = 150) -> CodeModel:
    """Learn from a bounded table of labelled rows; features are computed by Spark, the small fit runs on the driver."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in ngram_features(batch.column(0)):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(x)), pa.array([r.tobytes() for r in x], pa.binary())], ["label", "x"])

    table = rows.select(text, label).mapInArrow(features, "label string, x binary").toArrow()
    labels = np.array(table["label"].to_pylist(), object)
    languages = sorted(set(labels.tolist()))
    codes = codewords(len(languages))
    weights, bias = np.zeros((DIMENSIONS, codes.shape[1])), np.zeros(codes.shape[1])
    if not languages:
        return CodeModel(languages, codes, weights, bias, np.ones(codes.shape[1]))
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    index = np.searchsorted(languages, labels)
    y, share = codes[index], 1 / np.bincount(index)[index][:, None]
    share /= share.sum()
    weights, y, share = (a.astype(np.float32) for a in (weights, y, share))
    bias, speed = bias.astype(np.float32), np.zeros_like(weights)
    for _ in range(steps):
        pull = -y * share / (1 + np.exp(y * (x @ weights + bias)))
        speed = np.float32(0.9) * speed + x.T @ pull + np.float32(1e-5) * weights
        weights -= np.float32(10) * speed
        bias -= pull.sum(0)
    right = (share * (y * (x @ weights + bias) > 0)).sum(0)
    return CodeModel(languages, codes, weights.astype(np.float32), bias, np.maximum(2 * right - 1, 0.01))


def decode(model: CodeModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index, probability and lead of the codeword with the least weighted logistic loss."""
    loss = (model.trust * np.logaddexp(0, -margins[:, None, :] * model.codes)).sum(2)
    odds = np.exp(loss.min(1, keepdims=True) - loss)
    odds /= odds.sum(1, keepdims=True)
    ranked = np.sort(odds, axis=1)
    return loss.argmin(1), ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if odds.shape[1] > 1 else 0)


def identify(docs: DataFrame, model: CodeModel, doc_id: str = "doc_id", text: str = "text", least_lead: float = 0.2) -> DataFrame:
    """doc_id, lang_pred, score and ``ambiguous`` of every whole text; other columns are ignored.

    A null text, one without a letter, and any text when no language was learned, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first, x in ngram_features(batch.column(1)):
                best, score, lead = decode(m, x @ m.weights + m.bias)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(x)), pa.array([m.languages[k] for k in best], pa.string()), pa.array(score, pa.float64()), pa.array(lead < least_lead), batch.column(2).slice(first, len(x))],
                    ["doc_id", "lang_pred", "score", "ambiguous", "known"],
                )

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text), known.alias("known"))
    none = rows.where("not known").select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return none
    found = rows.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean, known boolean")
    return found.select(
        "doc_id",
        F.when(F.col("known"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("known"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("ambiguous") | ~F.col("known")).alias("ambiguous"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of them is held out from learning."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(bounded_sample(docs.where(~held_out & F.col("text").isNotNull()), "lang", "doc_id", PER_LANGUAGE), "text", "lang")
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
