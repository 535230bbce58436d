"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is cut into phrases as a dictionary compressor would: each is the longest one seen before in the same
text, and one byte more. Texts that would compress well together share many phrases. The smallest hashes of a
text's phrases are its fingerprint; from two of them the share of common phrases can be estimated.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import mix
from touchline.session import ship_package

#: Hashes kept of each text; the estimated likeness deviates by about 0.5 / sqrt(SIZE).
SIZE = 128


def phrases(text: bytes) -> set[bytes]:
    """The distinct phrases of a text; what is left at its end counts too, unless it was seen before."""
    seen: set[bytes] = set()
    start, end, size, add = 0, 1, len(text), seen.add
    while end <= size:
        phrase = text[start:end]
        if phrase not in seen:
            add(phrase)
            start = end
        end += 1
    return seen


def signature(text: bytes, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest phrase hashes, rising; all of them if the text has fewer phrases."""
    found = phrases(text)
    hashes = np.unique(mix(np.fromiter(map(zlib.crc32, found), np.uint64, len(found))) >> np.uint64(32))
    return hashes[:size].astype("<u4")


def shared(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common phrases among all phrases of two texts; 1 for two texts without any."""
    smallest = np.union1d(a, b)[:size]
    return float(np.isin(smallest, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()) if len(smallest) else 1.0


def fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with every text column named in ``texts`` replaced by its fingerprint, under the name given there.

    A fingerprint is the Base64 form of little-endian 32-bit hashes. Equal texts have equal ones, null counts as
    empty, and the empty text has the empty string. Other columns stay as they are, unless a fingerprint takes
    their name. A text that recurs in a batch is parsed once.
    """
    ship_package(rows.sparkSession)
    others = [c for c in rows.columns if c not in texts and c not in texts.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            columns, met = list(batch.columns[: len(others)]), {}
            for column in batch.columns[len(others) :]:
                made = []
                for value in column:
                    text = value.as_py() or ""
                    if text not in met:
                        met[text] = known.get(text) or base64.b64encode(signature(text.encode()).tobytes()).decode()
                    made.append(met[text])
                columns.append(pa.array(made, pa.string()))
            known = met
            yield pa.RecordBatch.from_arrays(columns, [*others, *texts.values()])

    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others] + [f"`{c}` string" for c in texts.values()]
    return rows.select(*(F.col(f"`{c}`") for c in [*others, *texts])).mapInArrow(run, ", ".join(fields))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common phrases, from the fingerprint columns ``a`` and ``b``; null if one is null."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        def read(text: str) -> np.ndarray:
            return np.frombuffer(base64.b64decode(text), "<u4")

        return pd.Series([None if x is None or y is None else 1.0 if x == y else shared(read(x), read(y)) for x, y in zip(left, right)], dtype="float64")

    return compare(a, b)
