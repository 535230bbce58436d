"""Phrase fingerprints against exact phrase sets (all texts are made up for the tests)."""

import random

import pytest

from touchline.llm import phrase_fingerprints as pf


def parse(text):
    """Phrases as the plain definition gives them: the longest known one and a byte more."""
    known, rest = set(), text
    while rest:
        n = max((k for k in range(len(rest) + 1) if k == 0 or rest[:k] in known), default=0)
        known.add(rest[: n + 1])
        rest = rest[n + 1 :]
    return known


def test_phrases():
    rng = random.Random(2)
    for size in (0, 1, 2, 3, 50, 400):
        for letters in (1, 2, 20):
            text = bytes(rng.randrange(97, 97 + letters) for _ in range(size))
            assert pf.phrases(text) == parse(text)


def test_likeness_of_columns(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(2, 9))) for _ in range(900)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base = text(800)
    rows = [
        (1, base, base, 5), (2, base, base[: len(base) * 2 // 3] + text(300), 5), (3, base, text(800), 5), (4, "short one", "short two", 5),
        (5, None, "", 5), (6, "", "x", 5), (7, base, base.upper(), 5), (None, "é" * 100, "é" * 100, 5),
    ]
    table = spark.createDataFrame(rows, "id long, left string, right string, a int").repartition(2)
    made = pf.fingerprints(table, {"left": "a", "right": "b"})
    assert made.columns == ["id", "a", "b"]
    found = {r.id: r for r in made.withColumn("near", pf.likeness("a", "b")).collect()}
    for key, left, right, _ in rows:
        a, b = (parse((t or "").encode()) for t in (left, right))
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert found[key].near == pytest.approx(exact, abs=1e-9 if len(a | b) <= pf.SIZE else 0.15)
    assert found[1].a == found[1].b == found[2].a and found[5].a == found[5].b == ""
    assert found[2].near > found[3].near + 0.15
    assert pf.fingerprints(table.limit(0), {"left": "a"}).count() == 0
