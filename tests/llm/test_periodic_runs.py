"""Periodic runs against a search of all stretches (all texts are made up for the tests)."""

import hashlib
import random
from fractions import Fraction

from touchline.llm import periodic_runs as pr


def direct(words):
    """Every stretch that is periodic, long enough and not extended, by trying all starts and periods."""
    runs = {}
    for period in range(1, len(words) // pr.PERIODS + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(pr.LEAST_WORDS, pr.PERIODS * period):
                runs.setdefault((start, end - start), period)
            start = max(end - period + 1, start + 1)
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(5)
    found = []
    for size in (0, 1, 5, 6, 7, 30, 200):
        for letters in (1, 2, 3, 9):
            found += [[rng.choice("abcdefghi"[:letters]) for _ in range(size)] for _ in range(6)]
    for _ in range(150):
        text = []
        while len(text) < 60:
            phrase = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))]
            text += (phrase * rng.randrange(1, 9))[: rng.randrange(1, 40)]
        found.append(text)
    line = [f"w{k}" for k in range(12)]
    return [*found, [*line, "x", *line, "y", "z", *line], line * 3, line * 4, ["word"] * 5000, (["a"] * 7 + ["b"]) * 40, [f"u{k}" for k in range(900)] * 5]


def test_runs_of_many_texts_at_once():
    made = texts()
    found = pr.find_runs([[w.encode() for w in t] for t in made])
    for text, runs in zip(made, found):
        assert runs == direct(text), text
    for text in (["a"] * 5, ["a"] * 6, ["b", *"aaaaaa"], list("abababab"), ["b", *"acacacac"]):
        assert pr.find_runs([[w.encode() for w in text]]) == [direct(text)], text


def test_run_report(spark):
    made = [" ".join(t) for t in texts()[::7]] + [None, "", " \n ", "A a A a A a A a\ta\x0bA", "one two " * 9, "ends here here here here here here"]
    rows = [(k, t, "clash", 0) for k, t in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    found = {r.doc_id: r for r in pr.run_report(docs).collect()}
    assert len(found) == len(made)
    for k, text in enumerate(made):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = direct(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept)]
        assert tuple(found[k]) == (k, len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2], *digests)
    assert pr.run_report(docs.limit(0)).count() == 0
