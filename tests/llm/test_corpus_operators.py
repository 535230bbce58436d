"""Corpus operators against brute-force results on small tables with odd rows (all texts are made up for the tests)."""

import gzip
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import html_text, jaccard_join, language_codes, latent_leaks, line_spread, packing, passage_attention, rule_ledger, sharding, site_templates, warc, words
from touchline.llm.jaccard_join import near_duplicate_groups
from touchline.llm.tables import Workspace, connected_components

DOCS = "doc_id long, text string, source string, n_shingles long, line string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(rng, n=12, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = sentence(rng, 120)
    near = []
    for _ in range(25):
        own = base.split()
        for _ in range(rng.randrange(1, 5)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(9999)}"
        near.append(" ".join(own))
    return [base, base.upper(), *near, *(sentence(rng, 60) for _ in range(20)), None, "", " \t\n", "one two", "ONE  two\n", "word " * 3000, "é ß.", "a b c d e"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 5}", -1, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = []
    for t in texts:
        w = [x.lower() for x in words_of(t)]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {k: (len(s), root[k]) for k, s in enumerate(sets)}
    assert near_duplicate_groups(empty).count() == 0


def test_links_to_pivots_count_for_all_members(spark, monkeypatch):
    """Texts of equal size and prefix of which only one, not the first of them, is near an earlier text."""
    monkeypatch.setattr(jaccard_join, "shingle_counts", lambda docs, text, width, counters: np.zeros(counters, np.int32))  # shingles go by hash alone
    rng, rows = random.Random(7), []
    for k in range(0, 360, 3):
        own = [f"w{k}x{rng.randrange(10**6)}" for _ in range(9)]
        rows += [(k, " ".join([*own, "more"])), (k + 1, " ".join([*own[:8], "other"])), (k + 2, " ".join(own))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(table).collect()}
    assert found == {k: k - 2 if k % 3 == 2 else k for k in range(360)}


def test_components_of_chain_and_star(spark):
    edges = [(k, k + 1) for k in range(10, 30)] + [(1, k) for k in range(2, 9)] + [(5, 5), (1, 2), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == {**{k: 10 for k in range(10, 31)}, **{k: 1 for k in range(1, 9)}}


def test_rule_measurements(docs, texts, empty):
    found = {r.doc_id: r for r in rule_ledger.ledger(docs).collect()}
    for k, t in enumerate(texts):
        t, w = t or "", words_of(t)
        windows = list(zip(w, w[1:], w[2:]))
        seen = Counter(windows)
        covered = {i + d for i, x in enumerate(windows) if seen[x] > 1 for d in range(3)}
        lines = [x for x in t.split("\n") if words_of(x)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert bool(r.failures & 1) == (len(w) < 50) and bool(r.failures & 2) == (100 * len(covered) > 50 * len(w))
    assert rule_ledger.ledger(empty).count() == 0
    assert rule_ledger.keep_good(docs).columns == docs.columns


def test_ablation_counts_only_rejections(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    found = {r.rule: (r.failed, r.only_this) for r in rule_ledger.ablations(entries, 1).collect()}
    assert found == {"few_words": (3, 2), "repeated_windows": (1, 0)}


def test_shards_hold_the_mixture(spark, docs, texts, empty):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    found = sharding.interleave(rows, 7, ranges=16).toPandas()
    sizes = found.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    mixture = found.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    got = {r.doc_id: (r.size, r.text_crc32) for r in sharding.interleave(docs, 3).collect()}
    assert got == {k: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)}
    assert sharding.interleave(empty, 3).count() == 0


@pytest.mark.parametrize("shipped", [10, 0])
def test_widespread_lines_go_and_copies_stay(spark, monkeypatch, shipped):
    monkeypatch.setattr(line_spread, "SHIPPED_LINES", shipped)
    rows = [(k, f"own text number {k} that is long enough\n  Accept all \n\nmore of {k}", f"s{k % 4}", k, "x") for k in range(8)]
    rows += [(20 + k, "the same whole page", f"s{k}", 0, "x") for k in range(4)] + [(30, None, "s1", 0, "x"), (31, "", None, 0, "x"), (32, "rare\nAccept all but longer by far", None, 0, "x")]
    table = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_spread.remove_widespread_lines(table, min_sites=4, min_words=2).collect()}
    assert found == {d: (t.replace("\n  Accept all ", ""), 1) if d < 8 else (t, 0) for d, t, *_ in rows}


@pytest.mark.parametrize("shipped", [10, 0])
def test_widespread_lines_go_whatever_their_share(spark, monkeypatch, shipped):
    monkeypatch.setattr(line_spread, "SHIPPED_LINES", shipped)
    rng = random.Random(2)
    notice, rows = sentence(rng, 60), []
    for k in range(12):
        own = sentence(rng, 40 if k else 3)
        rows.append((k, f"{notice}\n\n{own}", f"s{k}", own))
    table = spark.createDataFrame([r[:3] for r in rows] + [(20, f"{notice}\n \n", "s1")], "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_spread.remove_widespread_lines(table).collect()}
    assert found == {**{k: ("\n" + own, 1) for k, _, _, own in rows}, 20: (f"{notice}\n \n", 0)}


def test_lines_of_code_and_short_lines_stay(spark):
    """Twelve sources whose files share short lines, and a licence line that four or five of them hold (made up for the test)."""
    four, five = "this file may be copied by its four owners", "this file may be copied by anyone at all"
    rows = [(k, f"def f{k}(x):\n    if x:\n        return None\n    else:\n        return {k}" + f"\n{four}" * (k < 4) + f"\n{five}" * (k < 5), f"s{k}", 7) for k in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, cut int")
    found = {r.doc_id: (r.text, r.cut) for r in line_spread.remove_widespread_lines(table).collect()}
    assert found == {k: (t.replace(f"\n{five}", ""), 7) for k, t, *_ in rows}


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        content = f.read()
    tokenizer = Tokenizer.from_str(content)
    found = packing.pack(docs, content, window=256).toPandas().sort_values(["doc_id", "start"])
    for k, own in found.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(own.ids) == ids.tobytes() and set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    assert found.doc_id.nunique() == len(texts)
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert packing.pack(empty, content).count() == 0


def test_special_tokens_in_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    content = open(path, encoding="utf-8").read()
    rows = [(0, "One <|endoftext|> two"), (1, "x<|startoftext|><|endoftext|>Y, <|ENDOFTEXT|> <|endoftext|"), (2, "<|endoftext|>"), (3, "plain <| words |>")]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), content).toPandas().sort_values(["doc_id", "start"])
    for k, text in rows:
        ids = np.array([*Tokenizer.from_str(content).encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(found[found.doc_id == k].ids) == ids.tobytes()


def test_tasks_of_a_worker_share_one_tokenizer(spark):
    """Tasks that each load a tokenizer of their own make a worker's memory grow with their number."""
    from pyspark.sql import functions as F

    content = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    packing.word_tokens.cache_clear()
    assert packing.word_tokens(content) is packing.word_tokens("".join(list(content)))
    table = spark.range(0, 60, 1, 12).select(F.col("id").alias("doc_id"), F.concat(F.lit("word <|endoftext|> number "), "id").alias("text"))
    many, one = (packing.pack(t, content).groupBy("doc_id").agg(F.sum("length").alias("n")) for t in (table, table.coalesce(1)))
    assert sorted(many.collect()) == sorted(one.collect())


def test_cuts_are_the_cheapest():
    def brute(at, penalty, window):
        """Least cost over all cuts, the open rest free."""
        best, places = {0: 0}, [0, *at]
        for j in range(1, len(places)):
            best[j] = min(best[i] + window - places[j] + places[i] + penalty[j - 1] for i in range(j) if places[j] - places[i] <= window)
        return min(best[j] for j in best if places[-1] - places[j] <= window)

    rng = random.Random(1)
    for _ in range(200):
        steps = [rng.randint(1, 9) for _ in range(rng.randint(1, 12))]
        at, penalty = np.cumsum(steps), np.array([rng.choice([0, 3, 5]) for _ in steps])
        cuts = packing.best_cuts(at, penalty, 10)
        price = dict(zip(at.tolist(), penalty.tolist()))
        cost = sum(10 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts))
        assert cost == brute(at.tolist(), penalty.tolist(), 10)


def test_leaks_edited_and_whole(spark, empty):
    rng = random.Random(5)
    items = [(k, sentence(rng, 25)) for k in range(30)] + [(90, None), (91, " ")]
    plain = [sentence(rng, 150) for _ in range(60)]
    rows = []
    for k, text in enumerate(plain):
        own = text.split()
        if k < 20:
            copy = items[k][1].split()
            if k % 2:
                copy[3], copy[11] = "changed", "twice"
            own[40:40] = copy
        rows.append((k, " ".join(own), "s", 0, "x"))
    table = spark.createDataFrame(rows + [(70, None, "s", 0, "x"), (71, "", None, 0, "x"), (72, "short", "s", 0, "x")], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in latent_leaks.find_leaks(table, benchmark).collect()}
    assert found <= {(k, k) for k in range(20)} and len(found) >= 19
    assert latent_leaks.find_leaks(empty, benchmark).count() == 0
    assert latent_leaks.find_leaks(table, benchmark.limit(0)).count() == 0


def test_complete_copies_need_no_near_vector(spark, monkeypatch):
    monkeypatch.setattr(latent_leaks, "LEAST_COSINE", 2.0)  # no vector is near enough
    rng = random.Random(8)
    items = [(k, sentence(rng, n)) for k, n in enumerate([1, 3, 9, 20, 33, 60])]
    rows = [(10 * at + k, f"{sentence(rng, at)} {text} {sentence(rng, 50)}" if at else text) for k, text in items for at in (0, 7, 16, 41)]
    rows += [(1000 + k, " ".join(text.split()[:-1]) + " other") for k, text in items]
    items.append((6, "Éai éonleeau ènreré évivi éauxouai"))
    rows += [(10 * at + 6, f"before {items[6][1].upper()} after") for at in (0, 7, 16, 41)]
    found = latent_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10 * at + k, k) for k, _ in items for at in (0, 7, 16, 41)}


def test_products_hold_all_passages(spark, texts, docs):
    idf = np.linspace(0.1, 1, 1 << 10, dtype=np.float32)
    expected = np.zeros((latent_leaks.DIMENSIONS,) * 2)
    for text in filter(words_of, texts):
        data = np.frombuffer(text.encode(), np.uint8)
        slot, weight = latent_leaks._weights(words.shingle_hashes(data, np.array([0, len(data)]), 1)[1], idf)
        for at in range(0, len(slot), latent_leaks.HALF_PASSAGE):
            x = np.bincount(slot[at : at + latent_leaks.HALF_PASSAGE], weight[at : at + latent_leaks.HALF_PASSAGE], latent_leaks.DIMENSIONS)
            own = np.flatnonzero(x)
            expected[np.ix_(own, own)] += np.outer(x[own], x[own]) / (x @ x)
    basis = np.random.default_rng(1).normal(size=(latent_leaks.DIMENSIONS, 20))
    assert np.allclose(latent_leaks.passage_products(docs.select("text"), idf, basis), expected @ basis, rtol=1e-3, atol=1e-3)


def test_words_of_several_batches_are_gathered(monkeypatch):
    batches = [pa.RecordBatch.from_arrays([pa.array(t)], ["text"]) for t in (["a b", None, "c"], ["", "b a"], ["c"])]
    hashed = lambda text: words.shingle_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 1)[1].tolist()
    (rows, hashes, n_rows), = latent_leaks._gathered_words(iter(batches))
    assert (rows.tolist(), hashes.tolist(), n_rows) == ([0, 0, 2, 4, 4, 5], hashed(b"a b c b a c"), 6)
    monkeypatch.setattr(latent_leaks, "PASSAGES_SUMMED", 4)
    assert [(r.tolist(), n) for r, _, n in latent_leaks._gathered_words(iter(batches))] == [([0, 0, 2, 4, 4], 5), ([0], 1)]


def test_languages_held_out(spark, docs):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(k, make(("abcde", "defgh", "hijkl")[k % 3]), ("aa", "bb", "cc")[k % 3]) for k in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_codes.fit(table.where("doc_id < 150"), "text", "lang")
    right = language_codes.identify(table.where("doc_id >= 150"), model).join(table, "doc_id").where("lang = lang_pred").count()
    assert right >= 88
    odd = {r.doc_id: r for r in language_codes.identify(docs, model).collect()}
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for k, r in odd.items() if not re.search("[^\\W\\d_]", docs.where(f"doc_id = {k}").first().text or "")} == {"und"}


def test_quality_held_out(spark, docs):
    rng = random.Random(4)
    rows = [(k, " ".join(sentence(rng, 60) if k % 2 or j != 1 else "### $$$ " * 30 for j in range(3)), k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passage_attention.fit(table.where("doc_id < 120"), "text", "quality")
    found = passage_attention.score_documents(table.where("doc_id >= 120"), model).join(table, "doc_id")
    assert found.where("(score >= 0.5) = (quality = 1)").count() >= 76
    odd = passage_attention.score_documents(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)


def test_site_template_goes(spark):
    page = lambda k: f"<body><div class=top><div>Site menu<p>Home</div></div><div><h1>Title {k}</h1><p>Text &amp; more\n of {k}<br>line<p>second {k}</div><div>Imprint</div><form>x</form><script>p</script>"
    rows = [(k, f"https://a.example/{k}", page(k), "clash") for k in range(10)] + [(20, "https://b.example/", page(20), "x"), (21, None, None, "x"), (22, "no host", "", None)]
    found = {r.page_id: r.main_text for r in site_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert all(found[k] == f"Title {k}\nText & more of {k} line\nsecond {k}" for k in range(10))
    assert found[20].startswith("Site menu\nHome\nTitle 20") and found[21] == found[22] == ""


def test_article_text_stays(spark):
    """Pages (made up) whose text other rules could take for something else."""
    long = "A long report on the season. " * 5
    pages = {
        f"<main><p>{long}</p><article>Teaser</article></main>": f"{long.strip()}\nTeaser",
        f"<article><p class='share-price'>{long}</p><p class=ad-hoc>Two</p><figure id=Banner-history>Three</figure></article>": f"{long.strip()}\nTwo\nThree",
        f"<article><p>{long}</p><div class='comment-list'>Nice!</div><article class=comment>Me too</article></article><div class=site-footer>Imprint</div>": long.strip(),
    }
    rows = [(k, f"https://a{k}.example/", html) for k, html in enumerate(pages)]
    # Sixty copies of one article under other addresses, and a notice that no name gives away.
    rows += [(100 + k, f"https://b.example/{k}", f"<div>Read this notice first</div><article><div><p>{long}</p></div></article><div>Call {k}</div>") for k in range(60)]
    rows += [(200 + k, f"https://b.example/x{k}", f"<div>Read this notice first</div><p>Story {k}</p>") for k in range(20)]
    found = {r.page_id: r.main_text for r in site_templates.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(len(pages))] == list(pages.values())
    assert all(found[100 + k] == long.strip() for k in range(60)) and all(found[200 + k] == f"Story {k}" for k in range(20))


@pytest.mark.parametrize("part", ['<a href="', "<a href='x>", "<b>", "<b><hr>", "<div></p>", "<!", "<", "<li><div>", "<p><i>", "<!--"])
def test_broken_pages_take_linear_time(part):
    began = time.process_time()
    html_text.hash_subtrees(html_text.parse(part * (1_000_000 // len(part))))
    html_text.parse("<div>" * 100_000 + "</p></span>" * 50_000)
    assert time.process_time() - began < 20


def test_tags_after_an_open_quote():
    root = html_text.parse('<p class="a>b">one</p><p title="x>two</p><!-- no --><p>three')
    assert html_text.blocks(root, lambda e: False) == ["one", "two", "three"]


def test_compressed_bodies():
    one, two = gzip.compress(b"first "), gzip.compress(b"second" * 50_000)
    head = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"
    assert warc.read_response(head + one + two)[2:] == (one + two, b"first " + b"second" * 50_000)
    assert warc.read_response(head + one + b"damaged")[3] == b"first " and warc.read_response(head + b"plain")[3] == b"plain"


def test_quality_without_labels(spark, docs):
    model = passage_attention.fit(spark.createDataFrame([], "text string, quality int"), "text", "quality")
    assert {r.score for r in passage_attention.score_documents(docs, model).collect()} == {0.5}


def test_warc_round_trip(spark, tmp_path):
    body = "<title>T é</title><p>Hello <b>w</b>orld<a href='/x'>link</a><script>no</script>".encode()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-A: 1\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head + f"{len(body):x}\r\n".encode() + body + b"\r\n0\r\n\r\n"
    rows = [("<urn:1>", "http://a.example/b", "2024-01-01T00:00:00Z", bytearray(block), "sha1:KEPT"), ("<urn:2>", None, None, None, None)]
    records = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, payload_digest string"))
    made = {(r.refers_to, r.type): r for r in records.collect()}
    assert made["<urn:1>", "conversion"].block == "Hello worldlink" and made["<urn:2>", "conversion"].block == ""
    fields = made["<urn:1>", "metadata"].block.split("\r\n")
    assert {"source-payload-digest: sha1:KEPT", "http-header-x-a: 1", "title: T é", "outlink: http://a.example/x"} <= set(fields)
    warc.write_warc(records, f"{tmp_path}/out")
    found = []
    for file in (tmp_path / "out").glob("part-*"):
        data = file.read_bytes()
        while data:
            top, _, rest = data.partition(b"\r\n\r\n")
            headers = dict(x.split(": ", 1) for x in top.decode().split("\r\n")[1:])
            size = int(headers["Content-Length"])
            assert warc.digest(rest[:size]) == headers["WARC-Block-Digest"] and rest[size : size + 4] == b"\r\n\r\n"
            found.append(headers["WARC-Record-ID"])
            data = rest[size + 4 :]
    assert sorted(found) == sorted(r.record_id for r in made.values())
