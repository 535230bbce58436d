"""Word-wise alignment against a direct one of whole texts (all texts are made up for the tests)."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer
from sentencepiece import SentencePieceProcessor

from touchline.llm import token_alignment

TEXTS = [
    "The quick brown fox, the quick brown fox.",
    "the the  the\n\nthe \n the\tthe\t the \t\nthe",
    "Élan vital où naïve café 　 漢字 かな\n漢字 🙂🙃 é",
    "line one\nline two\r\nline three\r\n\r\n  indented\x0b\x0c \x1c\x1d x",
    " leading", "trailing  ", "\n", " ", "   ", "\n \n", "a", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "specials <|endoftext|> <s> </s> <unk> <0x0A> stay text",
    "a piece sign ▁ does not come back", "zero\x00byte", "x = {\n\t'a': 1,\r\n}; don't we'll I'M 12345 3.14 !!! ???",
    "", None, "The quick brown fox, the quick brown fox.", "unquestionably antidisestablishmentarianism " * 300,
]


def direct(texts):
    """Whole texts encoded at once, groups and pairs built by plain loops."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters = token_alignment._byte_characters()
    documents = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(characters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + (text or "")).encode()}:
            ids_a = ids_b = []
        groups, at_a, at_b = [], 0, 0
        left, right, group = list(zip(ids_a, bytes_a)), list(zip(ids_b, bytes_b)), ([], [])
        while left or right:
            side = at_a > at_b
            token, raw = (right if side else left).pop(0)
            group[side].append(token)
            at_a, at_b = at_a + len(raw) * (not side), at_b + len(raw) * side
            if at_a == at_b:
                groups.append(group)
                group = ([], [])
        documents.append((len(ids_a), len(ids_b), groups, Counter((i, j) for x, y in groups for i in x for j in y)))
    held = Counter(p for d in documents for p in d[3])
    highest = {}
    for (i, _), n in held.items():
        highest[i] = max(n, highest.get(i, 0))
    rows = []
    for n_a, n_b, groups, links in documents:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(t for p, t in links.items() if held[p] == highest[p[0]])
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        rows.append((n_a, n_b, len(groups), sum(links.values()), digest, best, sum(held[p] * t for p, t in links.items())))
    return rows


@pytest.mark.parametrize("frequent", [1 << 20, 10])
def test_alignment_of_whole_texts(spark, frequent):
    rows = [(k, t, -1, "clash") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long, row string").repartition(3)
    found = {r.doc_id: tuple(r[1:]) for r in token_alignment.align_documents(docs, frequent=frequent).collect()}
    expected = direct(TEXTS)
    for k in range(len(TEXTS)):
        assert found[k] == expected[k], TEXTS[k]
    assert len(found) == len(TEXTS)


def test_alignment_of_table(spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").collect()]
    found = [tuple(r[1:]) for r in token_alignment.document_alignments(spark, f"{data_root}/sf0.001").orderBy("doc_id").collect()]
    assert found == direct(texts)


def test_nothing_to_align(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs).collect() == []
    docs = spark.createDataFrame([(None, None), (None, None)], "doc_id long, text string")
    assert [tuple(r) for r in token_alignment.align_documents(docs).collect()] == [(None, 0, 0, 0, 0, "", 0, 0)] * 2
