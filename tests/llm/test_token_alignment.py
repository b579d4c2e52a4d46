"""Texts in this file are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cauce.llm import token_alignment as ta

ODD = ["", " ", "  two  spaces ", "a▁b", "naïve ﬁancée é", "tab\tand\r\nline", "null\x00byte",
       "<s>[INST] <|endoftext|></s> <0x41>", "漢字かな交じり文", "😀👩‍👩‍👧 emoji", "x" * 3000, "1,234.56 it's",
       "gap" + " " * 12_000 + "end", "  wide　spaces"]


@pytest.fixture(scope="module")
def files():
    root = os.environ["TOKENIZER_DIR"]
    return f"{root}/byte_bpe_50k.json", f"{root}/piece_bpe_32k.model"


def brute_force(texts, files):
    """The result per text from all pairs of tokens."""
    side_a = Tokenizer.from_file(files[0])
    side_a.encode_special_tokens = True
    side_b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    alphabet = ta._byte_alphabet()

    def piece(i):
        p = side_b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if side_b.is_byte(i) else p.replace("▁", " ").encode()

    results, counts = [], Counter()
    for text in texts:
        raw = f" {text}".encode()
        a = side_a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = side_b.encode(text) if text else []
        cut_a = [bytes(alphabet[c] for c in side_a.id_to_token(i)) for i in a]
        cut_b = [piece(i) for i in b]
        if b"".join(cut_a) != raw or b"".join(cut_b) != raw:
            a, b, cut_a, cut_b = [], [], [], []
        ranges = []
        for cut in (cut_a, cut_b):
            at, out = 0, []
            for c in cut:
                out.append((at, at := at + len(c)))
            ranges.append(out)
        links = [(i, j) for i, (s, e) in zip(a, ranges[0]) for j, (t, f) in zip(b, ranges[1]) if s < f and t < e]
        both = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
        groups, start = [], 0
        for end in both:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, r) if start <= s and e <= end)
                                   for ids, r in ((a, ranges[0]), (b, ranges[1]))))
            start = end
        counts.update(set(links))
        results.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links),
             sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for n_a, n_b, n_groups, links, groups in results]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    words = ["straße", "token", "Über", "don't", "12345", "\n", "  ", "ing", "wörter", "—", "the", "of"]
    made = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(60)]
    return [*ODD, *made, made[0], made[0]]


def test_links_match_brute_force(spark, files, texts, monkeypatch):
    tokenizers = ta.Tokenizers.read(*files)
    df = (spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)],
                                "doc_id long, text string, row string").repartition(3))
    want = sorted((i // 2, *r) for i, r in enumerate(brute_force(texts, files)))
    assert sorted(map(tuple, ta.token_links(df, tokenizers).collect())) == want
    monkeypatch.setattr(ta, "MAX_BROADCAST_PAIRS", 0)
    monkeypatch.setattr(ta, "BATCH_CHARS", 50)
    assert sorted(map(tuple, ta.token_links(df, tokenizers).collect())) == want


def test_groups_are_written_in_order(spark, files):
    tokenizers = ta.Tokenizers.read(*files)
    a, b = tokenizers.encode("unbelievable naïveté")
    rows = ta.align(["unbelievable naïveté", None], tokenizers).to_pylist()
    sides = [g.split("|") for g in rows[0]["groups"].split(";")]
    assert [int(i) for side, _ in sides for i in side.split(",")] == a
    assert [int(i) for _, side in sides for i in side.split(",")] == b
    assert rows[1]["groups"] == "" and rows[1]["pairs"] == []


def test_missing_texts_ids_and_rows(spark, files):
    tokenizers = ta.Tokenizers.read(*files)
    df = spark.createDataFrame([(None, "text"), (1, None), (1, None), (2, "text")], "doc_id long, text string")
    got = ta.token_links(df, tokenizers)
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got.collect()) == [(0, 1, 2), (1, 0, 0), (1, 0, 0), (2, 1, 2)]
    assert ta.token_links(df.filter(F.lit(False)), tokenizers).count() == 0
