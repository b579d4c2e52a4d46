"""Texts in this file are made up for the tests."""

import math
import random
import re
from collections import Counter

from cauce.llm import lexical_search as ls


def brute_terms(text):
    found = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def brute_force(docs, items, top=10):
    """Scores every document for every item."""
    counts = [(i, Counter(brute_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    ranked = []
    for item, text in set(items):
        scores = []
        for (doc, c), n in zip(counts, sizes):
            m = n_terms and 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in brute_terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        ranked += [(item, rank, doc, -score) for rank, (score, _, doc) in
                   enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return sorted(ranked, key=str)


def texts():
    rnd = random.Random(4)
    words = [f"w{int(rnd.paretovariate(0.6))}" for _ in range(400)] + ["Ärger", "ärger", "naïve", "漢字", "A1", "a1"]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 5, 30, 200])))) for i in range(300)]
    docs += [(i + 1000, docs[7][1]) for i in range(15)]  # ties, to be cut by doc_id
    docs += [docs[3], docs[3], (None, docs[7][1]), (None, None), (2000, None), (2001, ""), (2002, "-- \n ..."),
             (2003, "only here"), (2004, "w1 " * 30_000)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 8, 60])))) for i in range(25)]
    items += [items[0], (0, "w1 w2"), (None, "ONLY-HERE only"), (100, None), (101, ""), (102, "nowhere"), (103, docs[7][1])]
    return docs, items


def test_ranks_match_brute_force(spark, monkeypatch):
    docs, items = texts()
    df = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, term long").repartition(3)
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id long")
    want = brute_force(docs, items)

    def got():
        return sorted(map(tuple, ls.search(ls.build_index(df), queries).collect()), key=str)

    assert got() == want
    monkeypatch.setattr(ls, "BLOCK_TERMS", 100)  # several blocks of queries
    assert got() == want


def test_postings_are_sorted_by_stratum_and_frequency():
    docs, items = texts()
    counts = [Counter(ls.terms((t or "").encode())) for _, t in docs]
    kept = [(i, c) for (i, _), c in zip(docs, counts) if c]
    n_terms = sum(sum(c.values()) for _, c in kept)
    vocabulary = {t: k for k, t in enumerate(dict.fromkeys(t for _, c in kept for t in c))}
    batch = ls._segment(7, [i for i, _ in kept], [25 + 75 * sum(c.values()) * len(kept) // n_terms for _, c in kept],
                        vocabulary, [vocabulary[t] for _, c in kept for t in c],
                        [n for _, c in kept for n in c.values()], [len(c) for _, c in kept])
    rows = batch.to_pandas()
    listed = rows[rows.term.isna()].iloc[0]
    assert sorted(i for i, _ in kept if i is not None) == [int(i) for i in listed["doc"][:-1]]
    for r in rows[~rows.term.isna()].itertuples():
        postings = list(zip(r.m, r.tf, r.doc))
        assert postings == sorted(postings) and all(listed["m"][int(d)] == m for m, _, d in postings)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert [tuple(r)[:3] for r in ls.search(ls.build_index(docs), items).collect()] == [(1, 1, 1)]
    assert ls.search(ls.build_index(docs.limit(0)), items).count() == 0
    assert ls.search(ls.build_index(docs), items.limit(0)).count() == 0
