"""Texts in this file are made up for the tests."""

import random
import re

import xxhash

from cauce.llm import simhash


def brute_fingerprint(text, words=4):
    tokens = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return 0
    grams = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, max_bits):
    """Least id reachable, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def texts():
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ärger", "naïve", "İ"]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "two words"), (6, "a b c d E")]
    for base in range(12):
        words = [rnd.choice(vocabulary) for _ in range(rnd.choice([5, 40, 400]))]
        rows.append((10 + 100 * base, " ".join(words)))
        for copy in range(1, 6):
            changed = list(words)
            changed[rnd.randrange(len(words))] = f"new{copy}"
            rows.append((10 + 100 * base + copy, "\n".join(changed)))
    rows.append((9_000, "long " * 60_000 + "text"))
    return rows


def test_groups_match_brute_force(spark):
    rows = texts()
    df = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, node string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in simhash.near_duplicate_groups(df).collect()}
    prints = {i: brute_fingerprint(t) for i, t in rows}
    assert {i: fp for i, (fp, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == brute_groups(prints, 4)


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    """Fingerprints around a few centres, with buckets so large that they are split."""
    monkeypatch.setattr(simhash, "TASK_FINGERPRINTS", 12)
    rnd = random.Random(8)
    prints = {}
    for centre in [rnd.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]:
        for _ in range(25):
            fp = centre
            for bit in rnd.sample(range(64), rnd.randint(0, 5)):
                fp ^= 1 << bit
            prints.setdefault(fp, len(prints))
    rows = [(n, fp - (1 << 64) * (fp >> 63)) for fp, n in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fp long")).collect()
    by_node = {n: fp for fp, n in prints.items()}
    assert all(bin(by_node[r.a] ^ by_node[r.b]).count("1") <= 4 for r in links)
    label = {n: n for n in by_node}
    for _ in by_node:
        for r in links:
            label[r.a] = label[r.b] = min(label[r.a], label[r.b])
    assert label == brute_groups(by_node, 4)


def test_first_of_each_group_and_empty_table(spark):
    df = spark.createDataFrame([(2, "same text here now", 1), (1, "same text here now", 2),
                                (1, "same text here now", 2), (7, None, 3)],
                               "doc_id long, text string, fp long")
    assert sorted(r.doc_id for r in simhash.first_of_each_group(df).collect()) == [1, 7]
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


def test_rows_without_an_id_and_repeated_ids_keep_one_row_per_group(spark):
    rows = [(None, "a text that nothing else resembles"), (4, "delivered again and again")] + \
        [(4, "delivered again and again")] * 50 + [(4, "another text under the same id"), (None, "one two three four"),
                                                  (9, "one two three four"), (None, "no id here"), (None, "no id here")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    kept = sorted(((r.doc_id, r.text) for r in simhash.first_of_each_group(df).collect()), key=str)
    assert kept == sorted({(None, "a text that nothing else resembles"), (4, "delivered again and again"),
                           (4, "another text under the same id"), (9, "one two three four"),
                           (None, "no id here")}, key=str)


def test_rows_without_an_id_link_nothing(spark):
    near = " ".join(f"word{i}" for i in range(300))
    rows = [(None, near), (None, near + " end"), (None, "shared text of five words"), (8, "shared text of five words"),
            (9, "shared text of five words")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 8), (8, 8), (9, 8)]
