"""Texts in this file are made up for the tests."""

import random

from cauce.llm import decontamination as decon


def test_planted_passages_are_found_and_clean_documents_left(spark):
    rnd = random.Random(11)
    vocabulary = ["the", "of", "and", "a"] * 30 + [f"word{i}" for i in range(500)]

    def text(n):
        return [rnd.choice(vocabulary) for _ in range(n)]

    items = {i: text(rnd.randint(14, 60)) for i in range(20)} | {90: text(3), 91: []}
    rows, planted = [], set()
    for doc in range(300):
        body = text(rnd.choice([5, 80, 600]))
        if doc % 3 == 0:
            item = doc % 20
            passage = list(items[item])
            for at in range(4, len(passage), 9):  # every ninth word is substituted
                passage[at] = f"swapped{at}"
            cut = rnd.randrange(len(body))
            body[cut:cut] = passage
            planted.add((doc, item))
        rows.append((" ".join(body), doc, 7))
    rows += [(None, 1_000, 7), ("", 1_001, 7), (" ".join(items[2]).upper().replace(" ", ",\n "), 1_002, 7)]
    rows.append((" ".join(text(40_000) + items[3]), 1_003, 7))
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "text string, doc_id long, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t), "x") for i, t in items.items()] + [(92, None, "x")],
                                  "item_id long, text string, doc_id string")
    found = decon.find_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted | {(1_002, 2), (1_003, 3)}
    assert len(found) == len(planted) + 2 and all(0.8 <= r.similarity <= 1 for r in found)
    whole = next(r for r in found if r.doc_id == 1_003)
    assert (whole.start_word, whole.n_words, whole.similarity) == (40_000, len(items[3]), 1.0)
    kept = decon.without_passages(docs, bench)
    assert kept.columns == ["doc_id", "text", "item_id"] or kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for _, d, _ in rows} - {d for d, _ in planted} - {1_002, 1_003}
    assert decon.find_passages(docs.limit(0), bench).count() == 0
    assert decon.find_passages(docs, bench.limit(0)).count() == 0


def test_exact_parts_count_where_the_whole_overlap_does_not(spark):
    item = [f"item{i}" for i in range(59)]
    own = [f"own{i}" for i in range(59)]
    gap = item[:30] + own[30:44] + item[44:]
    ragged = [w if i < 12 or "1101011"[(i - 12) % 7] == "1" else own[i] for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(["x", "y", *gap])), (2, " ".join(ragged)),
                                  (3, " ".join(item[:8] + own[8:50] + item[50:58]))], "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in decon.find_passages(docs, bench).collect()}
    assert set(found) == {1, 2}
    assert (found[1].start_word, found[1].n_words, found[1].similarity) == (2, 30, 1.0)
    assert found[2].start_word == 0 and found[2].n_words >= 12 and found[2].similarity >= 0.8


def test_rows_are_judged_by_their_own_text_whatever_their_id(spark):
    item = " ".join(f"item{i}" for i in range(20))
    docs = spark.createDataFrame([(None, item), (None, "clean"), (3, item), (3, "clean too")], "doc_id long, text string")
    bench = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert {(r.doc_id, r.text) for r in decon.without_passages(docs, bench).collect()} == {(None, "clean"), (3, "clean too")}
