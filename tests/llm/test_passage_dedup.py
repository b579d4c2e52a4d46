"""Texts in this file are made up for the tests."""

import random

from cauce.llm import passage_dedup
from cauce.llm.passage_dedup import repeated_passages, shortest_runs, without_repeats


def sentences(rnd, n):
    return " ".join(" ".join(f"w{rnd.randrange(10**6)}" for _ in range(rnd.randint(3, 12))).capitalize() + "."
                    for _ in range(n))


def test_planted_passages_are_removed_and_clean_documents_left(spark):
    rnd = random.Random(12)
    passage = sentences(rnd, 12)
    rows, holders = [], list(range(0, 60, 3))
    for doc in range(60):
        body = sentences(rnd, rnd.randint(2, 30)) + "\nReleased under a free licence for all.\n"
        if doc in holders:
            middle = body.index(" ") + 1
            body = body[:middle] + passage.replace(" ", rnd.choice([" ", "  "])) + " " + body[middle:]
        rows.append((body, doc, 1))
    rows += [(None, 100, 1), ("", 101, 1), (sentences(rnd, 5_000), 102, 1)]
    df = spark.createDataFrame(rows + rows[:1], "text string, doc_id long, start int")
    found = repeated_passages(df).collect()
    text = {d: t for t, d, _ in rows}
    assert sorted(r.doc_id for r in found) == holders[1:] and {r.kept_doc_id for r in found} == {0}
    for r in found:
        assert text[r.doc_id][r.start:r.end].split() == passage.split()
    for r in without_repeats(df).collect():
        whole = text[r.doc_id]
        assert r.text == (None if whole is None else "".join(whole[k.start:k.end] for k in r.kept))
        assert (whole == r.text) == (r.doc_id not in holders[1:]) and r.start == 1
    assert repeated_passages(df.limit(0)).count() == 0


def test_unique_short_lines_between_repeated_ones_stay(spark):
    rnd = random.Random(3)
    above, below = sentences(rnd, 8), sentences(rnd, 8)
    table = "\n".join(f"Row{i} x{i}" for i in range(40))
    df = spark.createDataFrame([(1, f"{above}\n{below}"), (2, f"{above}\n{table}\n{below}")],
                               "doc_id long, text string")
    assert {r.doc_id: r.text.strip() for r in without_repeats(df).collect()} == {1: f"{above}\n{below}", 2: table}


def test_passages_of_short_lines_are_found_only_where_their_order_repeats(spark):
    names = [f"Ann{i} Lee{i}" for i in range(40)]
    shuffled = random.Random(4).sample(names, len(names))
    df = spark.createDataFrame([(1, "\n".join(names)), (2, "\n".join(["Own line here", *names, "Last one"])),
                                (3, "\n".join(shuffled))], "doc_id long, text string")
    (r,) = repeated_passages(df).collect()
    assert (r.doc_id, r.n_words, r.kept_doc_id) == (2, 80, 1)


def test_shortest_runs_cover_every_longer_run():
    rnd = random.Random(5)
    for _ in range(300):
        sizes = [rnd.randint(1, 14) for _ in range(rnd.randint(0, 12))]
        runs = shortest_runs(sizes, 20)
        assert all(sum(sizes[a:b + 1]) >= 20 for a, b in runs)
        for a in range(len(sizes)):
            for b in range(a, len(sizes)):
                covered = {i for x, y in runs if a <= x and y <= b for i in range(x, y + 1)}
                assert covered == (set(range(a, b + 1)) if sum(sizes[a:b + 1]) >= 20 else set())


def test_passages_in_scripts_without_spaces_or_capitals(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "TASK_PASSAGES", 3)
    chinese = "昨天晚上孩子们走到河边，那里有一位老渔夫带着他的小船等着他们。他说水很冷，可是大家都想下去游泳，因为天气很热。后来他们坐在火边，听他讲从前的故事，一直到月亮升起来。"
    hindi = "कल शाम बच्चे नदी के किनारे गए। वहाँ एक बूढ़ा मछुआरा अपनी नाव के साथ उनका इंतज़ार कर रहा था। उसने कहा कि पानी बहुत ठंडा है। फिर वे आग के पास बैठे और पुरानी कहानियाँ सुनते रहे।"
    texts = [f"这是第{i}篇文章的开头，{'甲乙丙丁戊'[i]}在这里写了别的东西。{chinese}结尾也不一样{i}。" for i in range(5)]
    texts += [f"यह {i} पाठ है। {hindi} और अंत {i}" for i in range(5)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in passage_dedup.without_repeats(df).collect()}
    assert [i for i in left if chinese in left[i]] == [0] and [i for i in left if hindi in left[i]] == [5]
    assert all("结尾" in left[i] for i in range(5)) and left[4].startswith("这是第4篇文章")
