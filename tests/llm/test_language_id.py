"""Held-out accuracy of the language model; texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from cauce.llm import language_id

WORDS = {"en": "the of and that with thing water under light stone".split(),
         "de": "der und nicht schön über Straße wasser licht stein zwischen".split(),
         "es": "el que señor año agua luz piedra entre cuando porque".split()}


def made_up(n=400):
    rnd = random.Random(2)
    rows = []
    for i in range(n):
        lang = rnd.choice(["en", "en", "en", "de", "es"])
        rows.append((i, " ".join(rnd.choices(WORDS[lang], k=rnd.randint(4, 60))), lang, "x"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    odd = [(10_000, None, "en", "x"), (10_001, "", None, "x"), (10_002, "12 ?! 3", "de", "x"),
           (10_003, "the light of the stone " * 60_000, None, "x")]
    df = spark.createDataFrame(made_up() + odd, "doc_id long, text string, lang string, score string")
    rows = {r.doc_id: r for r in language_id.identify(df).withColumn("out", language_id.held_out()).collect()}
    assert len(rows) == 404
    for i in (10_000, 10_001, 10_002):
        assert (rows[i].lang_pred, rows[i].score, rows[i].rejected) == ("und", 0.0, True)
    assert rows[10_003].lang_pred == "en" and not rows[10_003].rejected
    held = [r for r in rows.values() if r.out and r.doc_id < 10_000]
    assert len(held) > 50 and sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_labels_of_held_out_documents_are_never_used(spark):
    df = spark.createDataFrame(made_up(200), "doc_id long, text string, lang string, score string")
    spoilt = df.withColumn("lang", F.when(language_id.held_out(), F.lit("zz")).otherwise(F.col("lang")))
    def result(d):
        return sorted((r.doc_id, r.lang_pred, r.score) for r in language_id.identify(d).collect())
    assert result(df) == result(spoilt)


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.identify(df).collect()] == ["und"]
    assert language_id.identify(df.limit(0)).count() == 0


def test_a_row_sent_again_and_again_teaches_once(spark):
    rows = made_up(150) + [(1_001, "the light of the stone and that water", "en", "x")] * 2_500
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = language_id.predict(df.filter("doc_id < 1000"), language_id.train(df, sample=300)).collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.97 * len(got)
