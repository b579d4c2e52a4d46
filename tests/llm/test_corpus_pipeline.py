"""The corpus pipeline over the small documents and a few made-up ones."""

from pyspark.sql import functions as F

import corpus_pipeline
from cauce.session import new_work_dir


def test_each_stage_takes_effect(spark, small):
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet")
    text = docs.filter("lang = 'en' AND length(text) BETWEEN 600 AND 3000").orderBy("doc_id").first().text
    item = benchmark.orderBy(F.desc(F.length("text"))).first().text
    kept = f"{text[:300]} write to made.up@example.org or call +34600123456 {text[::-1]}"
    planted = [(9_000_001, kept), (9_000_002, kept), (9_000_003, kept + " end"), (9_000_004, f"{text[300:]} {item} {text[:300]}"),
               (9_000_005, None), (9_000_006, "12 34 !!"), (None, None)]
    rows = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in planted],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in docs.schema])).write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(out.columns)
    rows = out.filter("doc_id > 9000000 OR doc_id IS NULL").collect()
    assert {r.doc_id for r in rows} <= {9_000_001}
    assert all("made.up@" not in r.text and "600123456" not in r.text for r in rows)
    left = out.select("doc_id").distinct().count()
    assert 0 < left < docs.count() and out.filter("text IS NULL").count() == 0
