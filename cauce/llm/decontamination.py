"""Benchmark passages in training documents, found with spaced seeds.

A mask such as ``1101011`` slides over the words; words under a 0 are ignored, so a
passage in which single words were substituted still shares most of its seeds (Ma et al.,
"PatternHunter", 2002). Seeds of documents and benchmark items are joined on their hash.
Hits of one item on one alignment mark an overlap, which counts if enough of its words are
equal. Where too few are, the longest part between two hits that has enough counts.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.transforms import fits_broadcast
from cauce.session import numbered, stored

#: No position is ignored by both masks. They have one length and begin and end with a 1.
MASKS = ("1101011", "1011101")
#: Words of an overlap that must be equal, as a share and as a number. A shorter item
#: must be covered whole.
SIMILARITY = 0.8
LEAST_WORDS = 10


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seeds(rows: DataFrame, key: str, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """(``key``, at, seed): the hash of the words that each mask sees from each word on.
    ``rows`` holds ``key`` and ``text``. Texts with fewer words than a mask have none."""
    span = len(masks[0])
    hashed = (rows.select(key, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("w"))
              .filter(F.size("w") >= span).withColumn("n", F.size("w") - span + 1))

    def seen(mask: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.xxhash64(
            F.lit(mask), *[F.get("w", i + k) for k, bit in enumerate(mask) if bit == "1"]))

    return (hashed.select(key, "n", F.posexplode(F.concat(*map(seen, masks))).alias("p", "seed"))
            .select(key, (F.col("p") % F.col("n")).alias("at"), "seed"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` that computes ``value`` once, also where lambdas inside read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(same: Column, masks: tuple[str, ...]) -> Column:
    """(n_words, equal, place) of the parts of an overlap that begin and end with a hit, where
    ``same`` says which of its words are equal and ``place`` is minus the part's first word.
    Parts that could grow by a hit one word further are left out: the longer ones are at
    least as equal."""
    span = len(masks[0])

    def hit(i: Column) -> Column:
        seen = [reduce(and_, [F.get(same, i + k) for k, bit in enumerate(mask) if bit == "1"])
                for mask in masks]
        return reduce(or_, seen)

    def edges(hits: Column, step: int, width: int) -> Column:
        """Where unbroken rows of hits end in one direction, with the equal words before."""
        outer = F.filter(hits, lambda i: ~F.array_contains(hits, i + step))
        return F.transform(outer, lambda i: F.struct(
            (i + width).alias("at"), F.size(F.filter(F.slice(same, 1, i + width), lambda x: x)).alias("before")))

    def between(starts: Column, ends: Column) -> Column:
        return F.flatten(F.transform(starts, lambda a: F.transform(
            F.filter(ends, lambda b: b["at"] > a["at"]), lambda b: F.struct(
                (b["at"] - a["at"]).alias("n_words"), (b["before"] - a["before"]).alias("equal"),
                (-a["at"]).alias("place")))))

    return _with(F.filter(F.sequence(F.lit(0), F.size(same) - span), hit), lambda hits: _with(
        edges(hits, 1, span), lambda ends: between(edges(hits, -1, 0), ends)))


def find_passages(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                  similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document and benchmark item that overlap: doc_id, item_id, start_word and
    n_words of the longest overlap in the document, and similarity, the share of its words
    that are equal.

    ``docs`` holds doc_id and text, ``benchmark`` item_id and text; other columns are not
    read. NULL texts and texts with fewer words than a mask overlap nothing. Repeated rows
    give one result. Clean documents give none.
    """
    docs, items = docs.select("doc_id", "text"), benchmark.select("item_id", "text").distinct()
    item_seeds = seeds(items, "item_id", masks).withColumnRenamed("at", "item_at")
    item_seeds = stored(item_seeds, "benchmark-seeds")
    if fits_broadcast(item_seeds):
        item_seeds = F.broadcast(item_seeds)
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    hits = stored(seeds(docs, "doc_id", masks).join(item_seeds, "seed")
                  .groupBy("doc_id", "item_id", shift)
                  .agg(F.min("at").alias("first"), (F.max("at") + len(masks[0]) - 1).alias("last")),
                  "benchmark-hits")

    hit_rows = F.broadcast(hits) if fits_broadcast(hits) else hits
    item_words = items.select("item_id", words(F.col("text")).alias("item"))
    if fits_broadcast(items):
        item_words = F.broadcast(item_words)
    compared = (docs.join(hit_rows, "doc_id").withColumn("doc", words(F.col("text"))).drop("text")
                .join(item_words, "item_id")
                .withColumn("least", F.least(F.lit(least_words), F.size("item")))
                .filter(F.col("last") - F.col("first") + 1 >= F.col("least"))
                .withColumn("same", F.transform(
                    F.sequence("first", "last"),
                    lambda i: F.get("doc", i) == F.get("item", i - F.col("shift"))))
                .select("doc_id", "item_id", "first", "least", "same"))
    whole = F.struct(F.size("same").alias("n_words"), F.size(F.filter("same", lambda x: x)).alias("equal"),
                     F.lit(0).alias("place"))

    def enough(part: Column) -> Column:
        return (part["equal"] >= similarity * part["n_words"]) & (part["n_words"] >= F.col("least"))

    longest = F.when(enough(whole), whole).otherwise(
        F.array_max(F.filter(_parts(F.col("same"), masks), enough)))
    overlaps = (compared.withColumn("part", longest).filter("part IS NOT NULL")
                .select("doc_id", "item_id", "part.n_words", "part.equal",
                        (F.col("first") - F.col("part.place")).alias("first")))
    best = F.max(F.struct("n_words", "equal", (-F.col("first")).alias("place"))).alias("best")
    return (overlaps.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.place")).alias("start_word"), "best.n_words",
                    (F.col("best.equal") / F.col("best.n_words")).alias("similarity")))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that overlap no benchmark item. Each row is judged by its own text,
    also where its doc_id is NULL or another row has it too."""
    rows = numbered(docs, "numbered-documents", "_row")
    found = find_passages(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    found = stored(found.select(F.col("doc_id").alias("_row")).distinct(), "contaminated")
    found = F.broadcast(found) if fits_broadcast(found) else found
    return rows.join(found, "_row", "left_anti").select(*docs.columns)


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps of every document in ``folder`` with every benchmark item there."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
