"""Mix sources to target shares of words by repeating documents.

Words are summed per source. A source's target over its own words is its repetition rate:
each of its documents is taken floor(rate) times, and once more with a probability equal
to the rate's fraction. That draw is a hash of the document's id and a seed, so reruns
take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators.transforms import fits_broadcast
from cauce.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Words to take, as a share of all words.
BUDGET = 1.5
#: No source is repeated more often than this.
MOST_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_order(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """``df`` with each row's place (from 0) in the order of ``column``, NULL last.

    The rows are sorted over all tasks and stored. Places count within a sorted part, after
    the sizes of the parts before it, so no task sees more than its part.
    """
    ranked = stored(df.repartitionByRange(F.col(column).asc_nulls_last())
                    .withColumn("part", F.spark_partition_id()), "ordered")
    before = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    offsets = before.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col(column).asc_nulls_last())) - 1
    return (ranked.join(F.broadcast(offsets), "part")
            .withColumn(position, F.col("offset") + within).drop("part", "offset"))


def targets(sources: DataFrame, budget: float = BUDGET,
            most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sources`` holds (source, source_size, weight); add ``target``.

    The budget, a share of all words, is split by weight. A source that would be repeated
    more than ``most_repeats`` times stops there, and its excess is split again among the
    others, until none is above or all have stopped.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0  # words per unit of weight
    while True:
        full = cap <= F.col("weight") * F.lit(share)
        used, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            break
        higher = (budget * total - (used or 0.0)) / weight
        if higher <= share * (1 + 1e-12):
            break
        share = higher
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(share)))


def copies(docs: DataFrame, mixed: DataFrame, seed: int = 42) -> DataFrame:
    """Join ``docs`` with their source's row of ``mixed`` and add ``copies``, the number of
    times that the mix takes the document."""
    look = F.broadcast(mixed) if fits_broadcast(mixed) else mixed
    look = look.withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # 53 bits of the hash are a uniform number below 1.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (docs.join(look, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Targets of the sources of ``sized`` (source, size), weighted in order of name."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = in_order(totals, "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("position") % len(weights) + 1).cast("int"))
    return targets(stored(ranked.select("source", "source_size", weight.alias("weight")), "sources"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 42) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with ``copy`` (from 1).

    Sources are mixed by words, a NULL source being one of them. Documents without words
    follow their source's rate; a source without any word gives nothing. Repeated rows
    draw alike.
    """
    sized = docs.select("source", word_count(F.col("text")).alias("size"))
    taken = copies(docs, source_targets(sized, weights).select("source", "source_size", "target"), seed)
    return (taken.filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*docs.columns, "copy"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document in ``folder``, in words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    taken = copies(sized, source_targets(sized).select("source", "source_size", "target"))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
