"""Remove passages that repeat across documents, by hashing runs of lines and sentences.

A line is cut after each sentence and before each capitalised word, so a passage falls into
the same units wherever it was pasted in. The shortest runs of units with enough words for a
passage are normalised and hashed, and every digest keeps its earliest occurrence, by
document id and then place. Other occurrences are repeats, and are removed. What is removed
therefore stands elsewhere word for word, however short its units are, and lines that
unrelated documents share are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators.skew import heavy_from, spread_join
from cauce.session import stored

#: Words from which a run of units that repeats is removed.
PASSAGE_WORDS = 30
#: Occurrences of one passage that may go to one task.
TASK_PASSAGES = 50_000

_UPPER, _LOWER = "A-ZÀ-ÖØ-ÞΑ-ΩА-Я", "a-zß-öø-ÿα-ωа-я"
#: Marks that end a sentence or clause in scripts without capitals.
_MARKS = "。！？；，、؟۔،।॥"
_START = re.compile(
    rf"(?:^|\n|(?<=[{_LOWER}0-9][.!?])\s|\s(?=[{_UPPER}][^{_UPPER}])|(?<=[{_MARKS}])(?=[^{_MARKS}]))\s*(?=\S)")
#: Letters of scripts without spaces, two of which count as a word.
_DENSE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")


def _words(unit: list[str], dense: bool) -> int:
    return max(len(unit), len(_DENSE.findall("".join(unit))) // 2) if dense else len(unit)


def shortest_runs(sizes: list[int], least_words: int) -> list[tuple[int, int]]:
    """(first, last) of the runs of units, of ``sizes`` words each, that have ``least_words``
    words but not without their first or not without their last unit. They cover every longer run."""
    runs, first, words = set(), 0, 0
    for last, size in enumerate(sizes):
        words += size
        while words >= least_words:  # not without the last unit
            runs.add((first, last))
            words -= sizes[first]
            first += 1
    last, words = len(sizes) - 1, 0
    for first in range(len(sizes) - 1, -1, -1):
        words += sizes[first]
        while words >= least_words:  # not without the first unit
            runs.add((first, last))
            words -= sizes[last]
            last -= 1
    return sorted(runs)


def passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, start, end, word, n_words, digest, rest) of each shortest run of units with
    ``least_words`` words. Offsets are code points, ``end`` exclusive, and ``word`` is the
    number of words before it. White space and case do not change the digest, whose 128 bits
    ``digest`` and ``rest`` share."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                starts = [m.end() for m in _START.finditer(text)]
                bounds = [*starts, len(text)]
                units = [text[a:b].lower().split() for a, b in zip(bounds, bounds[1:])]
                written = [" ".join(u).encode("utf-8", "surrogatepass") for u in units]
                joined = b" ".join(written)
                at = [0, *accumulate(len(w) + 1 for w in written)]
                dense = _DENSE.search(text) is not None
                sizes = [_words(u, dense) for u in units]
                word = [0, *accumulate(sizes)]
                for a, b in shortest_runs(sizes, least_words):
                    digest = xxhash.xxh3_128_intdigest(joined[at[a]:at[b + 1] - 1])
                    rows.append((doc_id, bounds[a], bounds[b + 1], word[a], word[b + 1] - word[a],
                                 digest >> 64, digest & (1 << 64) - 1))
            columns = list(zip(*rows)) or [()] * 7
            types = [np.int64, np.int32, np.int32, np.int32, np.int32, np.uint64, np.uint64]
            arrays = [np.array(c, dtype=t) for c, t in zip(columns, types)]
            arrays[5:] = [a.view(np.int64) for a in arrays[5:]]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays],
                                             names=["doc_id", "start", "end", "word", "n_words", "digest", "rest"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, start int, end int, word int, n_words int, digest long, rest long"))


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per passage to remove: doc_id, start, end (code points), n_words, and
    kept_doc_id, the first document that holds the words the passage begins with.

    ``docs`` holds doc_id and text; other columns are not read. NULL and empty texts repeat
    nothing. Rows that repeat a doc_id and its text count as one document. A document whose
    text repeats inside itself loses the later occurrences too.
    """
    cut = stored(passages(docs, least_words), "text-passages")
    place = F.struct("doc_id", "start")
    first = stored(cut.groupBy("digest", "rest")
                   .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
                   .filter("first <> last")
                   .select("digest", F.col("rest").alias("_rest"), "first", "n"), "repeated-texts")
    # A passage that many documents share would fill the task that its digest goes to.
    repeats = (spread_join(cut, first.drop("n"), "digest", "inner", where=F.col("rest") == F.col("_rest"),
                           heavy=heavy_from(first, "digest", "n", TASK_PASSAGES))
               .filter(place != F.col("first"))
               .select("doc_id", "start", "end", "word", "n_words", F.col("first.doc_id").alias("kept"))
               .distinct())
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (repeats.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max(F.col("word") + F.col("n_words")) - F.min("word")).alias("n_words"),
                 F.min_by("kept", F.struct("start", "end")).alias("kept_doc_id"))
            .drop("run"))


def without_repeats(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``kept``: the (start, end) of
    each piece that stays, as offsets in the original text."""
    spans = (repeated_passages(docs, least_words).groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cut")))

    @F.pandas_udf("text string, kept array<struct<start:int,end:int>>")
    def pieces(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, cut in zip(texts, cuts):
            kept, at = [], 0
            for span in cut if cut is not None else []:
                kept.append((at, span["start"]))
                at = span["end"]
            kept = [(a, b) for a, b in [*kept, (at, len(text or ""))] if a < b]
            rows.append((None if text is None else "".join(text[a:b] for a, b in kept),
                         [{"start": a, "end": b} for a, b in kept]))
        return pd.DataFrame(rows, columns=["text", "kept"])

    return (docs.join(spans, "doc_id", "left").withColumn("_new", pieces("text", "_cut"))
            .select(*[F.col("_new.text") if c == "text" else F.col(c) for c in docs.columns if c != "kept"],
                    "_new.kept"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages to remove from the documents of ``folder``."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
