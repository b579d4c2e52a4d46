"""Ranked full-text search with an index stratified by document length.

A document's length enters its score only through a rounded normaliser m, so documents with
equal m form a stratum in which a term's contribution depends on its frequency tf alone. The
index keeps each term's postings by stratum and, within one, by tf: an impact is computed once
for all documents that share it, and the highest tf bounds what a stratum can score. A query
visits strata from the highest bound down, until none can reach its k-th best document.

The index consists of segments of bounded size, each of which one task builds and searches.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.session import numbered, stored

TOP = 10
#: A segment is closed at this many documents or postings.
SEGMENT_DOCUMENTS = 20_000
SEGMENT_POSTINGS = 4_000_000
#: Terms of queries sent to the tasks at once; more queries are searched in further blocks.
BLOCK_TERMS = 200_000
#: Strata that a query visits first; each further visit takes twice as many.
FIRST_STRATA = 8

#: Digits, letters of any script and all other characters beyond ASCII.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

INDEX = "segment long, term string, n_docs int, m array<int>, tf array<int>, doc array<long>"
FOUND = "item long, item_id long, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, A-Z in lower case."""
    return _TERM.findall((text or b"").lower())


@dataclass(frozen=True)
class Index:
    """A stored index: ``segments`` as in ``INDEX``, the number of documents that have terms, and
    of all their terms.

    There is one row per segment and term. Its arrays run over the term's postings, sorted by m,
    tf and document; ``doc`` numbers the segment's documents by ascending doc_id. The row without
    a term lists these documents: m and doc_id of each.
    """
    segments: DataFrame
    n_docs: int
    n_terms: int


def _segment(number: int, ids: list[int | None], m: list[int], vocabulary: Iterable[bytes],
             term: list[int], tf: list[int], sizes: list[int]) -> pa.RecordBatch:
    by_id = np.array(sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i])))
    doc = np.repeat(by_id.argsort(), sizes)
    norms = np.array(m, np.int32)[by_id]
    term, tf = np.array(term), np.array(tf, np.int32)
    order = np.lexsort((doc, tf, norms[doc], term))
    ends = np.bincount(term).cumsum()
    offsets = pa.array(np.concatenate([[0], ends, [ends[-1] + len(ids)]]).astype(np.int32))
    columns = [np.concatenate([norms[doc][order], norms]), np.concatenate([tf[order], np.zeros_like(norms)])]
    docs = pa.concat_arrays([pa.array(doc[order]), pa.array([ids[i] for i in by_id], pa.int64())])
    named = pa.array([*vocabulary, None], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(named), number)), named, pa.array(np.diff(offsets).astype(np.int32)),
         *[pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns],
         pa.ListArray.from_arrays(offsets, docs)],
        names=["segment", "term", "n_docs", "m", "tf", "doc"])


def build_index(docs: DataFrame) -> Index:
    """Index every row of ``docs`` (doc_id, text). A NULL text, like one without terms, is in no
    posting. Rows count as documents of their own, also if they repeat a doc_id or have none."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(terms(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"docs": [len(n) - n.count(0)], "terms": [sum(n)]})

    total = (texts.select("text").mapInArrow(sizes, "docs long, terms long")
             .agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first())
    n_docs, n_terms = total

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)

        def empty() -> tuple:
            return [], [], defaultdict(count().__next__), [], [], []

        ids, m, vocabulary, term, tf, sizes = held = empty()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms(text.as_py())
                if not found:
                    continue
                counts = Counter(found)
                ids.append(doc_id)
                m.append(25 + 75 * len(found) * n_docs // n_terms)
                term.extend(map(vocabulary.__getitem__, counts))
                tf.extend(counts.values())
                sizes.append(len(counts))
                if len(ids) >= SEGMENT_DOCUMENTS or len(tf) >= SEGMENT_POSTINGS:
                    yield _segment(next(numbers), *held)
                    ids, m, vocabulary, term, tf, sizes = held = empty()
        if ids:
            yield _segment(next(numbers), *held)

    return Index(stored(texts.mapInArrow(segments, INDEX), "text-index"), n_docs, n_terms)


@dataclass
class Queries:
    """A block of queries: the number and id of each, the terms of all, and ``weights`` with a
    (position in ``terms``, weight) array pair per query."""
    numbers: list[int]
    ids: list[int | None]
    terms: list[str]
    weights: list[tuple[np.ndarray, np.ndarray]]


def weighted(index: Index, queries: DataFrame) -> DataFrame:
    """(item, item_id, term, weight) for each term of a query that a document has. ``item``
    numbers the distinct rows of ``queries``; a term's weight counts as often as it occurs."""
    rows = numbered(queries.select("item_id", "text").distinct(), "queries", "item")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, item_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                counts = Counter(terms(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(counts), pa.int64()), pa.array([item_id] * len(counts), pa.int64()),
                     pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())],
                    names=["item", "item_id", "term", "times"])

    asked = stored(rows.select("item", F.col("item_id").cast("long"), F.col("text").cast("binary"))
                   .mapInArrow(counted, "item long, item_id long, term string, times long"), "query-terms")
    found = (index.segments.select("term", "n_docs").join(asked.select("term").distinct(), "term")
             .groupBy("term").agg(F.sum("n_docs").alias("df")))
    rarity = F.floor(1000 * F.ln(F.lit(2.0 * index.n_docs + 2) / (2 * F.col("df") + 1)))
    return asked.join(found, "term").select("item", "item_id", "term", (rarity * F.col("times")).alias("weight"))


def _blocks(rows: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about ``BLOCK_TERMS`` terms, one of which is held at a time."""
    block, numbers = Queries([], [], [], []), defaultdict(count().__next__)
    for (item, item_id), group in groupby(rows.sort("item").toLocalIterator(), lambda r: (r.item, r.item_id)):
        pairs = [(numbers[r.term], r.weight) for r in group]
        block.numbers.append(item)
        block.ids.append(item_id)
        block.weights.append(tuple(np.array(pairs, np.int64).T))
        if sum(len(t) for t, _ in block.weights) >= BLOCK_TERMS:
            block.terms = list(numbers)
            yield block
            block, numbers = Queries([], [], [], []), defaultdict(count().__next__)
    if block.numbers:
        block.terms = list(numbers)
        yield block


def impacts(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _best(scores: np.ndarray, docs: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:top]
    return scores[order], docs[order]


def search_segment(rows: pd.DataFrame, queries: Queries, top: int) -> Iterator[tuple]:
    """(query's position, document's position, score) of each query's best documents in one
    segment, whose rows of ``INDEX`` for the queries' terms are given."""
    listed = rows["term"].isna()
    norms = rows.loc[listed, "m"].iloc[0]
    rows = rows[~listed]
    if not len(rows):
        return
    position = {t: i for i, t in enumerate(queries.terms)}
    term = np.repeat([position[t] for t in rows["term"]], rows["n_docs"])
    m, tf, doc = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("m", "tf", "doc"))
    strata = np.unique(norms)
    n = len(strata)
    cell = term * n + np.searchsorted(strata, m)
    order = np.argsort(cell, kind="stable")  # the terms' rows come in any order
    cell, tf, m, doc = cell[order], tf[order], m[order], doc[order]

    # One impact per stratum and tf of a term; the last of a stratum is the highest.
    starts = np.flatnonzero(np.diff(cell, prepend=-1) | np.diff(tf, prepend=-1))
    once = impacts(tf[starts], m[starts])
    impact = np.repeat(once, np.diff(starts, append=len(cell)))
    bounds = np.searchsorted(cell, np.arange(len(position) * n + 1))
    highest = np.where(np.diff(bounds) > 0, impact[bounds[1:] - 1], 0).reshape(-1, n)

    for query, (asked, weights) in enumerate(queries.weights):
        limit = weights @ highest[asked]
        by_limit = np.argsort(-limit, kind="stable")
        by_limit = by_limit[:np.count_nonzero(limit)]
        scores, docs, at, step = np.array([], np.int64), np.array([], np.int64), 0, FIRST_STRATA
        while at < len(by_limit):
            visited = by_limit[at:at + step]
            if len(scores) == top:
                visited = visited[limit[visited] >= scores[-1]]  # an equal score may have a smaller id
            if not len(visited):
                break
            cells = (asked[:, None] * n + visited).ravel()
            first, size = bounds[cells], bounds[cells + 1] - bounds[cells]
            postings = np.arange(size.sum()) + np.repeat(first - (size.cumsum() - size), size)
            total = np.zeros(len(norms), np.int64)
            np.add.at(total, doc[postings], impact[postings] * np.repeat(np.repeat(weights, len(visited)), size))
            found = np.flatnonzero(total >= max(1, scores[-1] if len(scores) == top else 1))
            scores, docs = _best(np.concatenate([scores, total[found]]), np.concatenate([docs, found]), top)
            at, step = at + step, 2 * step
        yield from ((query, d, s) for d, s in zip(docs.tolist(), scores.tolist()))


def _search_block(index: Index, block: Queries, top: int) -> DataFrame:
    """(item, item_id, doc_id, score) of each query's best documents in every segment."""
    spark = index.segments.sparkSession
    shared = spark.sparkContext.broadcast(block)

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        queries = shared.value
        ids = rows.loc[rows["term"].isna(), "doc"].iloc[0]
        best = [(queries.numbers[q], queries.ids[q], ids[d], s)
                for q, d, s in search_segment(rows, queries, top)]
        return (pd.DataFrame(best, columns=["item", "item_id", "doc_id", "score"])
                .astype({"item_id": "Int64", "doc_id": "Int64"}))

    wanted = spark.createDataFrame([(t,) for t in [*block.terms, None]], "wanted string")
    rows = index.segments.join(F.broadcast(wanted), F.col("term").eqNullSafe(F.col("wanted"))).drop("wanted")
    return rows.groupBy("segment").applyInPandas(searched, FOUND)


def search(index: Index, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents that score highest for each row of
    ``queries`` (item_id, text), equal scores by ascending doc_id with NULL last.

    Fewer documents with a score above 0 give fewer rows, a NULL text or an empty index none.
    Copies of a query count once; texts that share an item_id are ranked each on their own.
    """
    found = queries.sparkSession.createDataFrame([], FOUND)
    for block in _blocks(weighted(index, queries)):
        found = found.unionByName(stored(_search_block(index, block, top), "found-texts"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder`` that resemble each item of the benchmark most."""
    index = build_index(spark.read.parquet(f"{folder}/documents.parquet"))
    return search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
