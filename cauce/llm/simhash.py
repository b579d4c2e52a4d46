"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles'
hashes have it. Documents whose fingerprints differ in at most ``MAX_BITS`` bits are
linked, and groups are the connected components of those links.

Finding the links: cut a fingerprint into ``BLOCKS`` blocks. Four differing bits touch at
most four blocks, so of six blocks at least two agree. Each fingerprint is therefore
listed under every pair of its blocks, and only fingerprints listed together are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.components import link_components
from cauce.session import numbered, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 6
SEED = 42
#: Fingerprints compared in one task at once; larger buckets are split into parts of half
#: this size, and every pair of parts is compared.
TASK_FINGERPRINTS = 20_000
#: Hashes whose bits are counted at once, which bounds the memory of a very long text.
COUNTED_AT_ONCE = 50_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    last = ends[min(words, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        spans = zip(starts[at:min(n, at + COUNTED_AT_ONCE)].tolist(),
                    last[at:at + COUNTED_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; ``fp`` holds the 64 bits as a signed long.

    A-Z are lower-cased and words are what ASCII white space separates. A NULL text, and
    one without words, has fingerprint 0.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))],
                                             names=["doc_id", "fp"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fp long")


def _block_keys(blocks: int, max_bits: int) -> F.Column:
    """An array with one key per choice of ``blocks - max_bits`` blocks of column ``fp``:
    the choice's number, and the fingerprint with all other blocks cleared."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        mask -= (1 << 64) if mask >= 1 << 63 else 0
        keys.append(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def _spanning_links(fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly the fingerprints that links of at most ``max_bits`` bits
    connect. Breadth first: each fingerprint is compared only with those not yet reached,
    so a tight group of n near copies takes about n comparisons, not n squared."""
    left = np.arange(len(fps))
    links = []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= max_bits
            if near.any():
                found = left[near]
                links += [(int(nodes[at]), int(nodes[f])) for f in found]
                queue.extend(found)
                left = left[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` holds distinct fingerprints ``fp`` with a ``node`` id each. Returns links
    (a, b) between nodes whose components are those of all pairs within ``max_bits``.

    A bucket too large for one task is cut into parts by a hash, and every two parts meet
    in a task of their own, so no pair is lost and no task grows with the bucket.
    """
    listed = (prints.select("node", "fp", F.explode(_block_keys(max_bits + 2, max_bits)).alias("k"))
              .select("k.choice", "k.bits", "node", "fp"))
    sizes = (listed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    half = TASK_FINGERPRINTS // 2
    parts = F.when(F.col("n") <= TASK_FINGERPRINTS, 1).otherwise(F.ceil(F.col("n") / half))
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("i"), F.greatest("part", other).alias("j")))
    tasks = (listed.join(sizes, ["choice", "bits"])
             .withColumn("parts", parts.cast("long")).withColumn("part", part)
             .withColumn("m", F.explode(meets))
             .select("choice", "bits", "m.i", "m.j", "node", "fp"))
    keys = ["choice", "bits", "i", "j"]
    dealt = tasks.repartition(*keys).sortWithinPartitions(*keys)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is None:
                ready, rest = rest, None
            else:
                rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                rows = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows)]
                same = np.logical_and.reduce([c == c[-1] for c in rows[:4]])
                cut = len(same) - int(same[::-1].argmin()) if not same.all() else 0
                ready, rest = [c[:cut] for c in rows], [c[cut:] for c in rows]
            if ready is None or not len(ready[0]):
                continue
            change = np.logical_or.reduce([c[1:] != c[:-1] for c in ready[:4]])
            bounds = np.concatenate(([0], np.flatnonzero(change) + 1, [len(ready[0])]))
            nodes, fps = ready[4], ready[5].astype(np.int64).view(np.uint64)
            links = [x for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1
                     for x in _spanning_links(fps[a:b], nodes[a:b], max_bits)]
            if links:
                a, b = np.array(links, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the smallest doc_id
    that links of at most ``max_bits`` differing bits reach, the document itself
    included. Texts without words share fingerprint 0 and so one group. An empty table
    gives an empty result; repeated rows are returned as often as they came; columns other
    than the two named are not read. A row without a doc_id links nothing: it belongs to the
    group of its own fingerprint, or to none (NULL) if no document with an id has that one.

    Equal fingerprints are collapsed first, so exact copies never meet in a join.
    """
    prints = stored(fingerprints(docs, words, id_column, text_column), "fingerprints")
    nodes = stored(prints.filter("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    linked = link_components(near_links(nodes, max_bits), "a", "b", "component")
    groups = (nodes.join(linked, nodes["node"] == linked["a"], "left")
              .select("fp", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, "fp", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of every document in ``folder``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def first_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS,
                        max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: the one with the smallest doc_id.

    Rows are told apart by a number of their own, so one that was delivered many times stays
    once, and different texts with one doc_id all stay. A row whose doc_id is NULL is treated
    like any other, but stands for its group only if no row there has an id."""
    rows = numbered(docs, "numbered-documents", "_row")
    groups = near_duplicate_groups(rows, words, max_bits, id_column="_row")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    kept = (groups.join(rows.select(F.col("_row").alias("row"), F.col("doc_id").alias("id")),
                        F.col("row") == groups["doc_id"])
            .groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias("_row")))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
