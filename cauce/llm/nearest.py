"""Exact nearest vectors by inner product, with a KD-tree per shard.

Space is cut into cells at the medians of a bounded sample, and each cell into shards of bounded
size. A shard's tree is built once and stored. It splits at the median of the widest dimension and
keeps a tight box around every node. A query walks the nodes best first, by the highest inner
product that a node's box allows, and stops when that falls below its k-th best score. A first
pass over one shard of its most promising cell gives every query a k-th score to begin with. Then
it is sent only to cells whose boxes can reach that score.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.session import stored

SHARD_ROWS = 10_000
BLOCK_QUERIES = 20_000  # that a task holds beside one tree
CELLS = 1_024           # whose boxes every task holds
SAMPLE_ROWS = 10_000    # about so many at most, from which the cells are cut; every row is then placed in one
LEAF_ROWS = 128
TOP = 5
SCALE = 256


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): each component times ``scale``, rounded down. Vectors that are NULL,
    empty, or hold a NULL, infinite or NaN component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.size("embedding") > 0).filter(finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


class KdTree:
    """Nodes as arrays: ``low`` and ``high`` corners, children, and rows [first, last)."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        order = np.arange(len(ids))
        low, high, spans, self.children = [], [], [], []
        pending = [(0, len(ids), -1)]
        while pending:
            first, last, parent = pending.pop()
            rows = vectors[order[first:last]]
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            spans.append((first, last))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(len(spans) - 1)
            if last - first > LEAF_ROWS and (low[-1] != high[-1]).any():
                widest = int((high[-1] - low[-1]).argmax())
                middle = (last - first) // 2
                order[first:last] = order[first:last][np.argpartition(rows[:, widest], middle)]
                pending += [(first, first + middle, len(spans) - 1), (first + middle, last, len(spans) - 1)]
        self.low, self.high, self.spans = np.array(low), np.array(high), spans
        self.vectors, self.ids = vectors[order], ids[order]

    def search(self, queries: np.ndarray, ids: np.ndarray, floors: np.ndarray,
               top: int) -> Iterator[tuple[int, int, int]]:
        """(query id, candidate id, score) of each query's best candidates in this tree that
        score at least its floor; ties go to the smaller id."""
        largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in (self.low[0], self.high[0], queries)]
        # Doubles where every inner product is exact in them, else whole numbers.
        kind = float if max(largest[:2]) * largest[2] * queries.shape[1] < 2 ** 53 else object
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        bounds = np.maximum(queries, 0) @ self.high.astype(kind).T + np.minimum(queries, 0) @ self.low.astype(kind).T
        for query, own, floor, bound in zip(queries, ids, floors, bounds):
            best: list[tuple[int, int]] = []  # (score, -id), the worst first
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= floor:
                _, node = heapq.heappop(heap)
                if self.children[node]:
                    for child in self.children[node]:
                        if bound[child] >= floor:
                            heapq.heappush(heap, (-bound[child], child))
                    continue
                first, last = self.spans[node]
                scores = vectors[first:last] @ query
                for i in np.flatnonzero(scores >= floor):
                    candidate = (int(scores[i]), -int(self.ids[first + i]))
                    if candidate[1] == -own or len(best) == top and candidate <= best[0]:
                        continue
                    (heapq.heappushpop if len(best) == top else heapq.heappush)(best, candidate)
                    if len(best) == top:
                        floor = max(floor, best[0][0])
            yield from ((int(own), -i, s) for s, i in best)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.int64)


def _cut(rows: np.ndarray, cells: int, first: int) -> tuple | int:
    """Cut the space of ``rows`` into up to ``cells`` cells, numbered from ``first``: (dimension,
    value, cells below it, the others), or the number of a cell."""
    spread = rows.max(axis=0).astype(float) - rows.min(axis=0)
    if cells == 1 or not spread.any():
        return first
    widest, below = int(spread.argmax()), cells // 2
    values = np.sort(rows[:, widest])
    value = max(values[len(values) * below // cells], values[values > values[0]][0])
    low = rows[:, widest] < value
    return widest, int(value), _cut(rows[low], below, first), _cut(rows[~low], cells - below, first + below)


def _cuts(vectors: DataFrame) -> dict[int, tuple | int]:
    """Cells for each vector length in a sample, ``CELLS`` at most in all."""
    rows = vectors.count()
    one_in = F.lit(max(1, -(-rows // SAMPLE_ROWS)))
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), one_in) == 0).select("v").toPandas()["v"]
    wanted, first, cuts = min(CELLS, -(-rows // SHARD_ROWS)), 0, {}
    for size, same in sorted(sample.groupby(sample.map(len)), key=lambda group: -len(group[1])):
        if first < CELLS:
            cells = min(CELLS - first, max(1, wanted * len(same) // len(sample)))
            cuts[size] = _cut(_matrix(same), cells, first)
            first += cells
    return cuts


def _cell_of(cuts: dict[int, tuple | int]) -> Callable[[str], Column]:
    """The cell of a vector. Lengths that have no cells of their own share others by number."""
    def place(cut: tuple | int, rows: np.ndarray, at: np.ndarray, cells: np.ndarray) -> None:
        if isinstance(cut, int):
            cells[at] = cut
            return
        low = rows[at, cut[0]] < cut[1]
        place(cut[2], rows, at[low], cells)
        place(cut[3], rows, at[~low], cells)

    def cell(vectors: pd.Series) -> pd.Series:
        found = pd.Series(0, vectors.index)
        for size, same in vectors.groupby(vectors.map(len)):
            cells = np.full(len(same), CELLS + size % CELLS)
            if size in cuts:
                place(cuts[size], _matrix(same), np.arange(len(same)), cells)
            found[same.index] = cells
        return found

    return F.pandas_udf(cell, "int")


def _reached(boxes: dict[int, tuple], only_best: bool) -> Callable[..., Column]:
    """The cells whose boxes allow a vector a score of its floor or more, or the one that allows
    the highest. ``boxes`` gives, by vector length, cells with their low and high corners."""
    def reached(vectors: pd.Series, floors: pd.Series) -> pd.Series:
        found = pd.Series(None, vectors.index, dtype=object)
        for size, same in vectors.groupby(vectors.map(len)):
            if size not in boxes:
                found[same.index] = [[CELLS + size % CELLS]] * len(same)
                continue
            cells, low, high = boxes[size]
            rows = _matrix(same).astype(float)
            up, down = np.maximum(rows, 0), np.minimum(rows, 0)
            rounding = np.abs(rows) @ np.maximum(np.abs(low), np.abs(high)).T * 1e-12
            bounds = up @ high.T + down @ low.T + rounding
            found[same.index] = ([[int(cells[i])] for i in bounds.argmax(axis=1)] if only_best else
                                 [cells[b >= f].tolist() for b, f in zip(bounds, floors[same.index])])
        return found

    return F.pandas_udf(reached, "array<int>")


def _trees(placed: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per shard: (size, cell, part), the corners of its box, and its tree."""
    def build(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        tree = KdTree(_matrix(shard["v"]), shard["vec_id"].to_numpy())
        return pd.DataFrame([[*key, tree.low[0], tree.high[0], pickle.dumps(tree)]],
                            columns=["size", "cell", "part", "low", "high", "tree"])

    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return (placed.join(F.broadcast(parts), "cell").withColumn("part", part).groupBy("size", "cell", "part")
            .applyInPandas(build, "size int, cell int, part long, low array<long>, high array<long>, tree binary"))


def _boxes(trees: DataFrame) -> dict[int, tuple]:
    """The boxes of the numbered cells: ``CELLS`` at most."""
    corners = (trees.filter(F.col("cell") < CELLS)
               .select("size", "cell", F.posexplode(F.arrays_zip("low", "high")).alias("d", "c"))
               .groupBy("size", "cell", "d").agg(F.min("c.low").alias("low"), F.max("c.high").alias("high"))
               .groupBy("size", "cell").agg(F.sort_array(F.collect_list(F.struct("d", "low", "high"))).alias("box")))
    boxes: dict[int, list] = {}
    for r in corners.collect():
        boxes.setdefault(r["size"], []).append((r.cell, [c.low for c in r.box], [c.high for c in r.box]))
    return {size: (np.array(cells), np.array(low, float), np.array(high, float))
            for size, (cells, low, high) in ((s, zip(*rows)) for s, rows in boxes.items())}


def _search(trees: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """Search the shard (size, cell, part) of every row of ``queries``. A tree is sent once to
    each block of queries that needs it."""
    def searched(key: tuple, shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows: list = []
        if len(shard) and len(block):
            rows = list(pickle.loads(shard["tree"].iloc[0]).search(
                _matrix(block["v"]), block["vec_id"].to_numpy(), block["floor"].to_numpy(), top))
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    shard = ["size", "cell", "part"]
    needed = trees.select(*shard, "tree").join(queries.select(*shard, F.col("block").alias("asking")).distinct(), shard)
    return (needed.groupBy(*shard, "asking").cogroup(queries.groupBy(*shard, "block"))
            .applyInPandas(searched, "query_id long, vec_id long, score long"))


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``top`` rows of
    ``vectors`` with the highest inner product, ties to the smaller vec_id. Both hold (vec_id,
    v) with whole numbers; a query never finds its own vec_id, and only vectors of its length.
    Rows that repeat a vec_id count once, with the least of their vectors; those without one take
    no part. Fewer candidates give fewer rows; an empty table gives none."""
    vectors, queries = (df.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("v").alias("v"))
                        for df in (vectors, queries))
    vectors = stored(vectors, "vectors")
    placed = stored(vectors.select("vec_id", "v", F.size("v").alias("size"), _cell_of(_cuts(vectors))("v").alias("cell")),
                    "placed-vectors")
    parts = stored(placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("parts")), "cell-parts")
    trees = stored(_trees(placed, parts), "trees")
    boxes = _boxes(trees)

    # Each query begins in one shard; its k-th score there is its floor for all others.
    floor = F.lit(-2 ** 63).cast("long")
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    begun = stored(queries.select("vec_id", "v", F.size("v").alias("size"), floor.alias("floor"),
                                  F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"),
                                  F.explode(_reached(boxes, only_best=True)("v", floor)).alias("cell"))
                   .join(F.broadcast(parts), "cell")
                   .withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.col("parts"))).drop("parts"), "queries")
    found = _search(trees, begun, top)
    if trees.count() > 1:
        found = stored(found, "nearest")
        floors = (found.groupBy(F.col("query_id").alias("vec_id"))
                  .agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= top).drop("n"))
        home = F.struct("cell", "part")
        others = (begun.withColumn("home", home).join(floors, "vec_id", "left")
                  .withColumn("floor", F.coalesce("kth", "floor")).drop("kth", "part")
                  .withColumn("cell", F.explode(_reached(boxes, only_best=False)("v", "floor")))
                  .join(F.broadcast(parts), "cell")
                  .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                  .filter(home != F.col("home")).drop("home", "parts"))
        found = found.unionByName(_search(trees, stored(others, "queries-by-shard"), top))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every fiftieth one in ``folder``."""
    vectors = quantised(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
