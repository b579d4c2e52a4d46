"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model. Both cut the same bytes,
so every token covers a range of them. An as-of merge finds, for the start of each token, the
token of the other side that covers it; the merges of both directions together give all
overlapping pairs. Where tokens of both sides end at the same byte, a group ends: the smallest
stretches that both sides cut out whole.

Over a whole corpus, the number of documents that link two token ids tells which token of one
vocabulary corresponds to which of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers as token_files
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators.skew import spread_join
from cauce.session import numbered, stored

#: Characters of text tokenized and merged at once, or one text if it is longer.
BATCH_CHARS = 500_000
#: Id pairs whose counts may be broadcast (16 bytes each); more are joined by shuffle.
MAX_BROADCAST_PAIRS = 1_000_000

#: How a byte-level BPE cuts texts into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space so long that tiktoken's pattern matcher may run out of stack. Texts that hold it
#: are encoded by the slower library, to the same ids.
_LONG_GAP = re.compile(r"\s{10000}")

ALIGNED = ("row long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable Latin-1
    characters for themselves, and those from U+0100 on for the others in turn."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """Both tokenizers from the contents of their files, which travel to the tasks as they are;
    each Python worker builds them once."""
    byte_bpe: str
    piece_model: bytes
    _built: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, byte_bpe_path: str, piece_path: str) -> Tokenizers:
        with open(byte_bpe_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
            return cls(a.read(), b.read())

    def __getstate__(self) -> dict:
        return {"byte_bpe": self.byte_bpe, "piece_model": self.piece_model, "_built": {}}

    def build(self) -> None:
        if self._built:
            return
        alphabet = _byte_alphabet()
        described = json.loads(self.byte_bpe)
        special = {t["content"] for t in described["added_tokens"]}
        # Merges are listed in the order of their ids, so an id is its token's rank.
        ranks = {bytes(map(alphabet.__getitem__, token)): i
                 for token, i in described["model"]["vocab"].items() if token not in special}
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        encoding = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        b_bytes = []
        for piece in map(pieces.id_to_piece, range(pieces.get_piece_size())):
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            b_bytes.append(bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode())
        n_a, n_b = len(a_bytes), len(b_bytes)
        # A token as it is written in a group: followed by a token of its side, or by none.
        written = [f"{i}{mark}" for n, last in ((n_a, "|"), (n_b, ";")) for mark in (",", last)
                   for i in range(n)]
        by_file = token_files.Tokenizer.from_str(self.byte_bpe)
        by_file.encode_special_tokens = True  # their strings in a text are plain text

        def encode_a(text: str) -> list[int]:
            if _LONG_GAP.search(text):
                return by_file.encode(text, add_special_tokens=False).ids
            return encoding.encode_ordinary(text)

        self._built.update(encode_a=encode_a,
                           encode_b=lambda text: pieces.encode(text, num_threads=1),
                           bytes=(a_bytes, b_bytes), written=written,
                           sizes=(np.array([*map(len, a_bytes)]), np.array([*map(len, b_bytes)])))

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        self.build()
        return self._built[name]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides over a space and ``text``. Both are empty if the text is NULL or
        empty, or if either side's tokens do not spell it byte for byte."""
        if not text:
            return [], []
        a, b, raw = self.encode_a(" " + text), self.encode_b(text), f" {text}".encode()
        spelled = [b"".join(map(table.__getitem__, ids)) for table, ids in zip(self.bytes, (a, b))]
        return (a, b) if spelled == [raw, raw] else ([], [])


def _side(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
    """One row per token: its document, id, and the bytes it covers, counted over the batch."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    end = sizes[flat].cumsum()
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [*map(len, ids)]), "id": flat,
                         "start": end - sizes[flat], "end": end, "token": np.arange(len(flat))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of every two tokens that share a byte, each pair once."""
    def covering(starts: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
        return pd.merge_asof(starts[["doc", "start"]], others[["doc", "start", "token"]],
                             on="start", by="doc")["token"].to_numpy()

    in_b, in_a = covering(a, b), covering(b, a)
    # Two tokens that start together are found from both sides.
    later = a["start"].to_numpy()[in_a] != b["start"].to_numpy()
    return np.concatenate([a["token"], in_a[later]]), np.concatenate([in_b, b["token"][later]])


def align(texts: list[str | None], tokenizers: Tokenizers) -> pa.RecordBatch:
    """The columns of ``ALIGNED`` but ``row``, for every text."""
    encoded = [tokenizers.encode(t) for t in texts]
    a, b = (_side([e[i] for e in encoded], tokenizers.sizes[i]) for i in (0, 1))
    n, (n_a, n_b) = len(texts), map(len, tokenizers.sizes)

    links_a, links_b = overlaps(a, b)
    doc = a["doc"].to_numpy()[links_a]
    pair = a["id"].to_numpy()[links_a] * n_b + b["id"].to_numpy()[links_b]
    distinct, times = np.unique(doc * (n_a * n_b) + pair, return_counts=True)
    of_doc, pairs = np.divmod(distinct, n_a * n_b)
    offsets = pa.array(np.searchsorted(of_doc, np.arange(n + 1)), pa.int32())

    # A group ends where both sides end. Within it stand the tokens of a, then those of b.
    ends, last_a, last_b = np.intersect1d(a["end"], b["end"], assume_unique=True, return_indices=True)
    group_a, group_b = np.searchsorted(ends, a["end"]), np.searchsorted(ends, b["end"])
    order = np.empty(len(a) + len(b), np.int64)
    order[a["token"] + np.concatenate([[0], last_b + 1])[group_a]] = \
        a["id"] + n_a * np.isin(a["token"], last_a, assume_unique=True)
    order[b["token"] + (last_a + 1)[group_b]] = \
        2 * n_a + b["id"] + n_b * np.isin(b["token"], last_b, assume_unique=True)
    tokens_a, tokens_b = (np.bincount(side["doc"], minlength=n) for side in (a, b))
    bounds = np.concatenate([[0], (tokens_a + tokens_b).cumsum()])
    written = tokenizers.written
    groups = ["".join(map(written.__getitem__, order[i:j].tolist()))[:-1]
              for i, j in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(tokens_a), pa.array(tokens_b),
         pa.array(np.bincount(a["doc"].to_numpy()[last_a], minlength=n)),
         pa.array(np.bincount(doc, minlength=n)), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(offsets, pa.array(pairs)),
         pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))],
        names=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """[first, last) of stretches of a batch with about ``BATCH_CHARS`` characters."""
    first, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text.as_py() or "")
        if chars >= BATCH_CHARS:
            yield first, i + 1
            first, chars = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def aligned_documents(docs: DataFrame, tokenizers: Tokenizers, digest: bool = False) -> DataFrame:
    """Per row of ``docs`` (row, text): the number of tokens of either side, of groups and of
    links, ``groups`` written like ``a1,a2|b1;a3|b2,b3`` (ids of A, then of B), and the distinct
    linked id pairs with how often each occurs. ``a * size of B's vocabulary + b`` is a pair.

    ``digest`` gives the SHA-256 of ``groups`` in its place. A text without tokens has zeros, an
    empty ``groups`` and no pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)  # two files of about 2 MB

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in _pieces(batch.column(1)):
                part = align(batch.column(1)[first:last].to_pylist(), shared.value)
                columns = [batch.column(0)[first:last], *part.columns]
                if digest:
                    columns[5] = pa.array([g and hashlib.sha256(g.encode()).hexdigest()
                                           for g in part.column("groups").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=["row", *part.schema.names])

    return docs.select("row", "text").mapInArrow(rows, ALIGNED)


def pair_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """(pair, documents, best): in how many documents each id pair is linked, and whether no
    other pair of its A id is in more."""
    counts = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
              .agg(F.count(F.lit(1)).alias("documents")))
    of_a = Window.partitionBy((F.col("pair") / n_b).cast("long"))  # at most n_b pairs each
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def token_links(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose id pair is
    in more documents than any other pair of that A id, or in as many), count_sum (over all
    links, the documents that hold their pair) and groups_sha256.

    Rows count as documents of their own, also if they repeat a doc_id or have none. NULL and
    empty texts, and those that either side cannot spell, have zeros and an empty digest. An
    empty table gives an empty result. Columns other than doc_id and text are not read.
    """
    rows = numbered(docs.select("doc_id", "text"), "texts", "row")
    aligned = stored(aligned_documents(rows, tokenizers, digest=True), "aligned-tokens")
    counts = stored(pair_counts(aligned, len(tokenizers.sizes[1])), "token-pairs")
    linked = (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
              .select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")))
    if counts.count() <= MAX_BROADCAST_PAIRS:
        found = linked.join(F.broadcast(counts), "pair")
    else:  # a pair of frequent tokens is in most documents
        found = spread_join(linked, counts, "pair", "inner")
    sums = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                    F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return (rows.select("row", "doc_id").join(aligned.drop("pairs", "times"), "row").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
                    F.col("groups").alias("groups_sha256")))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Token links of every document in ``folder``, between byte_bpe_50k.json and
    piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names."""
    root = os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.read(f"{root}/byte_bpe_50k.json", f"{root}/piece_bpe_32k.model")
    return token_links(spark.read.parquet(f"{folder}/documents.parquet"), tokenizers)
