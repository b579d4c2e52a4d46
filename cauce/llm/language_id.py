"""Language of documents, from averaged hashed subword embeddings and a linear softmax.

A text is lower-cased, everything but letters becomes a word boundary, and each run of
two to four characters is hashed to one of ``BUCKETS`` embeddings. Their average, through
a linear layer and a softmax, gives the probability of each language (Joulin et al., "Bag
of Tricks for Efficient Text Classification", 2017). Training runs in numpy on a bounded
sample of labelled documents; prediction runs in Spark tasks over whole texts.

A temperature fitted on documents kept out of training makes the probabilities honest,
and documents below a score that nearly all of those exceed are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 16
#: Labelled documents to train on: those whose ids have the smallest hashes.
SAMPLE_DOCUMENTS = 2_000
EPOCHS = 12
#: Share of the calibration documents that may score below the rejection limit.
REJECTED_SHARE = 0.001
#: The rejection limit never exceeds this score.
HIGHEST_LIMIT = 0.5
#: Shares of subwords are sent to training as half-precision numbers times this, to keep
#: small ones apart from 0.
SHARE = 256
#: Characters whose subwords are hashed at once, which bounds the memory of a long text.
HASHED_AT_ONCE = 1_000_000

_ASCII_LETTERS = np.zeros(128, dtype=np.uint32)
_ASCII_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_MULTIPLIER = np.uint32(0x9E3779B1)


def subword_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's subwords occur in the text; None if it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    total = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(text), HASHED_AT_ONCE):
        codes = np.frombuffer(text[at:at + HASHED_AT_ONCE + 3].lower().encode("utf-32-le", "surrogatepass"),
                              dtype=np.uint32)
        codes = np.where(codes < 128, _ASCII_LETTERS[np.minimum(codes, 127)], codes)
        codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
        mixed = codes
        for size in (2, 3, 4):
            mixed = mixed[:-1] * _MULTIPLIER + codes[size - 1:] + np.uint32(size)
            letters = (codes[:len(mixed)] > 0) | (codes[size - 1:] > 0)
            spread = (mixed[letters] ^ (mixed[letters] >> np.uint32(15))) * _MULTIPLIER
            total += np.bincount(spread >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return total if total.any() else None


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[b]`` are the logits that bucket ``b`` adds: its embedding times the linear
    layer, already divided by the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    limit: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, rejected)."""
        counts = subword_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0, True
        p = _softmax((counts @ self.weights / counts.sum() + self.bias)[None, :])[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.limit)


def fit(features: np.ndarray, labels: list[str], seed: int = 1) -> LanguageModel:
    """Train on rows of subword shares times ``SHARE``. Every fifth row calibrates the model."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 0.0)
    y = np.searchsorted(languages, labels)
    held = np.arange(len(y)) % 5 == 4
    learned = np.flatnonzero(~held)
    t = np.eye(len(languages), dtype=np.float32)[y]
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (features.shape[1], DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    # Languages weigh alike, however many documents each has.
    weight = (len(learned) / len(languages) / np.maximum(t[learned].sum(axis=0), 1))[y].astype(np.float32)
    for epoch in range(EPOCHS):
        step = 2.0 * (1 - epoch / EPOCHS)
        order = rng.permutation(learned)
        for rows in np.array_split(order, max(1, len(order) // 32)):
            x = features[rows].astype(np.float32) / SHARE
            hidden = x @ embed
            error = (_softmax(hidden @ out + bias) - t[rows]) * weight[rows, None] / max(1, len(rows))
            grad = x.T @ (error @ out.T)
            out -= step * hidden.T @ error
            bias -= 0.1 * step * error.sum(axis=0)
            embed -= step * len(languages) * 8 * grad
    logits = features[held].astype(np.float32) / SHARE @ embed @ out + bias
    truth = y[held]
    temperature, limit = 1.0, 0.0
    if len(truth):
        def loss(t):
            return -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        right = _softmax(logits / temperature)[np.arange(len(truth)), truth]
        limit = min(HIGHEST_LIMIT, float(np.quantile(right, REJECTED_SHARE)))
    return LanguageModel(languages, (embed @ out / temperature).astype(np.float64),
                         bias / temperature, limit)


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit a model on (doc_id, text, lang) rows. Rows without a language, or whose text has
    no letter, teach nothing, and nor do those without a doc_id. However often rows repeat a
    doc_id, one of them is learned from. Tasks hash the texts; the caller's process receives
    the ``sample`` rows' bounded counts, never a text."""
    named = labelled.filter("lang IS NOT NULL AND doc_id IS NOT NULL")
    chosen = (named.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, lang, subword_counts(text)) for i, text, lang in zip(*(c.to_pylist() for c in batch.columns))]
            rows = [(i, lang, (SHARE * c / c.sum()).astype(np.float16).tobytes()) for i, lang, c in rows if c is not None]
            ids, langs, shares = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(langs, pa.string()), pa.array(shares, pa.binary())],
                names=["doc_id", "lang", "shares"])

    one = F.min_by(F.struct("text", "lang"), F.xxhash64("text", "lang")).alias("row")
    rows = (named.join(F.broadcast(chosen), "doc_id", "left_semi").groupBy("doc_id").agg(one)
            .select(F.col("doc_id").cast("long"), "row.text", F.col("row.lang").cast("string").alias("lang"))
            .mapInArrow(counted, "doc_id long, lang string, shares binary")
            .toPandas().sort_values("doc_id", kind="stable"))
    features = np.frombuffer(b"".join(rows.pop("shares")), dtype=np.float16).reshape(-1, BUCKETS)
    return fit(features, rows["lang"].tolist())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns ``lang_pred``, ``score`` and ``rejected``, which replace
    columns of those names. Only ``text`` is used. A text that is NULL or has no letter is
    ``und`` with score 0, and rejected."""
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts],
                            columns=["lang_pred", "score", "rejected"])

    guess = "_predicted_language"
    return (docs.withColumn(guess, predicted("text"))
            .withColumns({c: F.col(f"{guess}.{c}") for c in ("lang_pred", "score", "rejected")})
            .drop(guess))


def held_out() -> F.Column:
    """True for the fifth of the documents that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def identify(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out, then predict all of them."""
    return predict(docs, train(docs.filter(~held_out())))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document in ``folder``, from its text alone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.filter(~held_out()))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
