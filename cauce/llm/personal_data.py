"""Find and redact personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks (address parts, card checksums, digit counts) find the certain cases.
A skip-chain conditional random field adds those that a pattern misses but the rest of the
document gives away, such as a number that is written as a phone number elsewhere in it.

The field's nodes are a document's words that hold a digit or an at sign. Neighbouring
nodes are linked, and so are those that are written alike (Sutton and McCallum, "Collective
Segmentation and Labeling of Distant Entities", 2004). All occurrences of a word are linked to
one shared node, so the last is labelled with the same certainty as the first. Loopy sum-product
message passing over these links makes labels consistent across the document. Weights are
trained by pseudo-likelihood on the pattern labels of a bounded sample of documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LABELS = len(KINDS) + 1
#: Documents to train on: those with words worth labelling whose ids have the smallest hashes.
SAMPLE_DOCUMENTS = 5_000
#: Distinct training contexts kept, the most frequent first.
CONTEXTS = 20_000
#: Probability from which the field adds a span.
CONFIDENT = 0.9
#: Messages have settled when none changes by more; loops that never settle end after so many rounds.
SETTLED = 1e-3
MOST_ROUNDS = 200

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts at the start of a run of digits, so others need not be tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_EDGES = " .,;:!?\"'*#&%$|<>[]{}()"

Span = tuple[int, int, int]  # start, kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each domain with the longest run of allowed characters before its at sign."""
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def passes_checksum(digits: str) -> bool:
    """The checksum of card numbers (Luhn)."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The certain spans, by start, then kind."""
    if not _MARKED.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_checksum(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


@dataclass
class Nodes:
    """The words to label in some documents. ``label`` is -1 where no pattern covers the
    word; ``word`` numbers the different words of each document; ``links`` holds (node, later
    node, sort) rows, with each word linked to its next occurrence only."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    label: np.ndarray
    word: np.ndarray
    links: np.ndarray


def _shape(word: str) -> str:
    """Letters as ``a``, digits as ``9``, repeats up to their number's power of two. Words
    that mix them at length, such as digests, share one shape."""
    short = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", word))
    short = re.sub(r"(.)\1+", lambda m: m[1] + str(len(m[0]).bit_length()), short)
    return short if len(short) <= 20 else "mixed"


#: Characters from which words that are written alike are taken for the same number or name. A
#: year or a card's four digits say nothing about their next occurrence.
LEAST_ALIKE = 7


def nodes_of(texts: list[str], spans: list[list[Span]]) -> Nodes:
    rows, links, words = [], [], {}
    for doc, (text, known) in enumerate(zip(texts, spans)):
        if not _MARKED.search(text):
            continue
        alike: dict[str, int] = {}
        at, before = 0, None
        for i, m in enumerate(_WORD.finditer(text)):
            word = m[0].strip(_EDGES)
            if not _MARKED.search(word):
                continue
            start = m.start() + m[0].index(word)
            end = start + len(word)
            while at < len(known) and known[at][2] <= start:
                at += 1
            covered = next((k for a, k, b in known[at:at + len(KINDS)] if a < end and b > start), -1)
            node = len(rows)
            bare = re.sub(r"\W", "", word.lower())
            long = len(bare) >= LEAST_ALIKE
            rows.append((doc, start, end, _shape(word), covered,
                         words.setdefault((doc, bare if long else node), len(words))))
            if before is not None and before == i - 1:
                links.append((node - 1, node, 0))
            before = i
            for key in {f"={bare}" if long else f"~{_shape(word)}", f"~{_shape(word)}"}:
                if key in alike:
                    links.append((alike[key], node, 1 if key[0] == "=" else 2))
                alike[key] = node
    doc, start, end, shape, label, number = zip(*rows) if rows else ((), (), (), (), (), ())
    return Nodes(np.array(doc, dtype=np.int64), np.array(start, dtype=np.int64),
                 np.array(end, dtype=np.int64), np.array(shape, dtype=object),
                 np.array(label, dtype=np.int64), np.array(number, dtype=np.int64),
                 np.array(sorted(set(links)), dtype=np.int64).reshape(-1, 3))


@dataclass(frozen=True)
class Field:
    """Log-potentials: of labels per word shape, and of label pairs per sort of link
    (neighbours, equal words, words of one shape)."""

    shapes: dict[str, np.ndarray]
    pairs: np.ndarray

    def probabilities(self, nodes: Nodes) -> np.ndarray:
        """Label probabilities of every node, by message passing over all links at once.

        Occurrences of a word are linked to a node that they share. It has the labels that
        patterns gave the word in the document, if any did."""
        unknown = np.zeros(LABELS)
        own = np.array([self.shapes.get(s, unknown) for s in nodes.shape]).reshape(-1, LABELS)
        known = nodes.label >= 0
        own[known] = -30.0
        own[known, nodes.label[known]] = 0.0
        given = np.zeros((nodes.word.max(initial=-1) + 1, LABELS))
        np.add.at(given, (nodes.word[known], nodes.label[known]), 1.0)
        sure = given.any(axis=1)
        given[sure] = np.log(np.maximum(given[sure] / given[sure].sum(axis=1, keepdims=True), np.exp(-30.0)))
        own = np.concatenate((own, given))
        repeated = np.flatnonzero(~known & (np.bincount(nodes.word)[nodes.word] > 1))
        to_shared = np.stack((repeated, len(known) + nodes.word[repeated], np.ones_like(repeated)), axis=1)
        a, b, sort = np.concatenate((nodes.links[nodes.links[:, 2] != 1], to_shared)).T
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        potential = np.exp(self.pairs[np.concatenate((sort, sort))])
        back = np.concatenate((np.arange(len(a), 2 * len(a)), np.arange(len(a))))
        messages = np.zeros((len(source), LABELS))
        for _ in range(MOST_ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True, initial=-1e9))
            fresh = np.log(np.einsum("ei,eij->ej", sent, potential))
            fresh -= fresh.mean(axis=1, keepdims=True)
            change = np.abs(fresh - messages).max(initial=0.0)
            messages = 0.5 * messages + 0.5 * fresh
            if change <= SETTLED:
                break
        belief = own
        np.add.at(belief, target, messages)
        p = np.exp(belief - belief.max(axis=1, keepdims=True, initial=-1e9))
        return (p / p.sum(axis=1, keepdims=True))[:len(known)]


#: Log-potential of one label for words written alike, before anything is learned.
ALIKE = 10.0


def fit(contexts: pd.DataFrame, steps: int = 300) -> Field:
    """Maximise the pseudo-likelihood of weighted contexts: rows of ``shape``, ``label``,
    ``n`` and, per sort of link, the number of linked nodes of each label (``c0``, ``c1``...).

    Half of each context's weight goes to a copy without its shape, so that links are
    learned from too, and not only where a shape says nothing. Documents rarely repeat a number
    that patterns find, so the potentials of equal words start from ``ALIKE``, and are drawn
    back to it unless the contexts say otherwise."""
    names = sorted(set(contexts["shape"]))
    column = {s: i for i, s in enumerate(names)}
    shape = contexts["shape"].map(column).to_numpy(dtype=np.int64)
    linked = contexts[[f"c{i}" for i in range(3 * LABELS)]].to_numpy(dtype=float)
    truth = np.eye(LABELS)[contexts["label"].to_numpy(dtype=np.int64)]
    weight = contexts["n"].to_numpy(dtype=float)
    weight = weight / max(weight.sum(), 1.0) / 2
    prior = np.zeros((3, LABELS, LABELS))
    prior[1] = ALIKE * np.eye(LABELS)
    prior = prior.reshape(3 * LABELS, LABELS)
    own, pairs = np.zeros((len(names), LABELS)), prior.copy()
    speed = [np.full_like(own, 1e-8), np.full_like(pairs, 1e-8)]
    for _ in range(steps):
        grads = [1e-4 * own, 1e-3 * (pairs - prior)]
        for seen in (0.0, 1.0):
            logits = linked @ pairs + seen * own[shape]
            p = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-1e9))
            error = (p / p.sum(axis=1, keepdims=True) - truth) * weight[:, None]
            grads[1] += linked.T @ error
            if seen:
                np.add.at(grads[0], shape, error)
        for value, grad, past in zip((own, pairs), grads, speed):
            past += grad ** 2
            value -= 0.3 * grad / np.sqrt(past)
    pairs = pairs.reshape(3, LABELS, LABELS)
    return Field(dict(zip(names, own)), (pairs + pairs.transpose(0, 2, 1)) / 2)


def train(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Field:
    """Fit the field on the pattern labels of a sample of ``docs`` (doc_id, text).

    Equal contexts are counted in Spark, so what reaches the caller's process is bounded
    by ``CONTEXTS``, whatever the texts' length. Words that only repeat a known one are left
    out, as no pattern tells what they are. Rows that repeat a doc_id and its text count once, and
    rows without a doc_id teach nothing."""
    named = docs.filter(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull())
    chosen = named.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    columns = ["shape", "label", *(f"c{i}" for i in range(3 * LABELS))]
    kinds = ["string", *["int"] * (len(columns) - 1)]

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            nodes = nodes_of(texts, [pattern_spans(t) for t in texts])
            label = np.where(nodes.label < 0, OTHER, nodes.label)
            linked = np.zeros((len(label), 3, LABELS), dtype=np.int32)
            for a, b, sort in nodes.links:
                linked[a, sort, label[b]] += 1
                linked[b, sort, label[a]] += 1
            rows = pd.DataFrame(linked.reshape(len(label), 3 * LABELS), columns=columns[2:])
            rows.insert(0, "label", label.astype(np.int32))
            rows.insert(0, "shape", nodes.shape)
            known = np.bincount(nodes.word, nodes.label >= 0, minlength=1)
            yield rows[(nodes.label >= 0) | (known[nodes.word] == 0)]

    counted = (named.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text").distinct()
               .mapInPandas(contexts, ", ".join(f"{c} {k}" for c, k in zip(columns, kinds)))
               .groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), *columns).limit(CONTEXTS))
    return fit(counted.toPandas())


def added_spans(texts: list[str], certain: list[list[Span]], field: Field) -> list[list[Span]]:
    """Spans that only the field finds: runs of neighbouring words that it gives one kind
    with confidence, and that no certain span touches."""
    added: list[list[Span]] = [[] for _ in texts]
    nodes = nodes_of(texts, certain)
    if not len(nodes.doc) or (nodes.label >= 0).all():
        return added
    p = field.probabilities(nodes)
    kind = p.argmax(axis=1)
    open_ = (nodes.label < 0) & (kind != OTHER) & (p.max(axis=1) >= CONFIDENT)
    joined = {int(b) for a, b, sort in nodes.links if sort == 0}
    for i in np.flatnonzero(open_):
        spans = added[nodes.doc[i]]
        if i in joined and open_[i - 1] and kind[i - 1] == kind[i] and spans:
            spans[-1] = (spans[-1][0], int(kind[i]), int(nodes.end[i]))
        else:
            spans.append((int(nodes.start[i]), int(kind[i]), int(nodes.end[i])))
    return added


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


#: Texts labelled together, which bounds the memory of a task.
LABELLED_AT_ONCE = 500


def find(docs: DataFrame, field: Field, keep_text: bool = False) -> DataFrame:
    """Per row of ``docs``: doc_id, n_email, n_ip, n_card and n_phone (certain spans),
    base_sha256 (digest of the certain spans), spans (all of them, as
    ``kind:start:end`` by start, joined by commas; code points, end exclusive), n_added,
    and the ``redacted`` text if ``keep_text``. A NULL text counts as empty."""
    schema = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
              "spans string, n_added long") + ", redacted string" * keep_text

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), LABELLED_AT_ONCE):
                batch = whole.iloc[at:at + LABELLED_AT_ONCE]
                texts = [t or "" for t in batch["text"]]
                certain = [pattern_spans(t) for t in texts]
                added = added_spans(texts, certain, field)
                rows = []
                for i, text, base, more in zip(batch["doc_id"], texts, certain, added):
                    counts = [sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))]
                    digest = hashlib.sha256(_written(base).encode()).hexdigest()
                    row = [i, *counts, digest, _written(base + more), len(more)]
                    rows.append([*row, redact(text, base + more)] if keep_text else row)
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scanned, schema)


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind, as in ``<EMAIL>``. Overlapping spans become one."""
    parts, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind. A NULL text stays NULL.
    ``n_chars``, where there is one, counts the new text. Other columns stay as they are."""
    field = train(docs)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), LABELLED_AT_ONCE):
            known = [t or "" for t in texts.iloc[at:at + LABELLED_AT_ONCE]]
            certain = [pattern_spans(t) for t in known]
            more = added_spans(known, certain, field)
            out += [redact(t, a + b) for t, a, b in zip(known, certain, more)]
        return pd.Series(out, dtype=object)

    marked = F.col("text").rlike("[0-9@]")
    clean = docs.withColumn("text", F.when(marked, redacted("text")).otherwise(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find(docs, train(docs))
