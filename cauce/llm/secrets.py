"""Credentials in texts, as DataFrame operations only.

Three patterns find the certain cases: values assigned to a telling name, access keys of a
known form, and long hexadecimal strings. Beside them, every long unbroken string is
scanned with a sliding window; where the window's Shannon entropy exceeds the limit of the
string's character class, it looks random and is reported too, unless an allow-list
pattern matches it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.decontamination import _with

_NAMED = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?")
#: Pattern of each kind, and what a match must satisfy besides.
KINDS = {
    "assign": (_NAMED + "[A-Za-z0-9+/_.=-]+",
               lambda m: F.length(F.regexp_extract(m, _NAMED + "([A-Za-z0-9+/_.=-]+)", 1)) >= 6),
    "access": ("AKIA[A-Z0-9]{16,}", None),
    "hex": ("[0-9a-f]{24,}", None),
}
WINDOW = 20
CANDIDATE = f"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Bits per character from which a window looks random, by class: pattern of the whole
#: string, limit. The first class that matches counts. Of random strings of ``WINDOW``
#: characters of a class (10, 16, 26, 52, 36 and 62 different ones), 95% reach its limit.
CLASSES = (("[0-9]+", 2.64), ("[0-9a-fA-F]+", 3.04), ("(?:[a-z_-]+|[A-Z_-]+)", 3.38), ("[A-Za-z_-]+", 3.68),
           ("(?:[a-z0-9]+|[A-Z0-9]+)", 3.54), (".+", 3.78))
#: Strings that only look random: ordered alphabets, placeholders, words joined by dashes,
#: slashes or capitals.
ALLOWED = ("(?i)abcdefgh|12345678|example|placeholder|changeme",
           "^(?=[A-Za-z]+[-_/])(?!.*[-_/]{2})[A-Za-z_/-]+(?<=[A-Za-z])$", "^(?!.*[A-Z]{2})(?=.*[A-Z])[A-Za-z]*[a-z]$")

_SPAN = "struct<start:int,kind:int,end:int>"
#: Items that ``_running`` takes through one inner loop.
_BLOCK = 128


def _running(items: Column, zero: Column, step: Callable[[Column, Column], tuple[Column, Column]],
             kind: str) -> Column:
    """One value of type ``kind`` per item: ``step`` makes it, and what the next item starts with,
    from what the one before left and the item.

    Adding to an array copies it. Values are therefore gathered in blocks, whose arrays are put
    together at the end, so the time stays in proportion to the number of items.
    """
    def add(seen: Column, item: Column) -> Column:
        carry, value = step(seen["carry"], item)
        return F.struct(carry.alias("carry"), F.concat(seen["out"], F.array(value)).alias("out"))

    def add_block(seen: Column, block: Column) -> Column:
        start = F.struct(seen["carry"].alias("carry"), F.array().cast(f"array<{kind}>").alias("out"))
        return _with(F.aggregate(block, start, add), lambda done: F.struct(
            done["carry"].alias("carry"), F.concat(seen["out"], F.array(done["out"])).alias("out")))

    def in_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK))
        empty = F.struct(zero.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.aggregate(F.transform(starts, lambda i: F.slice(items, i, _BLOCK)), empty, add_block,
                           lambda seen: F.flatten(seen["out"]))

    return _with(items, in_blocks)


def _spans(text: Column, pattern: str, kind: int, keep: object = None) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end) in code points. The text is cut
    into pairs of what precedes a match and the match, whose lengths add up to offsets."""
    cut = f"(?s)(.*?)({pattern}|\\z)"
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(cut), F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, F.lit(cut), F.lit(2)).alias("match"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        wanted = (pair["match"] != "") & (keep(pair["match"]) if keep else F.lit(True))
        return end, F.when(wanted, F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))

    found = F.array_compact(_running(pairs, F.lit(0), step, _SPAN))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _apart(spans: Column, base: Column) -> Column:
    """Those of ``spans`` that no span of ``base`` touches. All are ordered by start; one pass
    remembers the furthest end of a base span so far, one from the back the next start."""
    kind = len(KINDS)

    def touched_before(reached: Column, s: Column) -> tuple[Column, Column]:
        own = s["kind"] == kind
        return (F.when(own, reached).otherwise(F.greatest(reached, s["end"])),
                F.when(~own | (s["start"] >= reached), s))

    def touched_after(following: Column, s: Column) -> tuple[Column, Column]:
        own = s["kind"] == kind
        return F.when(own, following).otherwise(s["start"]), F.when(own & (s["end"] <= following), s)

    left = F.array_compact(_running(F.array_sort(F.concat(base, spans)), F.lit(0), touched_before, _SPAN))
    free = F.array_compact(_running(F.reverse(left), F.lit(2**31 - 1), touched_after, _SPAN))
    return F.when((F.size(spans) == 0) | (F.size(base) == 0), spans).otherwise(free)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters.

    Sliding on by one character changes two counts, and only their terms of the sum.
    """
    def term(n: Column) -> Column:
        return n * F.log2(F.greatest(n, F.lit(1)))

    def scanned(chars: Column) -> Column:
        def step(seen: Column, i: Column) -> Column:
            new, old = F.get(chars, i), F.when(i >= window, F.get(chars, i - window))
            n_new = F.element_at(seen["counts"], new)
            n_old = F.element_at(seen["counts"], old)
            change = (term(n_new + 1) - term(n_new)
                      + F.coalesce(term(n_old - 1) - term(n_old), F.lit(0.0)))
            total = seen["total"] + F.when(new.eqNullSafe(old), F.lit(0.0)).otherwise(change)
            counts = F.transform_values(seen["counts"], lambda c, n: (
                n + (c == new).cast("int") - F.coalesce((c == old).cast("int"), F.lit(0))))
            here = F.lit(math.log2(window)) - total / window
            return F.struct(F.when(new.eqNullSafe(old), seen["counts"]).otherwise(counts).alias("counts"),
                            total.alias("total"),
                            F.when(i >= window - 1, F.greatest(seen["best"], here))
                            .otherwise(seen["best"]).alias("best"))

        alphabet = F.array_distinct(chars)
        start = F.struct(F.map_from_arrays(alphabet, F.transform(alphabet, lambda c: F.lit(0))).alias("counts"),
                         F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda seen: seen["best"])

    return _with(F.split(string, ""), scanned)


def looks_random(string: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a window of the string exceeds its class's limit and no allow-list pattern
    matches the string."""
    limit = F.coalesce(*[F.when(string.rlike(f"^{c}$"), F.lit(bits)) for c, bits in CLASSES])
    listed = F.lit(False)
    for pattern in allowed:
        listed = listed | string.rlike(pattern)
    return ~listed & (highest_entropy(string) >= limit)


def _written(spans: Column, names: list[str]) -> Column:
    kinds = F.array(*map(F.lit, names))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Per row of ``docs``: doc_id, n_assign, n_access and n_hex (pattern matches),
    base_sha256 (digest of those), spans (all, as ``kind:start:end`` by start, joined by
    commas; code points, end exclusive) and n_entropy (spans that only entropy finds).
    A NULL text counts as empty."""
    text, names = F.col("text"), [*KINDS, "entropy"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.concat(*[_spans(text, p, i, keep) for i, (p, keep) in enumerate(KINDS.values())])
    more = _spans(text, CANDIDATE, len(KINDS), lambda m: looks_random(m, allowed))
    found = (rows.select("doc_id", F.array_sort(base).alias("base"), more.alias("more"))
             .withColumn("more", _apart(F.col("more"), F.col("base"))))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}")
              for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base"), names), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("base", "more")), names).alias("spans"),
                        F.size("more").cast("long").alias("n_entropy"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document of ``folder``."""
    return find(spark.read.parquet(f"{folder}/documents.parquet"))
