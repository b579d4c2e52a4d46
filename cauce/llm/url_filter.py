"""Judge URLs by allow and block rules on hosts and path prefixes.

A rule names a host and the beginning of a path, written together like ``example.com/en/``. It
fits the host and its subdomains. Every URL is expanded into the expressions that a rule for it
could have, host suffix by path prefix; these meet the rules in an equi-join on the beginning
of their digests, and the whole digest then confirms a match. Of several rules that fit, the
longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.skew import spread_join
from cauce.operators.transforms import fits_broadcast
from cauce.session import numbered, stored

ALLOW, BLOCK = "allow", "block"
#: Host, path and verdict of the rules that pages are judged by.
PAGE_RULES = (("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
              ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK))
RULES_SCHEMA = "host string, path string, verdict string"
#: Hexadecimal digits of a digest that expressions and rules are joined on.
SHORT_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for a NULL and for a text without ``://``."""
    return F.translate(_after_scheme(url, "([^/?#]*)"), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty where the host would be."""
    return _after_scheme(url, "[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    return F.coalesce(F.regexp_extract(rest, f"^{pattern}", 1), F.lit(""))


def _hashed(expression: str) -> list[Column]:
    """The digest of an expression, and its beginning, by which it meets the rules."""
    digest = F.sha2(expression, 256)
    return [digest.alias("digest"), F.substring(digest, 1, SHORT_DIGITS).alias("short")]


def prepared(rules: DataFrame) -> DataFrame:
    """(short, known, rule, n_labels, n_path, verdict) of each distinct rule, ``known`` being its
    digest. Hosts compare in lower case, a NULL path is empty, and a rule without a host fits
    nothing. Where one expression is both allowed and blocked, it is blocked."""
    host = F.translate("host", _UPPER, _LOWER)
    path = F.coalesce("path", F.lit(""))
    return (rules.filter(F.length("host") > 0).filter(F.col("verdict").isin(ALLOW, BLOCK))
            .select(F.concat(host, path).alias("rule"), F.size(F.split(host, "[.]")).alias("n_labels"),
                    F.length(path).alias("n_path"), "verdict")
            .groupBy("rule", "n_labels", "n_path").agg(F.max("verdict").alias("verdict"))
            .select("*", *_hashed("rule")).withColumnRenamed("digest", "known"))


def expressions(shapes: list[tuple[int, int]]) -> Column:
    """The host suffixes and path prefixes of columns ``host`` and ``path``, joined, in every
    (labels, characters) shape that they are long enough for."""
    labels = F.length("host") - F.length(F.translate("host", ".", "")) + 1
    fitting = [F.when((F.length("host") > 0) & (labels >= n) & (F.length("path") >= m),
                      F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)))
               for n, m in shapes]
    return F.array_compact(F.array(*fitting).cast("array<string>"))


def judged(urls: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """``urls`` with host, path, rule and verdict in place of ``url``. ``rule`` is the longest
    that fits, and NULL if none does; ``otherwise`` is then the verdict.

    ``rules`` holds host, path and verdict (allow or block). Only the shapes that rules have
    are looked up, so a long host or path yields no more expressions than a short one.
    Repeated rows are judged alike. A NULL URL, or one without a host, fits no rule. Columns
    named like the four results are replaced, and no row is added or lost.
    """
    kept = [c for c in urls.columns if c not in ("url", "host", "path", "rule", "verdict")]
    parts = numbered(urls.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")),
                     "urls", "_row")
    known = stored(prepared(rules), "url-rules")
    # As many shapes as rules have label counts times path lengths, at most.
    shapes = [(r.n_labels, r.n_path) for r in known.select("n_labels", "n_path").distinct().collect()]
    asked = (parts.select("_row", F.explode(expressions(shapes)).alias("expression"))
             .select("_row", *_hashed("expression")))
    known = known.drop("n_labels", "n_path")
    met = (asked.join(F.broadcast(known), "short") if fits_broadcast(known)
           else spread_join(asked, known, "short", "inner"))  # com/ is an expression of many URLs
    longest = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("found")
    found = met.filter(F.col("digest") == F.col("known")).groupBy("_row").agg(longest)
    return (parts.join(found, "_row", "left")
            .select(*kept, "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page in ``folder``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged(pages, spark.createDataFrame(PAGE_RULES, RULES_SCHEMA))
