"""URLs and rules in this file are made up for the tests."""

import re

from cauce.llm import url_filter as uf

URLS = [None, "", "no scheme.com/", "http://", "http://com", "HTTP://WWW.Example.COM/en/1?x=/fr/#y",
        "https://example.com/en", "https://example.com/en/", "https://m.example.com/en/a", "https://example.com/de/",
        "https://notexample.com/en/", "http://a.net/es/x", "http://a.net/ES/x", "http://net/fr/", "http://a.org/en/",
        "http://a.net?u=http://b.net/es/", "http://a.com#/en/", "x://a://b.com/", "http://user@example.com/en/",
        "http://example.com:80/en/", "http://example.com./en/", "http://..com/", "http://exämple.com/en/ü",
        "//example.com/en/", "http://" + "a." * 50_000 + "com/" + "b/" * 50_000, "http://a.com/en/\nnext"]
RULES = [*uf.PAGE_RULES, ("exämple.com", "/en/", "block"), ("COM", "/secret", "block"), ("m.example.com", None, "block"),
         ("org", "", "allow"), ("org", "", "block"), (None, "/", "block"), ("", "/", "block"), ("net", "/", None)]


def brute_force(url, rules):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = []
    for h, p, verdict in rules:
        h, p = (h or "").lower(), p or ""
        if h and verdict and (host == h or host.endswith("." + h)) and path.startswith(p):
            fitting.append((len(h + p), h + p, verdict))
    return host, path, *(max(fitting)[1:] if fitting else (None, "allow"))


def test_verdicts_match_brute_force(spark, monkeypatch):
    urls = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS + URLS[:8])],
                                 "page_id long, url string, rule string").repartition(3)
    for rules in (list(uf.PAGE_RULES), RULES, []):
        table = spark.createDataFrame(rules, uf.RULES_SCHEMA)
        want = [(i, *brute_force(u, rules)) for i, u in enumerate(URLS + URLS[:8])]
        assert sorted(map(tuple, uf.judged(urls, table).collect())) == want
        monkeypatch.setattr(uf, "fits_broadcast", lambda df: False)
        assert sorted(map(tuple, uf.judged(urls, table).collect())) == want
        monkeypatch.undo()


def test_rows_that_repeat_or_lack_an_id_stay(spark):
    urls = spark.createDataFrame([(None, "http://a.net/es/")] * 3 + [(1, None)] * 2, "page_id long, url string")
    table = spark.createDataFrame(uf.PAGE_RULES, uf.RULES_SCHEMA)
    got = uf.judged(urls, table, otherwise=uf.BLOCK)
    assert sorted((r.page_id or 0, r.rule, r.verdict) for r in got.collect()) == \
        [(0, "net/es/", "block")] * 3 + [(1, None, "block")] * 2
    assert uf.judged(urls.limit(0), table).count() == 0


def test_equal_beginnings_of_digests_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(uf, "SHORT_DIGITS", 1)
    rules = [(f"site{i}.com", "/", "block") for i in range(60)]
    urls = spark.createDataFrame([(i, f"http://site{i}.com/") for i in range(0, 120, 2)], "page_id long, url string")
    got = uf.judged(urls, spark.createDataFrame(rules, uf.RULES_SCHEMA)).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(0, 60, 2))
