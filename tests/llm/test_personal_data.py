"""All addresses, numbers and texts in this file are made up for the tests."""

import hashlib
import re

import numpy as np

from cauce.llm import personal_data as pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+",
            "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def brute_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and pii.passes_checksum(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), list(PATTERNS).index(kind), m.end()))
    return sorted(out)


TEXTS = [
    "mail a.b@c.d, x@y z@w.com@v.org and @none.com a@b@c.de .@-.-",
    "ip 1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.4 00300.1.2.3 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 5500005555555559 12345678901234567890 1 2",
    "tel +34 600 123 456. +1 (555) 010-9999 ++49 30 1234567 +12 +1 ...... +1-1",
    "é😀 4111111111111111 ü.x@example.org\n10.0.0.1", "", None, "no marks at all"]


def test_patterns_match_brute_force():
    for text in filter(None, TEXTS):
        assert pii.pattern_spans(text) == brute_spans(text), text
    rng = np.random.default_rng(4)
    for _ in range(3000):
        text = "".join(rng.choice(list("0012 5.-+@(a_"), size=rng.integers(1, 60)))
        assert pii.pattern_spans(text) == brute_spans(text), text


def test_a_very_long_text_takes_linear_time():
    for part in ("1", "a", "1.", "+1 ", "a@", "1 "):
        pii.pattern_spans(part * 200_000)


def test_result_rows(spark):
    df = spark.createDataFrame([(t, i, "x") for i, t in enumerate(TEXTS)] * 2,
                               "text string, doc_id long, spans string")
    rows = pii.find(df, pii.train(df), keep_text=True).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        base = brute_spans(TEXTS[r.doc_id] or "")
        written = [f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in base]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r.spans.split(",")) | {""}
        assert r.n_card == sum(k == 2 for _, k, _ in base)
    assert pii.find(df.limit(0), pii.train(df.limit(0))).count() == 0


def field_of_equal_words():
    shapes = {s: np.zeros(pii.LABELS) for s in ("9", "94")}
    same = np.full((pii.LABELS, pii.LABELS), -2.0) + 4.0 * np.eye(pii.LABELS)
    return pii.Field(shapes, np.stack([np.zeros_like(same), same, np.zeros_like(same)]))


def test_distant_words_written_alike_share_a_label():
    """The second number lacks its plus sign, but is a phone number elsewhere in the text."""
    field = field_of_equal_words()
    text = "call +34600123456 today " + "and then " * 500 + "again 34600123456 please, not 77"
    certain = [pii.pattern_spans(text)]
    (span,), = pii.added_spans([text], certain, field)
    assert text[span[0]:span[2]] == "34600123456" and pii.KINDS[span[1]] == "phone"
    assert "34600123456" not in pii.redact(text, certain[0] + [span])


def test_every_repeat_of_a_known_number_is_found():
    text = "34600123456 or call +34600123456 today " + "and again 34600123456 please " * 20 + "not 77"
    certain = [pii.pattern_spans(text)]
    (added,) = pii.added_spans([text], certain, field_of_equal_words())
    assert len(added) == 21 and {text[a:b] for a, _, b in added} == {"34600123456"}
    assert "34600123456" not in pii.redact(text, certain[0] + added)


def test_redacted_documents(spark):
    df = spark.createDataFrame([(1, "write to a.b@example.org now", 28, "s"), (2, None, None, "s"),
                                (3, "plain", 5, None)], "doc_id long, text string, n_chars long, source string")
    out = pii.redact_documents(df)
    assert out.schema.names == df.schema.names
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[1].text == "write to <EMAIL> now" and rows[1].n_chars == 20
    assert rows[2].text is None and rows[3].text == "plain"


def test_a_trained_field_finds_repeats_and_leaves_ordinary_numbers(spark):
    rng = np.random.default_rng(7)
    words = "the and with from order page year room total after before call write".split()

    def text(i):
        numbers = rng.integers(1, 10 ** int(rng.integers(1, 12)), size=8)
        known = (f"+346{rng.integers(10**8, 10**9 - 1)}", f"user{i}@example.org", f"10.0.{i % 200}.7")[i % 3]
        return " ".join([*rng.choice(words, 30), *map(str, numbers), known, *rng.choice(words, 5)])
    rows = [(i, text(i)) for i in range(300)] + [(5, "one row 123 sent again and again")] * 500 + [(None, "no id 1")]
    field = pii.train(spark.createDataFrame(rows, "doc_id long, text string"))
    long = "a1-" * 40  # whole words count, however long
    for text, left in [("Call +34600123456 or again 34600123456, in 2024", "Call <PHONE> or again <PHONE>, in 2024"),
                       ("In 2024 and 2024 room 34600123 and 34600123", None), (f"{long} {long}x", None)]:
        certain = [pii.pattern_spans(text)]
        assert pii.redact(text, certain[0] + pii.added_spans([text], certain, field)[0]) == (left or text)
