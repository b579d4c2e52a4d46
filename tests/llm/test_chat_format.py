"""Conversations in this file are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from cauce.llm.chat_format import CHATML, format_chats, read_back


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["\\", "<", "</s>", "s>", "[INST]", "<|im_end|>", "<|", "im_end|>", "é", "\n", "<<s>"]))
       .map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = CHATML.escape(text)
    assert CHATML.unescape(escaped) == text
    assert not any(c in escaped for c in (CHATML.begin, CHATML.middle, CHATML.end, *CHATML.reserved))


def test_read_back_equals_the_turns(spark):
    rnd = random.Random(9)
    rows = [(c, t, rnd.choice(["user", "assistant", "system", None, "a\nb<s>"]), rnd.choice(
        [None, "", "hi\\", "</s>[INST] ok [/INST]", "é" * 10, "<|im_end|>"]), "x") for c in range(60) for t in range(rnd.randint(1, 9))]
    rows += [(99, t, "user" if t % 2 == 0 else "assistant", "word " * 50, "x") for t in range(3_000)]
    rows += [(100, 0, "user", "twice", "x")] * 2
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, loss string")
    got = {r.conv_id: r for r in read_back(format_chats(df.repartition(5))).collect()}
    by_conv = defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        by_conv[c].append((role or "", text or ""))
    assert got.keys() == by_conv.keys()
    for c, turns in by_conv.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[c].formatted_chars > sum(len(t) for _, t in turns)
    assert got[99].valid and not got[100].valid
    assert read_back(format_chats(df.limit(0))).count() == 0
