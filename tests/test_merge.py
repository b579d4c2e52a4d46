import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cauce.operators.merge import collapse_copies, replace_groups, upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_update_takes_nulls_and_evolves_schema(spark, broadcast_rows):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, old string")
    source = spark.createDataFrame([(2, None, "p"), (3, "c", "q")], "k int, v string, new string")
    out = upsert(target, source, ["k"], change_column="change", max_broadcast_rows=broadcast_rows)
    assert out.columns == ["k", "v", "old", "new", "change"]
    assert _rows(out) == [(1, "a", "x", None, "kept"), (2, None, "y", "p", "updated"),
                          (3, "c", None, "q", "inserted")]


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_null_keys_never_match(spark, broadcast_rows):
    row = spark.createDataFrame([(None, "a")], "k int, v string")
    once = upsert(None, row, ["k"])
    twice = upsert(once, row, ["k"], max_broadcast_rows=broadcast_rows)
    assert _rows(twice) == [(None, "a"), (None, "a")]


def test_ambiguous_source_fails(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string")
    with pytest.raises(Exception, match="ambiguous upsert"):
        upsert(target, source, ["k"]).collect()


def test_exact_copies_count_once(spark):
    source = spark.createDataFrame([(1, "b", None), (1, "b", None), (2, "c", 3)],
                                   "k int, v string, n int")
    assert _rows(collapse_copies(source, ["k"])) == [(1, "b", None), (2, "c", 3)]


def test_replace_groups(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y"), (1, "y")], "k int, v string")
    assert _rows(replace_groups(target, source, ["k"])) == [(1, "x"), (1, "y"), (1, "y"), (2, "c")]


def _brute_merge(target, source):
    merged = dict(target)
    merged.update(dict(source))
    return sorted(merged.items())


pairs = st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.text("ab", max_size=2))),
                 max_size=15, unique_by=lambda t: t[0])


@settings(max_examples=15, deadline=None)
@given(target=pairs, source=pairs, broadcast_rows=st.sampled_from([0, 1000]))
def test_upsert_matches_brute_force(spark, target, source, broadcast_rows):
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    out = upsert(t, s, ["k"], max_broadcast_rows=broadcast_rows)
    assert _rows(out) == _brute_merge(target, source)
    again = upsert(out, s, ["k"], max_broadcast_rows=broadcast_rows)
    assert _rows(again) == _rows(out)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_older_source_rows_do_not_replace_newer(spark, broadcast_rows):
    target = spark.createDataFrame([(1, "new", 5), (2, "old", 1)], "k int, v string, t int")
    source = spark.createDataFrame([(1, "stale", 3), (2, "fresh", 4), (3, "added", 2)],
                                   "k int, v string, t int")
    out = upsert(target, source, ["k"], order_column="t", change_column="change",
                 max_broadcast_rows=broadcast_rows)
    assert _rows(out) == [(1, "new", 5, "kept"), (2, "fresh", 4, "updated"),
                          (3, "added", 2, "inserted")]
