"""Operators against brute-force versions on small inputs made up for the tests."""

from collections import Counter

from retailstar.operators.joins import ROW_BYTES, byte_size, lookup_join
from retailstar.operators.latest import latest_candidates, latest_per_key


def test_salted_join_equals_broadcast_join(spark):
    # One hot key holds most lines, as a best-selling product would.
    lines = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 17) + 2, f"f{i % 5}") for i in range(3000)],
        "line int, key bigint, src string")
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(1, 15)],
                                   "key bigint, name string")
    small = lookup_join(lines, lookup, "key", "left")
    salted = lookup_join(lines, lookup, "key", "left", broadcast_bytes=0, salt_buckets=8)
    a = Counter(tuple(r) for r in small.collect())
    b = Counter(tuple(r) for r in salted.collect())
    assert a == b and sum(a.values()) == 3000


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (1, "c", 2), (2, "x", 5)],
                               "k int, v string, o int")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", ["o"], ["v"]).collect()}
    assert got == {1: "b", 2: "x"}


def test_only_rows_of_the_latest_arrival_are_compared(spark):
    # Two files land at once, and hold lines of the same key.
    df = spark.createDataFrame([(1, 5, "a", 1), (1, 9, "b", 1), (1, 9, "a", 7), (2, None, "a", 2), (None, 9, "a", 3)],
                               "k long, at int, file string, line int")
    order = ["at", "file", "line"]
    found = latest_candidates(df, "k", order)
    assert sorted((r.k, r.file, r.line) for r in found.collect()) == [(1, "a", 7), (1, "b", 1), (2, "a", 2)]
    assert sorted((r.k, r.file) for r in latest_per_key(found, "k", order, ["file"]).collect()) == [(1, "b"), (2, "a")]


def test_lookup_too_large_to_broadcast_keeps_lines_without_a_key(spark):
    lines = spark.createDataFrame([(i, None if i % 3 else i % 5) for i in range(300)], "n long, k long")
    lookup = spark.createDataFrame([(k, f"name {k}") for k in range(4)], "k long, name string")
    large, small = (lookup_join(lines, lookup, "k", broadcast_bytes=n) for n in (0, 10_000))
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))


def test_long_texts_count_in_full_towards_a_broadcast(spark):
    assert byte_size(spark.createDataFrame([(1, "é" * 1000), (2, None)], "k long, name string")) == 2000 + 2 * ROW_BYTES
