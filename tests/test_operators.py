"""Operators on small hand-made inputs, including odd rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapwise.functions import (
    ccn,
    ccn_lenient,
    is_safety_net,
    is_suppressed,
    quality_tier,
    safe_ratio,
    to_day,
    to_number,
    to_whole,
)
from snapwise.operators.latest import latest_by_key
from snapwise.operators.lookup import versioned_lookup
from snapwise.operators.ntile import ntile_buckets


def test_provider_id_rules(spark):
    df = spark.createDataFrame([("10001",), ("10001.0",), ("1234567",), ("\t010406",), (" 10406 ",)], "x string")
    got = {r.x: (r.s, r.l) for r in df.select("x", ccn("x").alias("s"), ccn_lenient("x").alias("l")).collect()}
    assert got["10001"] == ("010001", "010001")
    assert got["10001.0"] == ("10001.", "010001")
    assert got["1234567"] == ("123456", "1234567")
    assert got["\t010406"] == ("\t01040", "010406")
    assert got[" 10406 "] == ("010406", "010406")


def test_numbers_and_dates(spark):
    df = spark.createDataFrame(
        [("12",), ("3.5",), ("1,234",), ("Not Available",), ("12d",), ("inf",), ("1e3",), (" 7.5 ",), ("-2.5",)],
        "x string",
    )
    got = {r.x: (r.n, r.i) for r in df.select("x", to_number("x").alias("n"), to_whole("x").alias("i")).collect()}
    assert got["12"] == (12.0, 12)
    assert got["3.5"] == (3.5, 4)
    assert got["-2.5"] == (-2.5, -3)
    assert got[" 7.5 "] == (7.5, 8)
    for junk in ["1,234", "Not Available", "12d", "inf", "1e3"]:
        assert got[junk] == (None, None)
    d = spark.createDataFrame([("07/01/2021",), ("2021-07-01",), ("Not Available",)], "x string")
    days = [r.d for r in d.select(to_day("x").alias("d")).collect()]
    assert str(days[0]) == "2021-07-01" and str(days[1]) == "2021-07-01" and days[2] is None


def test_ratio_flags_and_tiers(spark):
    df = spark.createDataFrame([(5.0, 0.0), (None, 0.0), (5.0, None), (6.0, 3.0)], "a double, b double")
    assert [r.r for r in df.select(safe_ratio("a", "b").alias("r")).collect()] == [0.0, None, None, 2.0]
    s = spark.createDataFrame([(None, "1"), (None, None), (2.0, "1")], "s double, f string")
    assert [r.x for r in s.select(is_suppressed("s", "f").alias("x")).collect()] == [True, False, False]
    o = spark.createDataFrame([("government - local",), ("Non-Government",), ("Urban Tribal",), (None,)], "o string")
    assert [r.x for r in o.select(is_safety_net("o").alias("x")).collect()] == [True, False, True, False]
    t = spark.createDataFrame([(5,), (4,), (3,), (2,), (None,)], "r long")
    assert [r.x for r in t.select(quality_tier("r").alias("x")).collect()] == [
        "High", "High", "Average", "Low", "Not Rated"
    ]


def _reference_ntile(df, parts=()):
    w = Window.orderBy(F.col("v").asc_nulls_last(), F.col("k").asc_nulls_last())
    if parts:
        w = Window.partitionBy(*parts).orderBy(F.col("v").asc_nulls_last(), F.col("k").asc_nulls_last())
    return df.withColumn("q", F.ntile(4).over(w))


def test_ntile_matches_builtin_across_ranges(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(997):
        v = None if i % 50 == 0 else float(rnd.randint(0, 60))  # many ties and some NULLs
        rows.append((f"p{i:04d}", v, i % 3))
    df = spark.createDataFrame(rows, "k string, v double, g int")
    expected = {r.k: r.q for r in _reference_ntile(df).collect()}
    for rows_per_range in (7, 50, 10_000):
        got = {r.k: r.q for r in ntile_buckets(df, 4, "v", ["k"], "q", rows_per_range=rows_per_range).collect()}
        assert got == expected
    expected_g = {r.k: r.q for r in _reference_ntile(df, ["g"]).collect()}
    got_g = {r.k: r.q for r in ntile_buckets(df, 4, "v", ["k"], "q", partition_by=["g"], rows_per_range=40).collect()}
    assert got_g == expected_g


def test_ntile_sizes_small(spark):
    df = spark.createDataFrame([(f"k{i}", float(i)) for i in range(7)], "k string, v double")
    sizes = ntile_buckets(df, 4, "v", ["k"], "q").groupBy("q").count().orderBy("q").collect()
    assert [r["count"] for r in sizes] == [2, 2, 2, 1]
    three = ntile_buckets(df.limit(3), 4, "v", ["k"], "q").select("q").orderBy("q").collect()
    assert [r.q for r in three] == [1, 2, 3]


def test_versioned_lookup_keeps_and_doubles(spark):
    fact = spark.createDataFrame(
        [("22", "v1"), ("22", "v2"), ("1, 2", "v1"), (None, "v1"), ("7", "v2")], "code string, ver string"
    )
    lookup = spark.createDataFrame(
        [("22", "v1", "old"), ("22", "v2", "new"), ("7", "v2", "a"), ("7", "v2", "b")],
        "code string, ver string, text string",
    )
    out = sorted(
        (tuple(r) for r in versioned_lookup(fact, lookup, ["code", "ver"]).collect()), key=lambda r: str(r)
    )
    assert len(out) == 6
    assert ("22", "v1", "old") in out and ("22", "v2", "new") in out and ("1, 2", "v1", None) in out


def test_latest_by_key_rules(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, None, "x"),
            ("a", 2, 5.0, None),
            ("a", 2, None, "z"),
            ("a", 2, 5.0, "y"),
            ("b", 1, None, None),
        ],
        "k string, t int, s double, f string",
    )
    out = latest_by_key(df, ["k"], [F.col("t"), F.col("s"), F.col("f")], ["k", "t", "s", "f"])
    got = {r.k: (r.t, r.s, r.f) for r in out.collect()}
    assert got == {"a": (2, 5.0, "y"), "b": (1, None, None)}


def test_ntile_splits_a_hot_value_across_ranges(spark):
    # A third of the rows share one charge and a tenth have none.
    rows = []
    for i in range(900):
        v = 100.0 if i % 3 == 0 else (None if i % 10 == 1 else float(i))
        rows.append((f"p{i:04d}", v))
    df = spark.createDataFrame(rows, "k string, v double")
    expected = {r.k: r.q for r in _reference_ntile(df).collect()}
    got = ntile_buckets(df, 4, "v", ["k"], "q", rows_per_range=60)
    assert {r.k: r.q for r in got.collect()} == expected
    # The range partitioner splits the tied value by the tie-break key.
    per_range = (
        df.repartitionByRange(15, F.col("v").asc_nulls_last(), F.col("k").asc_nulls_last())
        .groupBy(F.spark_partition_id().alias("p"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert per_range < 300
