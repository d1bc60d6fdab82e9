"""The filter never misses a key and lets few others through."""

from pyspark.sql import functions as F

from snapwise.operators.key_filter import with_possible_match


def test_finds_every_key_and_few_others(spark):
    keys = spark.range(0, 40_000, 2).union(spark.sql("select cast(null as bigint)"))
    rows = spark.range(40_000).union(spark.sql("select cast(null as bigint)"))
    found = with_possible_match(rows, F.col("id"), keys, "maybe")
    count = {(r.even, r.maybe): r["count"] for r in found.groupBy((F.coalesce("id", F.lit(0)) % 2 == 0).alias("even"), "maybe").count().collect()}
    assert count[True, True] == 20_001 and (True, False) not in count
    assert count.get((False, True), 0) < 100


def test_text_keys_and_no_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, _x int")
    some = with_possible_match(rows, F.col("k"), rows.where("k = 'a'").select("k"), "maybe")
    assert {tuple(r) for r in some.collect()} == {("a", 1, True), ("b", 2, False)}
    none = with_possible_match(rows, F.col("k"), rows.where("k = 'z'").select("k"), "maybe")
    assert {r.maybe for r in none.collect()} == {False}
