"""Properties of the reusable operators on rows the tests build."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from medledger.operators.joins import bounded_broadcast, in_effect, left_join_nonnull
from medledger.operators.quarantine import mark_repeats
from medledger.operators.reshape import pivot_top_n, unpivot_codes
from medledger.operators.sampling import expected_count, take_percent
from medledger.operators.tables import read_snapshot, replace_snapshot, update_from


def test_take_percent_is_exact_and_repeatable(spark):
    df = spark.range(10).select(F.format_string("id-%d", "id").alias("k"))
    assert take_percent(df, 25, "k").count() == 3
    big = spark.range(1000).select(F.format_string("k%05d", "id").alias("k"))
    for pct in (1, 33, 50, 99.5):
        a = {r.k for r in take_percent(big, pct, "k").collect()}
        b = {r.k for r in take_percent(big.repartition(7), pct, "k").collect()}
        assert len(a) == expected_count(1000, pct) and a == b
    assert take_percent(big.limit(0), 25, "k").count() == 0
    assert take_percent(big, 100, "k").count() == 1000


def test_mark_repeats_flags_copies_after_the_first(spark):
    rows = [("a", 1), ("a", 1), ("a", 1), ("b", 1), (None, None), (None, None), ("a", 2)]
    out = mark_repeats(spark.createDataFrame(rows, "x string, y int").repartition(3))
    assert out.count() == len(rows)
    assert out.filter("repeated").count() == 3
    assert out.filter(~F.col("repeated")).distinct().count() == 4


def test_unpivot_codes_skips_empty_slots_and_keeps_repeats(spark):
    df = spark.createDataFrame([("p", "A", None, "A")], "id string, c1 string, c2 string, c3 string")
    got = sorted((r.slot, r.code) for r in unpivot_codes(df, ["id"], ["c1", "c2", "c3"]).collect())
    assert got == [(1, "A"), (3, "A")]


def test_pivot_top_n_orders_within_key(spark):
    df = spark.createDataFrame([("t", i, f"D{i}") for i in range(1, 6)], "k string, n int, v string")
    row = pivot_top_n(df, "k", "v", [F.col("n").desc()], 4, "dx_").collect()[0]
    assert (row.dx_1, row.dx_2, row.dx_3, row.dx_4) == ("D5", "D4", "D3", "D2")


def test_in_effect_boundaries(spark):
    at = dt.date(2018, 1, 10)
    rows = [(dt.date(2018, 1, 10), dt.date(2018, 1, 10), False, False),   # both ends on the day
            (dt.date(2018, 1, 11), None, False, None),                    # starts later
            (None, dt.date(2018, 1, 9), True, False),                     # ended the day before
            (None, None, None, True),                                      # open both sides
            (None, None, False, False)]                                    # invalid texts
    df = spark.createDataFrame(rows, "s date, e date, sb boolean, eb boolean")
    got = [r[0] for r in df.select(in_effect(F.lit(at), F.col("s"), F.col("e"), F.col("sb"), F.col("eb"))).collect()]
    assert got == [True, False, False, True, False]


def test_replace_snapshot_replaces_only_its_run(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    schema = "v int, run string"
    a = spark.createDataFrame([(1,), (2,)], "v int")
    replace_snapshot(a, table, {"run": "A"})
    replace_snapshot(spark.createDataFrame([(9,)], "v int"), table, {"run": "B"})
    replace_snapshot(a, table, {"run": "A"})

    def read():
        snap = read_snapshot(spark, table, spark.createDataFrame([], schema).schema)
        return sorted((r.v, r.run) for r in snap.collect())

    assert read() == [(1, "A"), (2, "A"), (9, "B")]
    replace_snapshot(spark.createDataFrame([], "v int"), table, {"run": "A"})
    assert read() == [(9, "B")]


def test_update_from_writes_null_on_match(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    updates = spark.createDataFrame([(1, None)], "k int, v string")
    out = update_from(target, updates, "k", {"v": F.col("v")})
    assert sorted((r.k, r.v, r["__matched"]) for r in out.collect()) == [(1, None, True), (2, "y", False)]


def test_left_join_nonnull_keeps_null_keys(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("z", 3)], "key string, n int")
    right = spark.createDataFrame([("a", "A")], "rk string, name string")
    got = sorted((r.n, r.name) for r in left_join_nonnull(left, right, "key", "rk").collect())
    assert got == [(1, "A"), (2, None), (3, None)]


def test_bounded_broadcast_respects_the_bound(spark):
    df = spark.range(5)
    assert bounded_broadcast(df, 4) is df
    assert bounded_broadcast(df, 5) is not df


def test_like_patterns_with_classes(spark):
    from medledger.operators.codes import like_to_regex, match_codes

    assert like_to_regex("9079[12]%") == "(?s)^9079[12].*$"
    df = spark.createDataFrame([(v,) for v in ["99213", "9921", "99301X", "99223", "BHC1", "bhc1", "9079", None,
                                                "a.b", "axb"]], "c string")
    got = [r[0] for r in df.select(match_codes("c", ["99[23][01]_%"])).collect()]
    assert got == [True, False, True, False, False, False, False, False, False, False]
    got = [r[0] for r in df.select(match_codes("c", ["BHC%", "a.b"])).collect()]
    assert got == [False, False, False, False, True, False, False, False, True, False]


def test_first_rule_keeps_priority(spark):
    from medledger.operators.evidence import first_rule

    a = spark.createDataFrame([("p1", 5), ("p2", 7)], "k string, v int")
    b = spark.createDataFrame([("p1", 1), ("p3", 2), ("p3", 1)], "k string, v int")
    got = sorted(tuple(r) for r in first_rule("k", [("a", a, "v"), ("b", b, "v")]).collect())
    assert got == [("p1", "a", 5), ("p2", "a", 7), ("p3", "b", 1)]


def test_mark_repeats_with_one_huge_group_of_copies(spark):
    hot = spark.range(3000).select(F.lit("same").alias("x"), F.lit(1).alias("y"))
    rest = spark.range(6000).select(F.format_string("r%d", "id").alias("x"), F.lit(1).alias("y"))
    out = mark_repeats(hot.unionByName(rest).repartition(9))
    assert out.count() == 9000
    assert out.filter("repeated").count() == 2999
