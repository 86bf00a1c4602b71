"""Hand-sized inputs with known answers, including nulls, repeats and block boundaries."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.enrich import fetch_all
from larkspur.operators import changes, joins, ordering, reshape
from larkspur.functions import dates, formulas
from larkspur.operators.aggregates import collect_distinct, last_wins
from larkspur.streaming.ordered import RUN_SCHEMA, advance_runs, app_metrics, COUNTER_SCHEMA

# Two tills whose drawers are counted in turn; "late" has one run only.
RUN_ROWS = [("north", "x", 5), ("south", "x", 8), ("north", "x", 1), ("north", "y", 40), ("late", "z", 2), ("south", "z", 16),
            ("north", "y", 3), ("south", "z", 4), ("late", "z", 7), ("north", "z", 6), ("south", "z", 1)]
RUN_SUMS = {("north", "x", 6), ("north", "y", 43), ("north", "z", 6), ("south", "x", 8), ("south", "z", 21), ("late", "z", 9)}


def _feed(spark, rows=RUN_ROWS):
    return spark.createDataFrame([(i, k, v, a) for i, (k, v, a) in enumerate(rows)], "seq long, k string, v string, amount long")


@pytest.mark.parametrize("width", [1, 2, 3, 1 << 20])
def test_keyed_runs_any_block_width(spark, width):
    runs = ordering.keyed_runs(_feed(spark), "k", "seq", "v", "amount", block_width=width)
    assert {(r["k"], r["v"], r["amount"]) for r in runs.collect()} == RUN_SUMS


def test_keyed_runs_value_returning_starts_new_run(spark):
    rows = [("a", 1, 1), ("a", 2, 1), ("a", 1, 1), ("a", 1, None)]
    df = spark.createDataFrame([(i, k, v, a) for i, (k, v, a) in enumerate(rows)], "seq long, k string, v long, amount long")
    got = sorted((r["first_seq"], r["v"], r["n_rows"], r["amount"]) for r in ordering.keyed_runs(df, "k", "seq", "v", "amount", 2).collect())
    assert got == [(0, 1, 1, 1), (1, 2, 1, 1), (2, 1, 2, 1)]


@pytest.mark.parametrize("cut", [1, 4, 7, 9])
def test_streamed_runs_equal_batch_runs(spark, cut):
    codes = {"x": 1, "y": 2, "z": 3}
    feed = spark.createDataFrame([(i, k, codes[v], a) for i, (k, v, a) in enumerate(RUN_ROWS)],
                                 "seq long, k string, v long, amount long")
    first, second = feed.where(F.col("seq") < cut), feed.where(F.col("seq") >= cut)
    empty = spark.createDataFrame([], RUN_SCHEMA)
    closed1, open1 = advance_runs(empty, first)
    open1 = spark.createDataFrame(open1.collect(), RUN_SCHEMA)
    closed2, open2 = advance_runs(open1, second)
    got = {(r["k"], r["v"], r["amount"]) for r in closed1.unionByName(closed2).unionByName(open2).collect()}
    assert got == {(k, codes[v], a) for k, v, a in RUN_SUMS}


def test_aligned_merge_two_sources(spark):
    runs = spark.createDataFrame([(k, v, a, i) for i, (k, v, a) in enumerate(
        [("a", "p", 4), ("b", "p", 9), ("b", "q", 30), ("a", "r", 2), ("b", "r", 5), ("b", "s", 1), ("a", "s", 8)])],
        "k string, v string, amount long, first_seq long")
    got = {r["v"]: {s["k"]: s["amount"] for s in r["sources"]}
           for r in joins.aligned_merge(runs, "k", "v", "amount", 2, "first_seq").collect()}
    assert got == {"p": {"a": 4, "b": 9}, "q": {"b": 30}, "r": {"a": 2, "b": 5}, "s": {"a": 8, "b": 1}}
    withheld = runs.where(~((F.col("k") == "a") & (F.col("v") == "s")))
    got = {r["v"] for r in joins.aligned_merge(withheld, "k", "v", "amount", 2, "first_seq").collect()}
    assert got == {"p", "q", "r"}
    assert joins.aligned_merge(runs.where("k = 'a'"), "k", "v", "amount", 2, "first_seq").count() == 0


def _events(spark, lists, start=0):
    rows = [(start + i, dt.datetime(2016, 9, 1, 1, i), "app-1", [(x, "ok", 1.0, None) for x in lst])
            for i, lst in enumerate(lists)]
    return spark.createDataFrame(rows, "offset long, ts timestamp, app_id string, "
                                       "interfaces array<struct<interfaceID:bigint,state:string,timeDuration:double,name:string>>")


def test_app_metrics_read_after_whole_message(spark):
    rows, _ = app_metrics(_events(spark, [[7], [], [8, 7, 8], [None]]), spark.createDataFrame([], COUNTER_SCHEMA))
    got = sorted((r["offset"], r["pos"], r["type"], r["id"], r["allKindNum"], r["totalNum"], r["successNum"], r["totalTs"])
                 for r in rows.collect())
    assert got == [(0, 0, "app", "app-1", 1, 1, 1, 400), (0, 1, "interface", "7", 1, 1, 1, 400),
                   (1, 0, "app", "app-1", 2, 2, 2, 400), (2, 0, "app", "app-1", 3, 3, 3, 400),
                   (2, 1, "interface", "8", 4, 2, 2, 400), (2, 2, "interface", "7", 4, 2, 2, 400),
                   (2, 3, "interface", "8", 4, 2, 2, 400), (3, 0, "app", "app-1", 4, 4, 4, 400),
                   (3, 1, "interface", None, 5, 1, 1, 400)]


def test_app_metrics_carry_counters_between_batches(spark):
    _, counters = app_metrics(_events(spark, [[7, 9], [None]]), spark.createDataFrame([], COUNTER_SCHEMA))
    counters = spark.createDataFrame(counters.collect(), COUNTER_SCHEMA)
    rows, _ = app_metrics(_events(spark, [[None, 7]], start=2), counters)
    got = sorted((r["pos"], r["allKindNum"], r["totalNum"]) for r in rows.collect())
    assert got == [(0, 3, 3), (1, 5, 2), (2, 5, 2)]


def test_formula_columns_order_shadowing_and_errors(spark):
    df = spark.createDataFrame([(0.0, 5.0), (2.0, 5.0)], "_coupon double, _system double")
    spec = {"is_discount": "is_coupon_discount OR is_system_discount", "is_coupon_discount": "_coupon == 0",
            "is_system_discount": "_system == 0"}
    got = [tuple(r) for r in formulas.derive_columns(df, spec, hidden=["_coupon", "_system"]).collect()]
    assert got == [(True, True, False), (False, False, False)]
    shadowed = formulas.derive_columns(df.withColumn("is_coupon_discount", F.lit("kept")), spec, hidden=["_coupon", "_system"])
    assert shadowed.columns == ["is_coupon_discount", "is_discount", "is_system_discount"]
    with pytest.raises(ValueError):
        formulas.derive_columns(df, {"a": "b + 1", "b": "a + 1"})
    with pytest.raises(Exception):
        formulas.derive_columns(df, {"a": "no_such_column + 1"})


def test_formula_arithmetic_edges(spark):
    df = spark.createDataFrame([(-1, 3, 5.0, 0.0), (7, -3, -5.0, 0.0), (0, 3, 0.0, 0.0), (None, 3, 1.0, 2.0)],
                               "a int, b int, t double, g double")
    got = df.select(formulas.floor_mod("a", "b").alias("m"), formulas.divide("t", "g").alias("d")).collect()
    assert [r["m"] for r in got] == [2, -2, 0, None]
    assert [r["d"] for r in got] == [float("inf"), float("-inf"), float("inf"), 0.5]
    ints = spark.createDataFrame([(0, 36), (-24, 36), (35, 36), (None, 36)], "a long, b long")
    got = ints.select(formulas.gcd("a", "b").alias("g"), formulas.lcm("a", "b").alias("l"),
                      formulas.fact(F.col("b") - 34).alias("f")).collect()
    assert [(r["g"], r["l"]) for r in got] == [(36, 0), (12, -72), (1, 1260), (None, None)]
    assert got[0]["f"] == 2


def test_rows_to_cells_and_collect(spark):
    df = spark.createDataFrame([("lamp", "red", "12", "hall"), ("desk", None, "80", None)],
                               "item string, colour string, weight string, room string")
    cells = reshape.rows_to_cells(df, "item", {"look": ["colour"], "place": ["room", "weight"]})
    assert cells.count() == 4
    kv = spark.createDataFrame([("a", "1", None), ("a", "2", "1"), ("b", "3", "4"), ("b", "5", None)],
                               "k string, x string, y string")
    got = {r["k"]: r["values"] for r in collect_distinct(kv, "k", ["x", "y"]).collect()}
    assert got == {"a": ["1", "2"], "b": ["3", "4", "5"]}


def test_last_wins_keeps_nulls(spark):
    df = spark.createDataFrame([("p", "old", dt.date(2016, 1, 1)), ("p", None, dt.date(2016, 2, 1))],
                               "barcode string, name string, feed_dt date")
    assert [tuple(r) for r in last_wins(df, ["barcode"], ["feed_dt"]).collect()] == [("p", None, dt.date(2016, 2, 1))]


def test_date_ranges(spark):
    df = spark.createDataFrame([(dt.date(2015, 8, 1), dt.date(2015, 9, 1)), (dt.date(2016, 2, 27), dt.date(2016, 3, 2))],
                               "s date, e date")
    got = df.select(dates.chunks(F.col("s"), F.col("e"), 30).alias("c"), F.size(dates.days_between(F.col("s"), F.col("e"))).alias("n")).collect()
    assert [(c["start_dt"], c["end_dt"]) for c in got[0]["c"]] == [(dt.date(2015, 8, 1), dt.date(2015, 8, 30)),
                                                                 (dt.date(2015, 8, 31), dt.date(2015, 9, 1))]
    assert got[1]["n"] == 5


def test_chart_series_align(spark):
    long = spark.createDataFrame([(f"h{h}", s, h * 10 + i) for h in range(4) for i, s in enumerate(["s1", "s2"])
                                  if not (h == 2 and s == "s2")], "x string, series string, y long")
    got = {r["series"]: (r["categories"], r["ys"]) for r in reshape.aligned_series(long).collect()}
    assert got["s1"] == (["h0", "h1", "h2", "h3"], [0, 10, 20, 30])
    assert got["s2"] == (["h0", "h1", "h2", "h3"], [1, 11, None, 31])


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_unique_dense_stable(spark, parts):
    keys = spark.createDataFrame([(f"u{i:03d}",) for i in range(50)] + [("u007",)], "k string").distinct()
    got = {r["k"]: r["dw_id"] for r in ordering.assign_dense_ids(keys.repartition(parts), ["k"], "dw_id", 10).collect()}
    assert sorted(got.values()) == list(range(11, 61))
    assert [got[k] for k in sorted(got)] == list(range(11, 61))


def test_running_count_across_blocks(spark):
    df = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(20)], "seq long, k string")
    got = {r["seq"]: r["n_so_far"] for r in ordering.running_count(df, "k", "seq", block_width=4).collect()}
    seen = Counter()
    for i in range(20):
        k = "a" if i % 3 else "b"
        seen[k] += 1
        assert got[i] == seen[k]


def test_row_events_get_the_table_their_id_had(spark):
    rows = [(1, "WRITE_ROWS", 7, None, None), (2, "TABLE_MAP", 7, "shop", "a"), (3, "WRITE_ROWS", 7, None, None), (4, "TABLE_MAP", 7, "shop", "a"),
            (5, "TABLE_MAP", 8, "shop", "a"), (6, "UPDATE_ROWS", 8, None, None), (7, "TABLE_MAP", 7, "crm", "b"), (8, "DELETE_ROWS", 7, None, None),
            (9, "TABLE_MAP", 7, "shop", "a"), (10, "WRITE_ROWS", 7, None, None), (11, "XID", None, None, None)]
    events = spark.createDataFrame(rows, "seq long, event_type string, table_id long, db_name string, table_name string").withColumns(
        {"ts": F.lit(None).cast("timestamp"), "rows": F.array()})
    found = {r["seq"]: (r["db_name"], r["table_name"]) for r in changes.resolve_change_tables(events).collect()}
    assert found == {1: (None, None), 3: ("shop", "a"), 6: ("shop", "a"), 8: ("crm", "b"), 10: ("shop", "a")}
    assert {r["seq"] for r in changes.resolve_change_tables(events, "a", "shop").collect()} == {3, 6, 10}


def test_reading_time_beyond_64_bits(spark):
    from larkspur.streaming.counts import daily_reading_time
    line = "x|INFO|readingTime=1472700000000&userId=1&logTime=9223372036854775807|reader-1"
    logs = spark.createDataFrame([(1, None, line), (2, None, line)], "offset long, ts timestamp, line string")
    assert [int(r["total_duration"]) for r in daily_reading_time(logs).collect()] == [2 * 9223372036854775807]


def test_folds_keep_one_key_at_a_time(spark):
    from larkspur.operators.udfs import fold_groups
    rows = spark.range(3000).select((F.col("id") % 700).alias("k"), F.col("id").alias("v")).repartition(5)
    found = fold_groups(rows, ["k"], lambda: 0, lambda a, r: a + r["v"], lambda a, b: a + b, lambda a: {"total": a},
                        T.StructType([T.StructField("k", T.LongType()), T.StructField("total", T.LongType())]))
    assert {r["k"]: r["total"] for r in found.collect()} == {k: sum(range(k, 3000, 700)) for k in range(700)}


def test_apply_changes_bag_semantics(spark):
    cols = ["id", "v"]
    snap = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", None), ("3", "c")], "id string, v string")
    rows_t = "array<struct<before:array<string>,after:array<string>>>"
    ev = spark.createDataFrame([
        (1, "WRITE_ROWS", [(None, ["1", "a"])]),            # a third copy of (1, a)
        (2, "DELETE_ROWS", [(["2", None], None)]),          # null matches null
        (3, "UPDATE_ROWS", [(["1", "a"], ["1", "b"])]),    # removes all copies of (1, a)
        (4, "DELETE_ROWS", [(["9", "z"], None)]),          # matches nothing
        (5, "WRITE_ROWS", [(None, ["1", "a"])]),            # inserted again after its last delete
    ], f"seq long, event_type string, rows {rows_t}")
    got = {(r["id"], r["v"]): r["copies"] for r in changes.apply_changes(snap, ev, cols).collect()}
    assert got == {("1", "b"): 1, ("1", "a"): 1, ("3", "c"): 1}


def test_lookup_join_never_multiplies(spark):
    left = spark.createDataFrame([("o1", "e1"), ("o2", "e1"), ("o3", None), ("o4", "zz")], "o string, e string")
    right = spark.createDataFrame([("e1", "A", 1), ("e1", "B", 2)], "e string, name string, rank int")
    out = joins.lookup_join(left, right, "e", "e", order=["rank"])
    assert sorted((r["o"], r["name"]) for r in out.collect()) == [("o1", "B"), ("o2", "B"), ("o3", None), ("o4", None)]


def test_failing_ids_share_their_pauses():
    calls = Counter()

    def fetch(name):  # a made-up service: ids are named after what it does with them
        calls[name] += 1
        if name == "lost" or name.startswith("late") and calls[name] == 1:
            return 500, None
        if name == "gate" and calls[name] < 5:
            return 502, None
        if name == "broken":
            raise OSError("no route")
        return (404, None) if name == "unknown" else (200, name)

    late = [f"late{i}" for i in range(200)]
    start = time.perf_counter()
    found = fetch_all(fetch, [*late, "lost", "gate", "broken", "unknown"], pause_on_500=0.05)
    assert time.perf_counter() - start < 2
    assert found[:200] == [(200, name, None) for name in late]
    assert found[200:] == [(500, None, "gave up after 5 attempts (last status 500)"), (200, "gate", None), (None, None, "OSError: no route"), (404, None, "status 404")]
