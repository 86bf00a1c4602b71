"""Purchase trees in parts, their merge, and values along a path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from larkspur.plans import trees as plans
from larkspur.plans.facts import user_order_history, write_history_text
from larkspur.plans.orders import item_measures
from larkspur.workspace import read_table
FORM = "root string, d int, i string, v int, tags array<struct<t:string>>"


def test_a_busy_user_fills_several_lines_of_the_history_table(spark, tmp_path):
    items = [("busy", dt.date(2016, 1, 1 + n % 3), f"o{n:02}", "b", n, 1.5, None, "show") for n in range(25)] + [("one", None, "o", "b", 1, 2.0, "t", None)]
    fields = "pay_dt date, order_id string, barcode string, quantity int, price double, event_type_name string, show_name string"
    history = user_order_history(spark.createDataFrame(items, "user_id string, " + fields), part_items=10)
    back = {r["user_id"]: r for r in write_history_text(history, f"{tmp_path}/history").collect()}
    assert [tuple(i) for i in back["busy"]["items"]] == sorted(i[1:] for i in items[:25]) and back["busy"]["n_items"] == 25
    assert [tuple(i) for i in back["one"]["items"]] == [items[25][1:]]
    assert sorted(line.count("order_id") for line, in spark.read.text(f"{tmp_path}/history").collect()) == [1, 5, 10, 10]


def test_only_items_of_busy_users_are_numbered_in_order(spark):
    rows = [(user, dt.date(2016, 1, 1 + n % 2), f"b{n % 3}", f"o{n:02}") for user, size in (("busy", 25), ("exact", 10), ("one", 1)) for n in range(size)]
    items = spark.createDataFrame(rows, "user_id string, pay_dt date, barcode string, order_id string").repartition(3)
    found = {(r["user_id"], r["pay_dt"], r["barcode"], r["order_id"]): r["part"] for r in plans.numbered_items(items, part_orders=10).collect()}
    assert found == {row: 1 + place // 10 for user in ("busy", "exact", "one") for place, row in enumerate(sorted(r for r in rows if r[0] == user))}


def test_every_item_has_a_coupon_and_a_show_value(spark, sf001):
    values = plans.values_at_path_job(spark, sf001)
    measures = item_measures(read_table(spark, sf001, "order_items"), read_table(spark, sf001, "promotions"), keep=["show_id"])
    found = {(r["path"].split(".")[-1], r["user_id"]): (r["n"], r["present"]) for r in values.groupBy("path", "user_id").agg(
        F.count("*").alias("n"), F.count("value").alias("present")).collect()}
    shown = F.sum(F.when(~F.col("show_id").isin("", "NULL", "null"), 1).otherwise(0))
    for r in measures.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("coupon_cnt").alias("coupons"), shown.alias("shows")).collect():
        assert found["coupon_id", r["user_id"]] == (r["n"], r["coupons"])
        assert found["show_id", r["user_id"]] == (r["n"], r["shows"])
