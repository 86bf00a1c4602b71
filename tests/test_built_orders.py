"""Window features on built order items with odd rows: an order on two days, repeats,
restatements, blank ids and null amounts, checked against the statements."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from compare import assert_same, duck_rows
from larkspur.plans import features, orders
from larkspur.plans.sql_text import statement

SCHEMA = ("pay_dt date, user_id string, order_id string, barcode string, quantity int, price double, "
          "warehouse_id string, show_id string, preview_show_id string, replay_show_id string, coupon_id string, "
          "event_id string, coupon_discount_amount double, system_discount_amount double, tax_amount double, "
          "logistics_amount double, load_dt date")


def _row(day, user, order, barcode, qty=1, price=10.0, load=None, coupon=None, event=None, tax=1.0):
    d = dt.date(*day) if len(day) == 3 else dt.date(2016, *day)
    return (d, user, order, barcode, qty, price, "WH01", None, None, None, coupon, event, 0.0, 0.5, tax, 2.0,
            load or d + dt.timedelta(days=1))


@pytest.fixture(scope="module")
def built(spark):
    # Made-up order items for the test.
    rows = [
        _row((3, 1), "u1", "o1", "b1"), _row((3, 2), "u1", "o1", "b2"),          # one order on two days
        _row((3, 2), "u1", "o1", "b2"),                                        # exact repeat
        _row((3, 5), "u1", "o2", "b1", qty=2), _row((3, 5), "u1", "o2", "b1", qty=3, load=dt.date(2016, 4, 1)),
        _row((3, 6), "u1 ", "o3", "b1", coupon="C1", event="E1"),              # trailing space: another user
        _row((3, 7), "u2", "o4", "b3", qty=None), _row((3, 7), "NULL", "o5", "b3"),
        _row((3, 8), "u2", "", "b3"), _row((3, 9), "u2", "o6", "b3", tax=None, event="null"),
        _row((5, 20), "u3", "o7", "b4", price=None), _row((8, 15), "u3", "o8", "b4", event="E2"),
        _row((6, 30), "u4", "o9", "b5"), _row((1, 2), "u4", "o10", "b5"),
        _row((2015, 7, 1), "u5", "o11", "b5"),      # the items span the whole history, so every cut is kept
    ]
    promos = [("E1", "专题", "feature", dt.date(2016, 1, 1)), ("E2", "活动", "old", dt.date(2016, 1, 1)),
              ("E2", "活动", "new", dt.date(2016, 2, 1))]
    folder = tempfile.mkdtemp(prefix="larkspur-built-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "order_items.parquet"))
    spark.createDataFrame(promos, "event_id string, type_name string, event_name string, create_dt date") \
        .coalesce(1).write.parquet(os.path.join(folder, "promotions.parquet"))
    return folder


@pytest.mark.parametrize("name,job", [
    ("customer_window_spend", features.customer_window_spend_job),
    ("window_features", features.window_features_job),
    ("window_labels", features.window_labels_job),
    ("item_measures", orders.item_measures_job),
    ("assemble_vectors", features.assemble_vectors_job),
])
def test_built_rows_match_statement(spark, built, name, job):
    cols, rows = duck_rows(statement(name), built, ["order_items", "promotions"])
    assert_same(job(spark, built), cols, rows)


def test_two_day_order_counts_once(spark, built):
    got = features.customer_window_spend_job(spark, built).where("user_id = 'u1' AND ds_kind = 'test' AND lookback = 59")
    # The test cut's 59-day look-back ends 2016-06-30, so it holds none of u1's March items.
    assert got.first()["order_cnt"] == 0
    train = features.customer_window_spend_job(spark, built).where("user_id = 'u1' AND order_cnt > 0").collect()
    assert max(r["order_cnt"] for r in train) == 2
