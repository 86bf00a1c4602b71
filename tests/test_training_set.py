"""The sparse training set against vectors put together from the window feature tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larkspur.plans import features, training
from larkspur.plans.dimensions import model_product_table
from larkspur.workspace import read_table
from test_built_orders import SCHEMA, _row


def test_training_set_equals_the_window_tables(spark, sf001, tmp_path):
    items, promotions = read_table(spark, sf001, "order_items"), read_table(spark, sf001, "promotions")
    groups = model_product_table(read_table(spark, sf001, "product_feed")).where("category_1_dw_id % 2 = 0")  # the others have no category
    found = training.training_set(items, promotions, groups).cache()
    ids = sorted(r[0] for r in groups.select("category_1_dw_id").distinct().collect())
    width, order = 22 + 4 * (len(ids) + 1), sorted(features.SHOP_CALENDAR.lookbacks)
    want = {(r["user_id"], r["ds_kind"], r["anchor_dt"]): (r["label"], {}) for r in features.window_labels(items).collect()}

    def put(rows, place, columns):
        for r in rows.collect():
            vector = want[r["user_id"], r["ds_kind"], r["anchor_dt"]][1]
            vector |= {order.index(r["lookback"]) * width + place(r) + i: float(r[c]) for i, c in enumerate(columns) if abs(r[c]) >= 1e-6}

    totals = ["revenue", "base_revenue", "discount_amount", "coupon_cnt", "event_pe_cnt", "event_ste_cnt"]
    put(features.window_features(items, promotions), lambda r: 0, ["active", "order_cnt", *totals])
    put(features.window_product_features(items, promotions, features.TRACKED_BARCODES),
        lambda r: 8 + 7 * sorted(features.TRACKED_BARCODES).index(r["barcode"]), ["quantity", *totals])
    put(features.window_group_features(items, promotions, groups),
        lambda r: 22 + 4 * (len(ids) if r["category_1_dw_id"] is None else ids.index(r["category_1_dw_id"])), ["quantity", *totals[:3]])

    rows = found.collect()
    assert len(rows) == len(want) and {r["size"] for r in rows} == {7 * width}
    for r in rows:
        label, vector = want[r["user_id"], r["ds_kind"], r["anchor_dt"]]
        assert (r["label"], r["indices"]) == (label, sorted(vector))
        assert all(abs(v - vector[i]) < 1e-6 for i, v in zip(r["indices"], r["values"]))
    assert any(r["label"] for r in rows) and any(not r["indices"] for r in rows)

    stored = training.store_training_set(found, str(tmp_path / "records"))
    assert stored.where(F.col("label").isNull()).count() == 0
    scores = training.fit_and_score(stored, str(tmp_path / "scores"))
    assert scores.count() == found.where("ds_kind = 'test'").count()


def test_a_forest_gets_its_records_in_parts_of_bounded_size(spark, tmp_path):
    records = spark.range(3000).selectExpr("cast(id % 1000 as string) user_id", "date'2016-01-01' anchor_dt", "cast(id % 2 as int) label", "'train' ds_kind",
                                           "200 size", "array(cast(id % 200 as int)) indices", "array(1d) values")
    stored = training.store_training_set(records.coalesce(1), str(tmp_path / "records"))
    dealt = features.even_records(stored, task_bytes=100_000)  # a record takes 1,000 bytes
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 200
    assert features.even_records(stored).rdd.getNumPartitions() == stored.rdd.getNumPartitions()


def test_a_day_is_not_copied_into_each_window(spark):
    days = [dt.date(2015, 7, 1) + dt.timedelta(days=9 * n) for n in range(41)]
    rows = [_row((d.year, d.month, d.day), user, f"{user}-{n // 2}", f"b{n % 3}", qty=n) for user in ("u1", "u2", "u3") for n, d in enumerate(days)]
    promotions = spark.createDataFrame([], "event_id string, type_name string, event_name string, create_dt date")
    groups = spark.createDataFrame([("b0", 5), ("b1", 7)], "barcode string, category_1_dw_id long")
    found = training.training_set(spark.createDataFrame(rows, SCHEMA), promotions, groups)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    whole = sorted(found.collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # a user's days come in several batches
    try:
        assert sorted(found.collect()) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(whole) == 3 * len({r["anchor_dt"] for r in whole}) and any(r["indices"] for r in whole)
