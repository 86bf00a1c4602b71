"""User-function jobs on the shop's tables, written against the ``udfs`` operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.udfs import apply_scalar, flat_map, fold_groups
from larkspur.plans.calendar import SHOP_CALENDAR, build_calendar, pay_date_range
from larkspur.plans.orders import clean_items, item_measures
from larkspur.workspace import read_table

CATEGORY_OUTPUT = T.StructType([T.StructField("category_path", T.StringType()),
                                T.StructField("category_key", T.StringType())])


def merge_category(category_1, category_2) -> tuple:
    """A product's category path (first non-null level first) and a normalised key of its top level."""
    levels = [c for c in (category_1, category_2) if c is not None]
    path = " > ".join(levels) if levels else None
    top = category_1 if category_1 is not None else category_2
    return path, (top.strip().casefold() if top is not None else None)


def udf_scalar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "product_feed")
    return apply_scalar(feed, merge_category, ["category_1", "category_2"], CATEGORY_OUTPUT)


WINDOW_ROW = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("pay_dt", T.DateType()),
    T.StructField("barcode", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("ds_kind", T.StringType()), T.StructField("anchor_dt", T.DateType()),
    T.StructField("window", T.StringType()), T.StructField("lookback", T.IntegerType()),
])


def window_expander(calendar_rows: list[tuple]):
    """A flat-map function giving every (item, cut window) pair whose window holds the item's date.

    The calendar is indexed by day once, so each item looks up its own windows directly.
    """
    import datetime as dt
    by_day: dict = {}
    for ds_kind, _, anchor, window, lookback, start, end in calendar_rows:
        d = start
        while d <= end:
            by_day.setdefault(d, []).append((ds_kind, anchor, window, lookback))
            d += dt.timedelta(days=1)
    names = [f.name for f in WINDOW_ROW.fields]

    def expand(items: pd.DataFrame) -> pd.DataFrame:
        out = []
        for user, day, barcode, order in items[["user_id", "pay_dt", "barcode", "order_id"]].itertuples(index=False):
            for ds_kind, anchor, window, lookback in by_day.get(day, ()):
                out.append((user, day, barcode, order, ds_kind, anchor, window, lookback))
        frame = pd.DataFrame(out, columns=names)
        frame["lookback"] = frame["lookback"].astype("Int32")
        return frame

    return expand


def udtf_flat_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    oi = read_table(spark, tables_dir, "order_items")
    cal = build_calendar(SHOP_CALENDAR, pay_date_range(oi))
    items = clean_items(oi).select("user_id", "pay_dt", "barcode", "order_id")
    return flat_map(items, window_expander(cal.rows()), WINDOW_ROW)


ROLLUP = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("n_items", T.LongType()),
    T.StructField("n_orders", T.LongType()), T.StructField("revenue", T.DoubleType()),
    T.StructField("first_dt", T.StringType()), T.StructField("last_dt", T.StringType()),
])


def udaf_fold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user order rollup as a user fold: items, distinct orders, revenue, first and last day.

    The per-user order set is kept per (user, order) first, so a fold state holds each of the
    user's orders once; the distinct orders are reduced before the fold.
    """
    items = item_measures(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "promotions"))
    per_order = items.groupBy("user_id", "order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("revenue").alias("revenue"),
        F.min("pay_dt").alias("first_dt"), F.max("pay_dt").alias("last_dt"))
    rows = per_order.select("user_id", "order_id", "n_items", "revenue",
                            F.col("first_dt").cast("string").alias("first_dt"),
                            F.col("last_dt").cast("string").alias("last_dt"))
    return fold_groups(rows, ["user_id"], _order_zero, _order_step, _order_merge, _order_finish, ROLLUP)


def _order_zero():
    return {"n": 0, "orders": 0, "revenue": 0.0, "first": None, "last": None}


def _order_step(acc, row):
    rev = row["revenue"]
    acc["n"] += int(row["n_items"])
    acc["orders"] += 1
    acc["revenue"] += 0.0 if rev is None or pd.isna(rev) else float(rev)
    acc["first"] = row["first_dt"] if acc["first"] is None or row["first_dt"] < acc["first"] else acc["first"]
    acc["last"] = row["last_dt"] if acc["last"] is None or row["last_dt"] > acc["last"] else acc["last"]
    return acc


def _order_merge(a, b):
    firsts = [x for x in (a["first"], b["first"]) if x is not None]
    lasts = [x for x in (a["last"], b["last"]) if x is not None]
    return {"n": a["n"] + b["n"], "orders": a["orders"] + b["orders"], "revenue": a["revenue"] + b["revenue"],
            "first": min(firsts) if firsts else None, "last": max(lasts) if lasts else None}


def _order_finish(acc):
    return {"n_items": acc["n"], "n_orders": acc["orders"], "revenue": acc["revenue"],
            "first_dt": acc["first"], "last_dt": acc["last"]}
