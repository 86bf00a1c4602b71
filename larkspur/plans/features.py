"""Rolling-window labels and features per user and cut.

Plan, for every feature table:

1. clean leaf items (the duplicate collapse shuffles on the whole leaf key, with a partial
   aggregate before the shuffle, so neither a busy buyer nor a pile of copies lands in one task);
2. reduce to one row per (user, day[, group]) with partial aggregation;
3. repartition those rows by user: a user now has a bounded number of rows (a few per calendar
   day), so every later step runs inside that partitioning without another shuffle;
4. join the days to the calendar's (day, cut, position) table, whose size is fixed by the
   calendar parameters and so safe to broadcast;
5. one aggregation keyed by (user[, group], cut, window position), and the cut's label taken
   from position 0 with a window function over (user[, group], cut);
6. zero-filled windows come from the user's first row, which also joins one calendar row per
   window (and per fill value), so there is no cross join, no second scan and no extra join;
7. the window's kind and dates are looked up in the calendar literal.

Distinct orders per window are counted exactly without a second pass: each (order, day) row
carries the order's previous pay day, and counts in a window only when that day is missing or
before the window's start, i.e. on the order's first day inside the window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.plans.calendar import SHOP_CALENDAR, Calendar, CalendarSpec, build_calendar, pay_date_range
from larkspur.plans.orders import item_measures
from larkspur.workspace import read_table, work_dir

# A calendar's (day, cut, position) table is broadcast when it has at most this many rows.
CALENDAR_BROADCAST_ROWS = 2_000_000

# Join key of the calendar rows that give a user every cut; no day number is this small.
FILL_KEY = -(10 ** 9)

# What a forest keeps in memory for the records of one task.
TASK_BYTES = 256 * 1024 ** 2

TOTALS = ["revenue", "base_revenue", "discount_amount", "coupon_cnt", "event_pe_cnt", "event_ste_cnt"]


def shop_calendar(order_items: DataFrame, spec: CalendarSpec = SHOP_CALENDAR) -> Calendar:
    return build_calendar(spec, pay_date_range(order_items))


def _days(spark: SparkSession, cal: Calendar) -> DataFrame:
    days = cal.days_frame(spark)
    return F.broadcast(days) if len(cal.day_rows()) <= CALENDAR_BROADCAST_ROWS else days


def _windows(spark: SparkSession, cal: Calendar) -> DataFrame:
    wins = cal.windows_frame(spark)
    return F.broadcast(wins) if len(cal.window_positions()) <= CALENDAR_BROADCAST_ROWS else wins


def _day_number(col: str | Column) -> Column:
    return F.unix_date(F.col(col) if isinstance(col, str) else col)


def _calendar_keys(spark: SparkSession, cal: Calendar, fill_keys: Sequence[str],
                   fills: Sequence[Mapping] | None, types: Mapping[str, T.DataType]) -> DataFrame:
    """Calendar rows keyed by ``_jd`` (day number), plus one ``FILL_KEY`` row per window and fill.

    Columns: _jd, _cut, _pos, _start, ``_fill`` (true on the fill rows) and ``_fill_<key>`` for
    each key after user_id.
    """
    days = cal.days_frame(spark).select(_day_number("pay_dt").alias("_jd"), "_cut", "_pos", "_start",
                                        F.lit(False).alias("_fill"),
                                        *[F.lit(None).cast(types[k]).alias(f"_fill_{k}") for k in fill_keys])
    n = len(cal.day_rows())
    if fills is not None:
        fill_rows = [(FILL_KEY, ci, pos, None, True, *[f.get(k) for k in fill_keys])
                     for ci, pos in cal.window_positions() for f in fills]
        schema = T.StructType([T.StructField("_jd", T.IntegerType()), T.StructField("_cut", T.IntegerType()),
                               T.StructField("_pos", T.IntegerType()), T.StructField("_start", T.DateType()),
                               T.StructField("_fill", T.BooleanType()),
                               *[T.StructField(f"_fill_{k}", types[k]) for k in fill_keys]])
        days = days.unionByName(spark.createDataFrame(fill_rows, schema))
        n += len(fill_rows)
    return F.broadcast(days) if n <= CALENDAR_BROADCAST_ROWS else days


def window_totals(daily: DataFrame, cal: Calendar, keys: Sequence[str], measures: Sequence[str],
                  fills: Sequence[Mapping] | None = None, distinct_orders: str | None = None) -> DataFrame:
    """Per (keys, cut, window position): the sums of the measures, ``_active`` and ``_label``.

    ``daily`` holds rows keyed by ``keys`` (user_id first) and ``pay_dt`` with the measure
    columns, already reduced to a bounded number of rows per user and day. With ``fills``, every
    user gets every window once per fill, a mapping of values for the keys after user_id (``[{}]``
    when user_id is the only key); such windows carry null sums. ``distinct_orders`` names a
    measure that counts orders: it is added only where ``_prev_dt`` (the order's previous pay day)
    is null or before the window's start. ``_active`` is 1 where the window has a row, ``_label``
    is 1 where the cut's label window (position 0) has one.
    """
    spark = daily.sparkSession
    extra = [k for k in keys if k != "user_id"]
    types = {f.name: f.dataType for f in daily.schema.fields}
    rows = daily.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")
    if fills is not None:
        rows = rows.withColumn("_first", F.row_number().over(Window.partitionBy("user_id").orderBy("pay_dt")) == 1)
        jd = F.when(F.col("_first"), F.array(_day_number("pay_dt"), F.lit(FILL_KEY))) \
            .otherwise(F.array(_day_number("pay_dt")))
    else:
        jd = F.array(_day_number("pay_dt"))
    rows = rows.withColumn("_jd", F.explode(jd))
    exp = rows.join(_calendar_keys(spark, cal, extra, fills, types), "_jd")
    data = ~F.col("_fill")
    cols = [F.when(data, F.col(k)).otherwise(F.col(f"_fill_{k}")).alias(k) for k in extra]
    vals = []
    for m in measures:
        v = F.col(m)
        if m == distinct_orders:
            v = F.when(F.col("_prev_dt").isNull() | (F.col("_prev_dt") < F.col("_start")), v).otherwise(F.lit(0))
        vals.append(F.when(data, v).alias(m))
    exp = exp.select("user_id", *cols, "_cut", "_pos", *vals, F.when(data, F.lit(1)).alias("_hit"))
    grouped = exp.groupBy(*keys, "_cut", "_pos").agg(*[F.sum(m).alias(m) for m in measures],
                                                     F.max("_hit").alias("_hit"))
    label = F.max(F.when(F.col("_pos") == 0, F.col("_hit"))).over(Window.partitionBy(*keys, "_cut"))
    return grouped.select(*keys, "_cut", "_pos", *measures, F.coalesce("_hit", F.lit(0)).alias("_active"),
                          F.coalesce(label, F.lit(0)).alias("_label"))


def explode_windows(totals: DataFrame, cal: Calendar, keys: Sequence[str], measures: Sequence[str],
                    include_label: bool = False) -> DataFrame:
    """One row per (keys, cut, window) from ``window_totals`` output, with the window's dates.

    Columns: keys, ds_kind, anchor_dt, window, lookback, start_dt, end_dt, ``label`` (activity in
    the cut's label window), ``active`` and each measure (null where the window had no rows).
    """
    t = totals if include_label else totals.where(F.col("_pos") > 0)
    t = t.join(_windows(totals.sparkSession, cal), ["_cut", "_pos"])
    return t.select(*keys, "ds_kind", "anchor_dt", "window", "lookback", "start_dt", "end_dt",
                    F.col("_label").alias("label"), F.col("_active").alias("active"), *measures)


def _daily_user_totals(measures: DataFrame) -> DataFrame:
    """Rows per (user, day, previous day of the order): orders and sums of the item measures.

    ``_prev_dt`` is the order's latest pay day before this one (null on its first day); nearly
    every order has a single day, so this is about one row per user and day.
    """
    per_order = measures.groupBy("user_id", "pay_dt", "order_id").agg(*[F.sum(m).alias(m) for m in TOTALS])
    prev = F.lag("pay_dt").over(Window.partitionBy("user_id", "order_id").orderBy("pay_dt"))
    return per_order.withColumn("_prev_dt", prev).groupBy("user_id", "pay_dt", "_prev_dt").agg(
        F.count(F.lit(1)).alias("_n_orders"), *[F.sum(m).alias(m) for m in TOTALS])


def user_window_table(order_items: DataFrame, promotions: DataFrame | None = None, cal: Calendar | None = None,
                      include_label: bool = False) -> DataFrame:
    """Every clean user x cut x window, with activity, exact distinct orders and measure sums."""
    cal = cal or shop_calendar(order_items)
    daily = _daily_user_totals(item_measures(order_items, promotions))
    names = ["_n_orders", *TOTALS]
    totals = window_totals(daily, cal, ["user_id"], names, fills=[{}], distinct_orders="_n_orders")
    return explode_windows(totals, cal, ["user_id"], names, include_label=include_label)


def customer_window_spend(order_items: DataFrame, promotions: DataFrame | None = None, cal: Calendar | None = None) -> DataFrame:
    """Per customer, cut and look-back: label, activity, distinct orders and revenue."""
    t = user_window_table(order_items, promotions, cal)
    return t.select(
        "user_id", "ds_kind", "anchor_dt", F.col("lookback").cast("int").alias("lookback"),
        F.col("label").cast("int").alias("label"), F.col("active").cast("int").alias("active"),
        F.coalesce(F.col("_n_orders"), F.lit(0)).cast("long").alias("order_cnt"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
    )


def window_features(order_items: DataFrame, promotions: DataFrame, cal: Calendar | None = None) -> DataFrame:
    """Per user, cut and look-back: activity, distinct orders and zero-filled measure sums."""
    t = user_window_table(order_items, promotions, cal)
    longs = {"coupon_cnt", "event_pe_cnt", "event_ste_cnt"}
    return t.select(
        "user_id", "ds_kind", "anchor_dt", F.col("lookback").cast("int").alias("lookback"), "start_dt", "end_dt",
        F.col("active").cast("int").alias("active"),
        F.coalesce(F.col("_n_orders"), F.lit(0)).cast("long").alias("order_cnt"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("long" if m in longs else "double").alias(m)
          for m in ["revenue", "base_revenue", "discount_amount", "coupon_cnt", "event_pe_cnt", "event_ste_cnt"]],
    )


def window_labels(order_items: DataFrame, cal: Calendar | None = None) -> DataFrame:
    """Per user and cut: the label window and 1 if the user bought in it, else 0."""
    cal = cal or shop_calendar(order_items)
    from larkspur.plans.orders import clean_items
    daily = clean_items(order_items).groupBy("user_id", "pay_dt").agg(F.count(F.lit(1)).alias("_n"))
    totals = window_totals(daily, cal, ["user_id"], ["_n"], fills=[{}])
    t = explode_windows(totals.where(F.col("_pos") == 0), cal, ["user_id"], ["_n"], include_label=True)
    return t.select("user_id", "ds_kind", "anchor_dt", F.col("start_dt").alias("y_start"),
                    F.col("end_dt").alias("y_end"), F.col("label").cast("int").alias("label"))


def window_product_features(order_items: DataFrame, promotions: DataFrame, barcodes: Sequence[str],
                            cal: Calendar | None = None) -> DataFrame:
    """Per user, cut, look-back and listed barcode: zero-filled sums of the item measures."""
    cal = cal or shop_calendar(order_items)
    measures = item_measures(order_items, promotions)
    names = ["quantity", *TOTALS]
    # Items of other products keep only the user present: their barcode and sums are null.
    listed = F.col("barcode").isin(*barcodes)
    daily = measures.groupBy("user_id", F.when(listed, F.col("barcode")).alias("barcode"), "pay_dt").agg(
        *[F.sum(F.when(listed, F.col(m))).alias(m) for m in names])
    totals = window_totals(daily, cal, ["user_id", "barcode"], names, fills=[{"barcode": b} for b in barcodes])
    t = explode_windows(totals.where(F.col("barcode").isNotNull()), cal, ["user_id", "barcode"], names)
    longs = {"quantity", "coupon_cnt", "event_pe_cnt", "event_ste_cnt"}
    return t.select("user_id", "ds_kind", "anchor_dt", F.col("lookback").cast("int").alias("lookback"), "barcode",
                    *[F.coalesce(F.col(m), F.lit(0)).cast("long" if m in longs else "double").alias(m) for m in names])


def window_group_features(order_items: DataFrame, promotions: DataFrame, groups: DataFrame,
                          group_col: str = "category_1_dw_id", cal: Calendar | None = None) -> DataFrame:
    """Per user, cut, look-back and purchased group: sums of quantity and the three amounts.

    ``groups`` maps barcode to ``group_col``; a barcode missing there has a null group, which is a
    group of its own. Windows without purchases give no rows.
    """
    cal = cal or shop_calendar(order_items)
    measures = item_measures(order_items, promotions)
    names = ["quantity", "revenue", "base_revenue", "discount_amount"]
    g = groups.select("barcode", group_col)
    tagged = measures.join(g, "barcode", "left")
    daily = tagged.groupBy("user_id", group_col, "pay_dt").agg(*[F.sum(m).alias(m) for m in names])
    totals = window_totals(daily, cal, ["user_id", group_col], names)
    t = explode_windows(totals, cal, ["user_id", group_col], names).where("active = 1")
    return t.select("user_id", "ds_kind", "anchor_dt", F.col("lookback").cast("int").alias("lookback"),
                    F.col(group_col).cast("long").alias(group_col),
                    F.coalesce(F.col("quantity"), F.lit(0)).cast("long").alias("quantity"),
                    *[F.coalesce(F.col(m), F.lit(0.0)).cast("double").alias(m)
                      for m in ["revenue", "base_revenue", "discount_amount"]])


def window_calendar(order_items: DataFrame, spec: CalendarSpec = SHOP_CALENDAR) -> DataFrame:
    """The calendar as rows: one per cut window."""
    return build_calendar(spec, pay_date_range(order_items)).frame(order_items.sparkSession)


def range_join(items: DataFrame, cal: Calendar) -> DataFrame:
    """Every (item, window) pair with start_dt <= pay_dt <= end_dt.

    The windows are expanded to days (bounded by the calendar parameters) and equi-joined on the
    day, so no non-equi join is planned.
    """
    spark = items.sparkSession
    days = [r[0] for r in cal.day_rows()]
    items = items.where(F.col("pay_dt").between(F.lit(min(days)), F.lit(max(days)))) if days else items
    joined = items.join(_days(spark, cal), "pay_dt").join(_windows(spark, cal), ["_cut", "_pos"])
    return joined.select("user_id", "pay_dt", "barcode", "order_id", "ds_kind", "anchor_dt", "window", "lookback")


def training_vectors(order_items: DataFrame, promotions: DataFrame | None = None, cal: Calendar | None = None) -> DataFrame:
    """One row per (user, ds_kind, anchor_dt): the label as a double and the feature array.

    The features are (active, order_cnt, revenue) for each look-back in ascending order; a cut
    without some look-back gives zeros there. The per-window rows of one user and cut (at most
    one per window position) are folded into a map in the user partitioning, without a shuffle.
    """
    cal = cal or shop_calendar(order_items)
    measures = item_measures(order_items, promotions)
    daily = _daily_user_totals(measures).select("user_id", "pay_dt", "_prev_dt", "_n_orders", "revenue")
    totals = window_totals(daily, cal, ["user_id"], ["_n_orders", "revenue"], fills=[{}],
                           distinct_orders="_n_orders")
    per_cut = totals.groupBy("user_id", "_cut").agg(
        F.max(F.when(F.col("_pos") == 0, F.col("_active"))).alias("_label"),
        F.map_from_entries(F.collect_list(F.struct("_pos", F.struct("_active", "_n_orders", "revenue")))).alias("_w"))
    cuts = _windows(per_cut.sparkSession, cal).where(F.col("_pos") == 0).select("_cut", "ds_kind", "anchor_dt")
    order = sorted(range(len(cal.spec.lookbacks)), key=lambda j: cal.spec.lookbacks[j])
    feats = []
    for j in order:
        w = F.element_at("_w", F.lit(j + 1))
        feats += [F.coalesce(w["_active"], F.lit(0)).cast("double"),
                  F.coalesce(w["_n_orders"], F.lit(0)).cast("double"),
                  F.coalesce(w["revenue"], F.lit(0.0)).cast("double")]
    return per_cut.join(cuts, "_cut").select("user_id", "ds_kind", "anchor_dt",
                                             F.col("_label").cast("double").alias("label"),
                                             F.array(*feats).alias("features_array"))


def assemble_vectors(order_items: DataFrame, promotions: DataFrame | None = None, cal: Calendar | None = None) -> DataFrame:
    """Training rows with a dense ``features`` vector, and the vector read back as an array."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    rows = training_vectors(order_items, promotions, cal)
    vec = rows.withColumn("features", array_to_vector("features_array")).drop("features_array")
    return vec.withColumn("features_array", vector_to_array("features"))


def even_records(records: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Training records dealt out so that what a forest keeps of one task's records has a bound.

    A forest keeps every feature of a record as a number, zeros included. Stored vectors are far smaller, so one part of a file can hold millions.
    """
    one = records.select("features").first()
    if one is None:
        return records
    parts = math.ceil(records.count() * (4 * len(one["features"]) + 200) / task_bytes)
    return records if parts <= 1 else records.repartition(max(parts, records.sparkSession.sparkContext.defaultParallelism), "user_id")


def train_purchase_classifier(order_items: DataFrame, promotions: DataFrame | None = None, cal: Calendar | None = None,
                              num_trees: int = 10, seed: int = 7) -> DataFrame:
    """Fit a random forest on the train records and score the test records.

    The records are computed once and stored by kind; fitting and scoring read their own part back.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array
    spark = order_items.sparkSession
    stored = f"{work_dir(spark, 'training-set')}/records"
    assemble_vectors(order_items, promotions, cal).drop("features_array").write.partitionBy("ds_kind").parquet(stored)
    rows = spark.read.parquet(stored).select("user_id", "ds_kind", "label", "features")
    train = rows.where("ds_kind = 'train'")
    test = rows.where("ds_kind = 'test'")
    model = RandomForestClassifier(numTrees=num_trees, seed=seed, labelCol="label",
                                   featuresCol="features").fit(even_records(train))
    # Score with a copy: the fitted model keeps a training summary that refers to the session,
    # and scoring ships the model to the executors.
    model = model.copy()
    scored = model.transform(test)
    return scored.select("user_id", "label", vector_to_array("probability").alias("probability"),
                         F.col("prediction").cast("double").alias("prediction"))


# Jobs over a folder of shop tables.

def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_items")


def _shop(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _items(spark, tables_dir), read_table(spark, tables_dir, "promotions")


def customer_window_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_window_spend(_items(spark, tables_dir))


def window_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_features(*_shop(spark, tables_dir))


def window_features_multi_day_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same features over pre-sale items, whose orders can be paid over several days."""
    return window_features(read_table(spark, tables_dir, "presale_items"), read_table(spark, tables_dir, "promotions"),
                           build_calendar(SHOP_CALENDAR))


def window_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_labels(_items(spark, tables_dir))


def window_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_calendar(_items(spark, tables_dir))


# Barcodes whose per-product features the shop tracks.
TRACKED_BARCODES = ("6900000000000", "6999999999997")


def window_product_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_product_features(*_shop(spark, tables_dir), TRACKED_BARCODES)


def window_group_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larkspur.plans.dimensions import model_product_table
    groups = model_product_table(read_table(spark, tables_dir, "product_feed"))
    return window_group_features(*_shop(spark, tables_dir), groups)


def range_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larkspur.plans.orders import clean_items
    oi = _items(spark, tables_dir)
    return range_join(clean_items(oi), shop_calendar(oi))


def assemble_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assemble_vectors(_items(spark, tables_dir)).select("user_id", "ds_kind", "anchor_dt", "label",
                                                              "features_array")


def train_purchase_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_purchase_classifier(_items(spark, tables_dir))
