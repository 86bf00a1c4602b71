"""The full training set: user, product and category features per user and cut, as sparse vectors.

For every look-back a vector holds a user's window features, the sums of each tracked product and those of each product category.
All of them come from one pass over the users' days: a day's rows are told apart by their place in the vector.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.plans.calendar import Calendar
from larkspur.plans.dimensions import model_product_table
from larkspur.plans.features import TOTALS, TRACKED_BARCODES, _daily_user_totals, even_records, shop_calendar
from larkspur.plans.orders import item_measures
from larkspur.workspace import read_table, work_dir

USER_VALUES = ["_active", "_n_orders", *TOTALS]
PRODUCT_VALUES = ["quantity", *TOTALS]
CATEGORY_VALUES = ["quantity", "revenue", "base_revenue", "discount_amount"]
SMALLEST = 1e-6  # smaller values count as zero
EPOCH = dt.date(1970, 1, 1)
NO_DAY = -(10 ** 9)  # before every window

STORED = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("anchor_dt", T.DateType()), T.StructField("label", T.IntegerType()),
                       T.StructField("features", VectorUDT()), T.StructField("ds_kind", T.StringType())])


def category_places(groups: DataFrame, first: int) -> DataFrame:
    """``(category_1_dw_id, place)``: where each category's values begin, by ascending id, the missing category last."""
    ids = groups.select("category_1_dw_id").where("category_1_dw_id is not null").distinct()
    rank = F.row_number().over(Window.orderBy("category_1_dw_id")) - 1
    return ids.select("category_1_dw_id", (F.lit(first) + rank * len(CATEGORY_VALUES)).alias("place"))


def _daily_values(measures: DataFrame, groups: DataFrame, barcodes: Sequence[str], places: DataFrame, missing: int) -> DataFrame:
    """One row per user, day and place in a look-back's part of the vector, with the ``sums`` that belong there and on.

    Only a user's own rows, at place 0, have ``_prev_dt``. All ``sums`` are equally long, zeros behind.
    """
    def values(names: Sequence[str]) -> Column:
        zeros = [F.lit(0.0)] * (len(USER_VALUES) - len(names))
        return F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in names], *zeros).alias("sums")

    def daily(rows: DataFrame, names: Sequence[str]) -> DataFrame:
        summed = rows.groupBy("user_id", "place", "pay_dt").agg(*[F.sum(n).alias(n) for n in names])
        return summed.select("user_id", "pay_dt", F.lit(None).cast("date").alias("_prev_dt"), F.col("place").cast("int"), values(names))

    users = _daily_user_totals(measures).withColumn("_active", F.lit(1)).select("user_id", "pay_dt", "_prev_dt", F.lit(0).alias("place"), values(USER_VALUES))
    tracked = F.array_position(F.array(*[F.lit(b) for b in sorted(barcodes)]), F.col("barcode")).cast("int") - 1
    products = measures.where(tracked >= 0).withColumn("place", len(USER_VALUES) + tracked * len(PRODUCT_VALUES))
    placed = groups.select("barcode", "category_1_dw_id").join(places, "category_1_dw_id").select("barcode", "place")
    categories = measures.join(placed, "barcode", "left").withColumn("place", F.coalesce("place", F.lit(missing)))
    return users.unionByName(daily(products, PRODUCT_VALUES)).unionByName(daily(categories, CATEGORY_VALUES))


def _whole_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by user, regrouped so that no user is in two tables."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        users = rows["user_id"]
        last = pc.index(users, users[-1]).as_py() if len(rows) else 0
        if last:
            yield rows.slice(0, last)
        rest = rows.slice(last)
    if rest is not None and len(rest):
        yield rest


def _window_vectors(daily: DataFrame, cal: Calendar, width: int) -> DataFrame:
    """Per user and cut: the label and the values that aren't zero, from the ``sums`` of the days in each look-back.

    A user has a bounded number of rows here, at most one per day and place but for orders paid over several days. Days are
    added up per window in arrays, for many users at once, so a day isn't copied into each of the windows that hold it.
    """
    order = sorted(cal.spec.lookbacks)
    cuts = cal.cuts
    windows = [([(d - EPOCH).days for d in c.label], sorted((order.index(k), (s - EPOCH).days, (e - EPOCH).days) for k, s, e in c.lookbacks)) for c in cuts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_users(batches):
            coded = rows["user_id"].combine_chunks().dictionary_encode()
            names, user = coded.dictionary, coded.indices.to_numpy()
            day, before, place = (rows[c].to_numpy() for c in ("day", "before", "place"))
            sums = pc.list_flatten(rows["sums"]).to_numpy().reshape(len(rows), -1)
            labels = np.zeros((len(names), len(cuts)), np.int32)
            found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))]
            for cut, ((first, last), lookbacks) in enumerate(windows):
                labels[user[(place == 0) & (day >= first) & (day <= last)], cut] = 1
                for block, start, end in lookbacks:
                    inside = np.flatnonzero((day >= start) & (day <= end))
                    if not len(inside):
                        continue
                    of, at, values = user[inside], place[inside], sums[inside]
                    values[before[inside] >= start, 1] = 0  # an order counts on its first day in the window
                    begins = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (at[1:] != at[:-1])])
                    of, at, values = of[begins], at[begins], np.add.reduceat(values, begins)
                    values[at == 0, 0] = 1  # active, on however many days
                    row, column = np.nonzero(~(np.abs(values) < SMALLEST))
                    found.append((of[row] * len(cuts) + cut, block * width + at[row] + column, values[row, column]))
            record, index, value = (np.concatenate(x) for x in zip(*found))
            by_record = np.argsort(record, kind="stable")
            ends = pa.array(np.r_[0, np.cumsum(np.bincount(record, minlength=labels.size))].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(np.repeat(np.arange(len(names)), len(cuts)))), pa.array([c.ds_kind for c in cuts] * len(names)),
                 pa.array([c.anchor for c in cuts] * len(names)), pa.array(labels.ravel()),
                 pa.ListArray.from_arrays(ends, pa.array(index[by_record].astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(value[by_record]))],
                ["user_id", "ds_kind", "anchor_dt", "label", "indices", "values"])

    partitions = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = daily.select("user_id", "place", F.unix_date("pay_dt").alias("day"), F.coalesce(F.unix_date("_prev_dt"), F.lit(NO_DAY)).alias("before"), "sums")
    return rows.repartition(partitions, "user_id").sortWithinPartitions("user_id", "place").mapInArrow(
        run, "user_id string, ds_kind string, anchor_dt date, label int, indices array<int>, values array<double>")


def training_set(order_items: DataFrame, promotions: DataFrame, groups: DataFrame, barcodes: Sequence[str] = TRACKED_BARCODES,
                 cal: Calendar | None = None) -> DataFrame:
    """One row per user and cut: ``(user_id, ds_kind, anchor_dt, label, size, indices, values)``.

    ``groups`` maps barcode to ``category_1_dw_id``. ``indices`` are the ascending places of the values that aren't zero.
    """
    cal = cal or shop_calendar(order_items)
    spark = order_items.sparkSession
    stored = f"{work_dir(spark, 'item-measures')}/items"
    item_measures(order_items, promotions).write.parquet(stored)
    first = len(USER_VALUES) + len(barcodes) * len(PRODUCT_VALUES)
    places = category_places(groups, first)
    missing = first + places.count() * len(CATEGORY_VALUES)
    width = missing + len(CATEGORY_VALUES)
    daily = _daily_values(spark.read.parquet(stored), groups, barcodes, places, missing)
    return _window_vectors(daily, cal, width).select(
        "user_id", "ds_kind", "anchor_dt", "label", F.lit(width * len(cal.spec.lookbacks)).alias("size"), "indices", "values")


def store_training_set(records: DataFrame, path: str) -> DataFrame:
    """Store training records by kind and return them with their features as sparse vectors.

    A vector is stored as the struct that MLlib keeps it in, so reading it back gives vectors without a Python step.
    """
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), "size", "indices", "values")
    records.select("user_id", "anchor_dt", "label", vector.alias("features"), "ds_kind").write.partitionBy("ds_kind").parquet(path)
    return records.sparkSession.read.schema(STORED).parquet(path)


def fit_and_score(stored: DataFrame, path: str, num_trees: int = 10, seed: int = 7) -> DataFrame:
    """Fit a random forest on the stored train records and store the scores of the test records under ``path``."""
    forest = RandomForestClassifier(numTrees=num_trees, seed=seed, labelCol="label", featuresCol="features")
    model = forest.fit(even_records(stored.where("ds_kind = 'train'"))).copy()  # the copy leaves the session's training summary behind
    scored = model.transform(stored.where("ds_kind = 'test'"))
    scored.select("user_id", "anchor_dt", "label", vector_to_array("probability").alias("probability"), "prediction").write.parquet(path)
    return stored.sparkSession.read.parquet(path)


def training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the full training set, fit the classifier on its train part and store the scores of its test part."""
    folder = work_dir(spark, "full-training-set")
    groups = model_product_table(read_table(spark, tables_dir, "product_feed"))
    records = training_set(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "promotions"), groups)
    stored = store_training_set(records, f"{folder}/records")
    fit_and_score(stored, f"{folder}/scores")
    raw = T.StructType([*STORED.fields[:3], T.StructField("features", VectorUDT.sqlType()), STORED.fields[4]])
    return spark.read.schema(raw).parquet(f"{folder}/records").select(
        "user_id", "ds_kind", "anchor_dt", "label", "features.size", "features.indices", "features.values")
