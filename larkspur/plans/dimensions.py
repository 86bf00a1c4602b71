"""Product and show dimensions, the category dictionary and the model-layer product table.

A replay of the product feeds, oldest first, has a closed form that needs no loop over feed
dates: a barcode's first and latest dates are its earliest and latest feed, each attribute is its
latest non-null value, and new ids follow (first feed date, barcode). So the whole history merges
in one pass, and an existing dimension is merged with the same function.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.aggregates import last_wins
from larkspur.operators.warehouse import merge_dimension, new_keyword_ids, path_exists, replace_table
from larkspur.workspace import read_table, work_dir

PRODUCT_ATTRS = ["product_name", "category_1", "category_2"]

PRODUCT_DIM_SCHEMA = T.StructType([
    T.StructField("dw_id", T.LongType()), T.StructField("dw_src_id", T.StringType()),
    T.StructField("dw_first_dt", T.DateType()), T.StructField("dw_latest_dt", T.DateType()),
    T.StructField("barcode", T.StringType()), T.StructField("product_name", T.StringType()),
    T.StructField("category_1", T.StringType()), T.StructField("category_2", T.StringType()),
])

SHOW_DIM_SCHEMA = T.StructType([
    T.StructField("dw_id", T.LongType()), T.StructField("dw_src_id", T.StringType()),
    T.StructField("dw_first_dt", T.DateType()), T.StructField("dw_first_ts", T.TimestampType()),
    T.StructField("dw_latest_dt", T.DateType()), T.StructField("dw_latest_ts", T.TimestampType()),
    T.StructField("show_id", T.StringType()), T.StructField("show_name", T.StringType()),
    T.StructField("begin_ts", T.TimestampType()), T.StructField("end_ts", T.TimestampType()),
])

DICTIONARY_SCHEMA = T.StructType([T.StructField("dw_id", T.LongType()), T.StructField("dw_keyword", T.StringType())])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def feed_rows(feed: DataFrame) -> DataFrame:
    """One row per (barcode, feed_dt): the greatest by (product_name, category_1, category_2)."""
    return last_wins(feed.select("barcode", *PRODUCT_ATTRS, "feed_dt"), ["barcode", "feed_dt"], PRODUCT_ATTRS)


def replay_feeds(feed: DataFrame) -> DataFrame:
    """Per barcode: first and latest feed date and the latest non-null value of each attribute."""
    rows = feed_rows(feed)
    latest = [F.max(F.when(F.col(a).isNotNull(), F.struct("feed_dt", a)))[a].alias(a) for a in PRODUCT_ATTRS]
    return rows.groupBy("barcode").agg(F.min("feed_dt").alias("first_dt"), F.max("feed_dt").alias("latest_dt"),
                                       *latest)


def upsert_product_dimension(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge feeds into the type-1 product dimension, attribute by attribute."""
    spark = feed.sparkSession
    target = target if target is not None else empty(spark, PRODUCT_DIM_SCHEMA)
    src = replay_feeds(feed)
    merged = merge_dimension(target, src, "barcode", PRODUCT_ATTRS,
                             {"dw_first_dt": ("first_dt", "first"), "dw_latest_dt": ("latest_dt", "latest")},
                             ["first_dt", "barcode"], mode="column")
    return merged.select("dw_id", "dw_src_id", "dw_first_dt", "dw_latest_dt",
                         F.col("dw_src_id").alias("barcode"), *PRODUCT_ATTRS)


def latest_shows(shows: DataFrame) -> DataFrame:
    """One row per show_id, the greatest by (end_ts, begin_ts, show_name)."""
    return last_wins(shows.select("show_id", "show_name", "begin_ts", "end_ts"), ["show_id"],
                     ["end_ts", "begin_ts", "show_name"])


def upsert_show_dimension(shows: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge the show feed into the type-1 show dimension, stamped from begin_ts."""
    spark = shows.sparkSession
    target = target if target is not None else empty(spark, SHOW_DIM_SCHEMA)
    src = latest_shows(shows).withColumn("_dt", F.to_date("begin_ts"))
    merged = merge_dimension(
        target, src, "show_id", ["show_name", "begin_ts", "end_ts"],
        {"dw_first_dt": ("_dt", "first"), "dw_first_ts": ("begin_ts", "first"),
         "dw_latest_dt": ("_dt", "latest"), "dw_latest_ts": ("begin_ts", "latest")},
        ["show_id"], mode="column")
    return merged.select("dw_id", "dw_src_id", "dw_first_dt", "dw_first_ts", "dw_latest_dt", "dw_latest_ts",
                         F.col("dw_src_id").alias("show_id"), "show_name", "begin_ts", "end_ts")


def category_keywords(feed: DataFrame) -> DataFrame:
    """Distinct non-null category texts of both columns, with the first feed date naming each."""
    vals = feed.select("feed_dt", F.explode(F.array("category_1", "category_2")).alias("dw_keyword"))
    return vals.where(F.col("dw_keyword").isNotNull()).groupBy("dw_keyword").agg(F.min("feed_dt").alias("first_dt"))


def update_category_dictionary(feed: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Stable ids for every category keyword; new ones numbered in (first feed, text) order."""
    spark = feed.sparkSession
    dictionary = dictionary if dictionary is not None else empty(spark, DICTIONARY_SCHEMA)
    return new_keyword_ids(dictionary, category_keywords(feed), ["first_dt", "dw_keyword"])


def model_product_table(feed: DataFrame, dim: DataFrame | None = None, dictionary: DataFrame | None = None) -> DataFrame:
    """The product dimension with dictionary ids for both categories (inner joins)."""
    dim = dim if dim is not None else upsert_product_dimension(feed)
    dictionary = dictionary if dictionary is not None else update_category_dictionary(feed)
    d1 = dictionary.select(F.col("dw_id").alias("category_1_dw_id"), F.col("dw_keyword").alias("category_1"))
    d2 = dictionary.select(F.col("dw_id").alias("category_2_dw_id"), F.col("dw_keyword").alias("category_2"))
    j = dim.join(d1, "category_1").join(d2, "category_2")
    return j.select("dw_id", "dw_src_id", "dw_first_dt", "dw_latest_dt", "category_1_dw_id",
                    F.col("category_1").alias("category_1_dw_src_id"), "category_2_dw_id",
                    F.col("category_2").alias("category_2_dw_src_id"), "barcode", "product_name")


def maintain_table(spark: SparkSession, path: str, schema: T.StructType, build) -> DataFrame:
    """Read the table at ``path`` (empty if absent), merge with ``build(target)``, stage and replace."""
    target = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else empty(spark, schema)
    return replace_table(build(target), path)


# Jobs over a folder of shop tables. Each keeps its table below a fresh work folder.

def upsert_product_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "product_feed")
    path = os.path.join(work_dir(spark, "product-dimension"), "d_product")
    return maintain_table(spark, path, PRODUCT_DIM_SCHEMA, lambda t: upsert_product_dimension(feed, t))


def upsert_show_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shows = read_table(spark, tables_dir, "shows")
    path = os.path.join(work_dir(spark, "show-dimension"), "d_show")
    return maintain_table(spark, path, SHOW_DIM_SCHEMA, lambda t: upsert_show_dimension(shows, t))


def update_category_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "product_feed")
    path = os.path.join(work_dir(spark, "category-dictionary"), "dw_keyword")
    return maintain_table(spark, path, DICTIONARY_SCHEMA, lambda d: update_category_dictionary(feed, d))


def model_product_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_product_table(read_table(spark, tables_dir, "product_feed"))


def last_wins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "product_feed")
    return last_wins(feed.select("barcode", *PRODUCT_ATTRS, "feed_dt"), ["barcode"], ["feed_dt", *PRODUCT_ATTRS])


def collect_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larkspur.operators.aggregates import collect_distinct
    feed = read_table(spark, tables_dir, "product_feed")
    return collect_distinct(feed, "barcode", ["category_1", "category_2"], "categories")


def full_outer_merge(a: DataFrame, b: DataFrame, key: str, attrs: dict[str, str]) -> DataFrame:
    """Full outer join on ``key`` resolved per column (``col_*``) and per whole row (``row_*``).

    ``attrs`` maps an output suffix to a column. B wins: per column when non-null, per row
    whenever the key is in B.
    """
    sa = a.select(key, F.lit(True).alias("_a"), *[F.col(c).alias(f"_a_{c}") for c in attrs.values()])
    sb = b.select(key, F.lit(True).alias("_b"), *[F.col(c).alias(f"_b_{c}") for c in attrs.values()])
    j = sa.join(sb, key, "full")
    in_b = F.coalesce(F.col("_b"), F.lit(False))
    return j.select(key, F.coalesce(F.col("_a"), F.lit(False)).alias("in_a"), in_b.alias("in_b"),
                    *[F.coalesce(F.col(f"_b_{c}"), F.col(f"_a_{c}")).alias(f"col_{n}") for n, c in attrs.items()],
                    *[F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_a_{c}")).alias(f"row_{n}")
                      for n, c in attrs.items()])


def full_outer_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "product_feed").select("barcode", *PRODUCT_ATTRS, "feed_dt")
    order = ["feed_dt", *PRODUCT_ATTRS]
    a = last_wins(feed.where(F.col("feed_dt") <= F.lit("2015-12-31").cast("date")), ["barcode"], order)
    b = last_wins(feed.where(F.col("feed_dt").between(F.lit("2016-01-01").cast("date"),
                                                      F.lit("2016-06-30").cast("date"))), ["barcode"], order)
    return full_outer_merge(a, b, "barcode", {"name": "product_name", "category_1": "category_1"})


def latest_source_rows(feed: DataFrame) -> DataFrame:
    """One source row per barcode: the latest feed_dt, ties broken by the greatest attributes."""
    return last_wins(feed.select("barcode", *PRODUCT_ATTRS, "feed_dt"), ["barcode"], ["feed_dt", *PRODUCT_ATTRS])


def sync_product_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row-mode merge: a barcode in the source takes all its attributes (nulls included);
    target-only barcodes stay; new barcodes are numbered from max + 1 in barcode order."""
    src = latest_source_rows(source)
    merged = merge_dimension(target.select("dw_id", "dw_src_id", "dw_first_dt", "dw_latest_dt", *PRODUCT_ATTRS), src,
                             "barcode", PRODUCT_ATTRS,
                             {"dw_first_dt": ("feed_dt", "first"), "dw_latest_dt": ("feed_dt", "latest")},
                             ["barcode"], mode="row")
    return merged.select("dw_id", "dw_src_id", "dw_first_dt", "dw_latest_dt", F.col("dw_src_id").alias("barcode"),
                         *PRODUCT_ATTRS)


def sync_product_dimension_over_jdbc(spark: SparkSession, url: str, source_table: str, target_table: str,
                                     staging_path: str, partitions: int = 8,
                                     bounds: tuple[str, str] = ("2015-07-01", "2016-10-01"),
                                     properties: dict | None = None) -> DataFrame:
    """Read source and target over JDBC in parallel ranges, merge whole rows, stage the result and reload the target with it."""
    from larkspur.sources.jdbc import read_jdbc_by_id, read_jdbc_ranges, reload_table
    source = read_jdbc_ranges(spark, url, source_table, "feed_dt", bounds[0], bounds[1], partitions, properties)
    target = read_jdbc_by_id(spark, url, target_table, "dw_id", partitions, properties)
    merged = sync_product_rows(source, target)
    merged.select(*target.columns).write.mode("overwrite").parquet(staging_path)
    reload_table(spark.read.parquet(staging_path), url, target_table, properties=properties)
    return read_jdbc_by_id(spark, url, target_table, "dw_id", partitions, properties).select(
        F.col("dw_id").cast("long"), "dw_src_id", F.col("dw_first_dt").cast("date"),
        F.col("dw_latest_dt").cast("date"), "barcode", *PRODUCT_ATTRS)
