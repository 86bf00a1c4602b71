"""Landing, modelling and joining the shop's facts.

Landing stamps each staged row with its business date and source key and writes it partitioned
by that date, overwriting only the partitions present in the run. The model layer adds
surrogate keys from the dimensions, and the star join widens each item with its product, three
show roles and its event.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.cleaning import blank_text_to_null, require_columns
from larkspur.operators.joins import Branch, lookup_join, optional_join, snowflake_join
from larkspur.operators.trees import number_parts
from larkspur.operators.warehouse import composite_key, stamp_fact
from larkspur.plans import dimensions
from larkspur.plans.orders import OPTIONAL_IDS, REQUIRED, latest_events
from larkspur.workspace import read_table, work_dir

log = logging.getLogger(__name__)


def write_partitioned(df: DataFrame, path: str, partition: str = "p_dw_dt") -> DataFrame:
    """Write ``df`` with one folder per partition value, replacing only the partitions present,
    and read it back with the same schema (the partition column stays text).

    A rebalance on the partition column gives each folder few files; adaptive execution splits
    a date holding a large share of the rows over several writers.
    """
    from larkspur.sources.files import write_by_partition
    write_by_partition(df, path, [partition])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def land_order_facts(order_items: DataFrame):
    """Stamped order fact rows and the observation counting rejected rows."""
    kept, obs = require_columns(order_items, REQUIRED)
    kept = blank_text_to_null(kept, OPTIONAL_IDS)
    return stamp_fact(kept, "pay_dt", F.col("order_id")), obs


def land_inventory_facts(stock: DataFrame):
    kept, obs = require_columns(stock, ["snapshot_dt", "warehouse_id", "barcode"], blank_is_missing=False)
    return stamp_fact(kept, "snapshot_dt", composite_key("warehouse_id", "barcode")), obs


def land_promotion_facts(promotions: DataFrame) -> DataFrame:
    kept = promotions.where(F.col("event_id").isNotNull() & F.col("create_dt").isNotNull())
    return stamp_fact(kept.select("event_id", "type_name", "event_name", "create_dt"), "create_dt", F.col("event_id"))


def land_dau_facts(daily_active: DataFrame) -> DataFrame:
    kept = daily_active.where(F.col("dt").isNotNull())
    stamped = stamp_fact(kept.select("rn", "dt", "dau"), "dt", F.col("rn").cast("string"))
    return stamped.drop("rn")


def _job_path(spark: SparkSession, name: str) -> str:
    return os.path.join(work_dir(spark, name), name)


def load_order_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, rejected = land_order_facts(read_table(spark, tables_dir, "order_items"))
    landed = write_partitioned(facts, _job_path(spark, "f_order"))
    log.info("order facts: %s", rejected.get)
    return landed


def load_inventory_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, rejected = land_inventory_facts(read_table(spark, tables_dir, "stock_snapshots"))
    landed = write_partitioned(facts, _job_path(spark, "f_inventory"))
    log.info("inventory facts: %s", rejected.get)
    return landed


def load_promotion_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_partitioned(land_promotion_facts(read_table(spark, tables_dir, "promotions")),
                             _job_path(spark, "f_event"))


def load_dau_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_partitioned(land_dau_facts(read_table(spark, tables_dir, "daily_active")),
                             _job_path(spark, "f_dau"))


def promote_model_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stamped dau, event, inventory and show tables to the model layer."""
    root = work_dir(spark, "model-layer")
    shows = dimensions.upsert_show_dimension(read_table(spark, tables_dir, "shows"))
    tables = {
        "dau": land_dau_facts(read_table(spark, tables_dir, "daily_active")),
        "event": land_promotion_facts(read_table(spark, tables_dir, "promotions")),
        "inventory": land_inventory_facts(read_table(spark, tables_dir, "stock_snapshots"))[0],
        "show": shows.withColumn("p_dw_dt", F.date_format("dw_first_dt", "yyyy-MM-dd")),
    }
    out = None
    for name, df in tables.items():
        back = write_partitioned(df, os.path.join(root, f"d_{name}"))
        part = back.select(F.lit(name).alias("table"), "dw_src_id", "p_dw_dt")
        out = part if out is None else out.unionByName(part)
    return out


def model_order_facts(facts: DataFrame, product_dim: DataFrame, show_dim: DataFrame) -> DataFrame:
    """Stamped items with surrogate keys: inner join to products, left joins to three show roles."""
    prod = product_dim.select(F.col("dw_id").alias("product_dw_id"), F.col("dw_src_id").alias("product_dw_src_id"))
    out = facts.join(prod, facts["barcode"] == prod["product_dw_src_id"], "inner")
    for role in ["show", "preview_show", "replay_show"]:
        s = show_dim.select(F.col("dw_id").alias(f"{role}_dw_id"), F.col("dw_src_id").alias(f"{role}_dw_src_id"))
        out = optional_join(out, s, f"{role}_id", f"{role}_dw_src_id", "order_id")
    return out.select(
        "dw_dt", "dw_ts", "dw_src_id", "product_dw_id", "product_dw_src_id",
        "show_dw_id", "show_dw_src_id", "preview_show_dw_id", "preview_show_dw_src_id",
        "replay_show_dw_id", "replay_show_dw_src_id", "pay_dt", "user_id", "order_id", "quantity", "price",
        "warehouse_id", "coupon_id", F.col("event_id").alias("event_dw_src_id"),
        "coupon_discount_amount", "system_discount_amount", "tax_amount", "logistics_amount", "p_dw_dt")


def _model_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, _ = land_order_facts(read_table(spark, tables_dir, "order_items"))
    return model_order_facts(facts, dimensions.upsert_product_dimension(read_table(spark, tables_dir, "product_feed")),
                             dimensions.upsert_show_dimension(read_table(spark, tables_dir, "shows")))


def model_order_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_partitioned(_model_facts(spark, tables_dir), _job_path(spark, "m_order"))


def star_join(facts: DataFrame, product_dim: DataFrame, product_table: DataFrame, show_dim: DataFrame, events: DataFrame) -> DataFrame:
    """One wide row per stamped item of a known product: the product's names, three show roles and the event; misses give nulls.

    Each dimension is joined once per role, on the id that the item carries.
    """
    named = product_table.select("dw_src_id", "product_name", "category_1_dw_id", "category_2_dw_id")
    products = product_dim.select("dw_src_id").join(named, "dw_src_id", "left").withColumnRenamed("dw_src_id", "_barcode")
    out = facts.join(products, facts["barcode"] == products["_barcode"])
    for role in ("show", "preview_show", "replay_show"):
        names = show_dim.select(F.col("dw_src_id").alias(f"_{role}"), F.col("show_name").alias(f"{role}_name"))
        out = optional_join(out, names, f"{role}_id", f"_{role}", "order_id")
    named_events = events.select(F.col("event_id").alias("_event"), F.col("type_name").alias("event_type_name"), "event_name")
    out = optional_join(out, named_events, "event_id", "_event", "order_id")
    return out.select("order_id", "user_id", "pay_dt", "barcode", "product_name", "category_1_dw_id",
                      "category_2_dw_id", "show_name", "preview_show_name", "replay_show_name", "event_type_name",
                      "event_name", "quantity", "price", "coupon_id", "coupon_discount_amount",
                      "system_discount_amount", "tax_amount", "logistics_amount")


def _star(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "product_feed")
    shows = dimensions.latest_shows(read_table(spark, tables_dir, "shows")).withColumnRenamed("show_id", "dw_src_id")
    product_dim = dimensions.upsert_product_dimension(feed)
    facts, _ = land_order_facts(read_table(spark, tables_dir, "order_items"))
    return star_join(facts, product_dim, dimensions.model_product_table(feed, product_dim), shows,
                     latest_events(read_table(spark, tables_dir, "promotions")))


def star_join_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir)


HISTORY_ITEM = T.ArrayType(T.StructType([
    T.StructField("pay_dt", T.DateType()), T.StructField("order_id", T.StringType()),
    T.StructField("barcode", T.StringType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()), T.StructField("event_type_name", T.StringType()),
    T.StructField("show_name", T.StringType()),
]))


PART_ITEMS = 5000
HISTORY_TEXT = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("part", T.IntegerType()), T.StructField("items", T.StringType())])


def user_order_history(star: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """Per user, every star-joined item as a struct, sorted by (pay_dt, order_id, barcode, ...), in numbered parts of ``part_items``."""
    fields = HISTORY_ITEM.elementType.names
    parts = number_parts(star.select("user_id", *fields), "user_id", fields, part_items)
    return parts.groupBy("user_id", "part").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("items"))


def write_history_text(history: DataFrame, path: str) -> DataFrame:
    """Replace the per-user table at ``path`` with bzip2 ``\\x01``-delimited text (items as JSON), and read it back with one row per user.

    A line holds one part of a user's items, so no line grows with a busy user.
    """
    from larkspur.sources.files import read_delimited, write_delimited
    write_delimited(history.select("user_id", "part", F.to_json("items").alias("items")), path, "\x01", "bzip2")
    back = read_delimited(history.sparkSession, path, HISTORY_TEXT).withColumn("items", F.from_json("items", HISTORY_ITEM))
    whole = back.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("part", "items"))).alias("parts"))
    return whole.select("user_id", F.flatten("parts.items").alias("items")).select("user_id", F.size("items").cast("long").alias("n_items"), "items")


def user_order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star-joined items once, as numbering them reads them twice."""
    star = f"{work_dir(spark, 'star-items')}/items"
    _star(spark, tables_dir).select("user_id", *HISTORY_ITEM.elementType.names).write.parquet(star)
    return write_history_text(user_order_history(spark.read.parquet(star)), _job_path(spark, "a_user_order"))


def snowflake_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "product_feed")
    products = dimensions.upsert_product_dimension(feed)
    shows = dimensions.upsert_show_dimension(read_table(spark, tables_dir, "shows"))
    dictionary = dimensions.update_category_dictionary(feed)
    tree = [
        Branch("product", products, "barcode", "barcode",
               [Branch("category_1", dictionary, "category_1", "dw_keyword")]),
        Branch("show", shows, "show_id", "show_id"),
    ]
    out = snowflake_join(read_table(spark, tables_dir, "order_items"), tree)
    return out.select("order_id", "barcode", "product_dw_id", "product_product_name",
                      "product_category_1_dw_id", "show_dw_id", "show_show_name")


def lookup_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larkspur.operators.cleaning import blank_to_null
    items = read_table(spark, tables_dir, "order_items").withColumn("_eid", blank_to_null("event_id"))
    events = latest_events(read_table(spark, tables_dir, "promotions")).drop("create_dt")
    out = lookup_join(items, events, "_eid", "event_id", order=["type_name", "event_name"])
    return out.select("order_id", "barcode", "event_id", "type_name", "event_name")
