"""The per-user purchase tree: user -> days -> products -> orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.cleaning import blank_to_null
from larkspur.operators.joins import optional_join
from larkspur.operators.trees import Level, Step, build_tree, map_leaves, merge_trees, number_parts, select_leaves, values_at_paths
from larkspur.plans.dimensions import latest_shows, upsert_product_dimension
from larkspur.plans.orders import clean_items, item_measures, latest_events
from larkspur.workspace import read_table, work_dir

ORDER_FIELDS = ("quantity", "price", "revenue", "base_revenue", "discount_amount", "coupon_cnt",
                "event_ste_cnt", "event_pe_cnt")
USER_TREE = [Level("days", "dw_dt"), Level("products", "barcode"), Level("orders", "order_id", ORDER_FIELDS)]

BRANCHES = ("product", "coupon", "event", "show", "preview_show", "replay_show")
BRANCHED_TREE = [Level("days", "pay_dt"), Level("products", "barcode"), Level("orders", "order_id", ORDER_FIELDS + BRANCHES)]
PLAIN_TREE = [Level("days", "pay_dt"), Level("products", "barcode"), Level("orders", "order_id", ("quantity", "price", "late"))]
PART_ORDERS = 1000


MARCH_ORDERS = [Step("range", dt.date(2016, 3, 1), dt.date(2016, 3, 31)), Step("all"), Step("all")]
ONE_PRODUCT = [Step("all"), Step("keys", ["6999999999997"]), Step("all")]


def purchase_leaves(order_items: DataFrame, promotions: DataFrame) -> DataFrame:
    """The order nodes of the purchase trees, with item measures: one row per user, day, product and order."""
    return item_measures(order_items, promotions).withColumnRenamed("pay_dt", "dw_dt")


def numbered_items(items: DataFrame, part_orders: int = PART_ORDERS) -> DataFrame:
    """Items with their ``part`` of the user's tree. Only users whose items fill more than one part have theirs shuffled and sorted for it.

    There is at most one such user per ``part_orders`` items, so their ids are few enough to broadcast.
    """
    busy = F.broadcast(items.groupBy("user_id").count().where(F.col("count") > part_orders).select("user_id"))
    numbered = number_parts(items.join(busy, "user_id", "left_semi"), "user_id", [level.key for level in BRANCHED_TREE], part_orders)
    return items.join(busy, "user_id", "left_anti").withColumn("part", F.lit(1)).unionByName(numbered)


def branched_leaves(order_items: DataFrame, product_feed: DataFrame, shows: DataFrame, promotions: DataFrame) -> DataFrame:
    """The order nodes with what belongs to them as branches: product, coupon, event and the three show roles.

    Their parts of the trees are numbered before the branches are joined, so only the ids are shuffled for that. The items are stored first, as
    numbering reads them several times.
    """
    stored = f"{work_dir(order_items.sparkSession, 'purchase-items')}/items"
    item_measures(order_items, promotions, keep=["show_id", "preview_show_id", "replay_show_id", "coupon_id", "event_id"]).write.parquet(stored)
    items = numbered_items(order_items.sparkSession.read.parquet(stored))
    for name in ("show_id", "preview_show_id", "replay_show_id", "coupon_id", "event_id"):
        items = items.withColumn(name, blank_to_null(name))
    products = upsert_product_dimension(product_feed).select(F.col("dw_src_id").alias("_barcode"), "product_name", "category_1", "category_2")
    items = items.join(products, F.col("barcode") == F.col("_barcode"), "left").withColumn("product", F.struct("product_name", "category_1", "category_2"))
    named = latest_shows(shows).select(F.col("show_id").alias("_show"), "show_name")
    for role in ("show", "preview_show", "replay_show"):
        items = optional_join(items, named, f"{role}_id", "_show", "order_id")
        items = items.withColumn(role, F.struct(F.col(f"{role}_id").alias("show_id"), "show_name")).drop("_show", "show_name")
    events = latest_events(promotions).select(F.col("event_id").alias("_event"), "type_name", "event_name")
    items = optional_join(items, events, "event_id", "_event", "order_id")
    return items.withColumns({"coupon": F.struct("coupon_id"), "event": F.struct("event_id", "type_name", "event_name")})


def user_purchase_tree(leaves: DataFrame) -> DataFrame:
    """Purchase trees of ``branched_leaves``: a user's days, their products and the orders with all branches."""
    return build_tree(leaves, "user_id", BRANCHED_TREE, PART_ORDERS)


def _purchase_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_purchase_tree(branched_leaves(*[read_table(spark, tables_dir, t) for t in ("order_items", "product_feed", "shows", "promotions")]))


def build_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _purchase_trees(spark, tables_dir)


def values_at_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coupons and live shows in all purchase trees."""
    return values_at_paths(_purchase_trees(spark, tables_dir), ["days.products.orders.coupon.coupon_id", "days.products.orders.show.show_id"], ["user_id"])


def plain_tree(order_items: DataFrame, late: int) -> DataFrame:
    """Purchase trees with quantity and price alone, marked as coming from late items or not."""
    return build_tree(clean_items(order_items).withColumn("late", F.lit(late)), "user_id", PLAIN_TREE, PART_ORDERS)


def merge_trees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trees of items that landed within a day, then merge those of late items into them."""
    items = read_table(spark, tables_dir, "order_items")
    on_time = F.col("load_dt") <= F.date_add("pay_dt", 1)
    folder = work_dir(spark, "purchase-trees")
    plain_tree(items.where(on_time), late=0).write.parquet(f"{folder}/on-time")
    merged = merge_trees(spark.read.parquet(f"{folder}/on-time"), plain_tree(items.where(~on_time), late=1), "user_id", PLAIN_TREE, PART_ORDERS)
    merged.write.parquet(f"{folder}/merged")
    return spark.read.parquet(f"{folder}/merged")


def select_tree_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    leaves = purchase_leaves(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "promotions"))
    return select_leaves(leaves, USER_TREE, [MARCH_ORDERS, ONE_PRODUCT]).select(
        "path", "user_id", "dw_dt", "barcode", "order_id", "revenue")


def map_tree_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue of the promoted orders in March, alone and merged back into all purchase trees."""
    leaves = purchase_leaves(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "promotions"))
    mapped = map_leaves(leaves, USER_TREE, MARCH_ORDERS, F.col("event_pe_cnt") != 0,
                        {"net_revenue": F.col("revenue") - F.col("discount_amount")})
    return mapped.select("mode", "user_id", "dw_dt", "barcode", "order_id", "revenue", "net_revenue")
