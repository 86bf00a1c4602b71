"""Reports over the shop's orders, shows, stock counts, loads and monitoring messages."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.dates import date_at_offset
from larkspur.operators.cleaning import is_present
from larkspur.plans.logs import unwrap_monitor_events
from larkspur.plans.orders import REQUIRED, clean_items, item_measures
from larkspur.workspace import read_table, work_dir


def daily_conversion_report(order_items: DataFrame, daily_active: DataFrame) -> DataFrame:
    """Per date with orders or active users: orders, buyers, revenue, active users and the share of them who bought.

    Of several counts of one date's active users the one with the greatest row number holds. The share is null without active
    users, and may exceed 1.
    """
    sold = clean_items(order_items).groupBy(F.col("pay_dt").alias("dt")).agg(
        F.count_distinct("order_id").alias("order_cnt"), F.count_distinct("user_id").alias("buyer_cnt"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    active = daily_active.where(F.col("dt").isNotNull()).groupBy("dt").agg(F.max_by("dau", "rn").cast("long").alias("dau"))
    both = sold.join(active, "dt", "full").select(
        "dt", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("order_cnt", "buyer_cnt")],
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "dau")
    return both.withColumn("conversion", F.when(F.col("dau") != 0, F.col("buyer_cnt") / F.col("dau")))


def weekly_stock_cover(stock_snapshots: DataFrame, order_items: DataFrame, days: int = 7) -> DataFrame:
    """Per stock count: what the warehouse sold of the product in the ``days`` from that day on, what that leaves, and whether it is short.

    Sales are summed by day first, and a small table of the counting dates' days leads them to their counts, so
    nothing is joined on a range. Of repeated counts the greatest holds.
    """
    key = ["snapshot_dt", "warehouse_id", "barcode"]
    counts = stock_snapshots.groupBy(*key).agg(F.max("stock").alias("stock"))
    covered = stock_snapshots.select("snapshot_dt").distinct().withColumn(
        "pay_dt", F.explode(F.sequence("snapshot_dt", F.date_add("snapshot_dt", days - 1))))
    sold = (clean_items(order_items).groupBy("pay_dt", "warehouse_id", "barcode").agg(F.sum("quantity").alias("quantity"))
            .join(covered, "pay_dt").groupBy(*key).agg(F.sum("quantity").alias("sold")))
    sold_quantity = F.coalesce("sold", F.lit(0)).cast("long")
    out = counts.join(sold, key, "left").select(*key, "stock", sold_quantity.alias("sold_quantity"),
                                                (F.col("stock") - sold_quantity).alias("remaining"))
    return out.withColumn("short", (F.col("remaining") < 0).cast("int"))


def interface_health_report(monitor_messages: DataFrame) -> DataFrame:
    """Per UTC day and monitored interface: calls, successful calls and their total duration."""
    events = unwrap_monitor_events(monitor_messages).where("_ok")
    calls = events.select(date_at_offset(F.unix_millis("ts"), 0).alias("dt"), F.explode("interfaces").alias("call"))
    return calls.groupBy("dt", F.col("call.interfaceID").alias("interface_id")).agg(
        F.count(F.lit(1)).alias("total_num"), F.count(F.when(F.col("call.state") == "success", 1)).alias("success_num"),
        F.coalesce(F.sum("call.timeDuration"), F.lit(0.0)).alias("total_ts"))


def show_new_customers(order_items: DataFrame, shows: DataFrame, days: int = 90) -> DataFrame:
    """Per live show: customers whose first purchases came through it, their first revenue, and how many came back within ``days`` and what they spent.

    A customer is new to every show on an item of their first day. What they bought later counts through any show or none.
    """
    items = item_measures(order_items, keep=["show_id"]).select("user_id", "pay_dt", "show_id", "revenue")
    first = items.groupBy(F.col("user_id").alias("_user")).agg(F.min("pay_dt").alias("first_dt"))
    dated = items.join(first, F.col("user_id") == F.col("_user")).withColumn("after", F.date_diff("pay_dt", "first_dt"))
    arrived = dated.where((F.col("after") == 0) & is_present("show_id")).groupBy("_user", "show_id").agg(F.sum("revenue").alias("first_revenue"))
    later = dated.where(F.col("after").between(1, days)).groupBy(F.col("_user").alias("_back")).agg(F.sum("revenue").alias("later_revenue"))
    per_show = arrived.join(later, F.col("_user") == F.col("_back"), "left").groupBy(F.col("show_id").alias("_show")).agg(
        F.count("*").alias("new_customers"), F.sum("first_revenue").alias("first_revenue"),
        F.count("_back").alias("returned"), F.sum("later_revenue").alias("later_revenue"))
    out = shows.select("show_id").distinct().join(per_show, F.col("show_id") == F.col("_show"), "left")
    return out.select("show_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
        ("new_customers", "long"), ("first_revenue", "double"), ("returned", "long"), ("later_revenue", "double"))]).withColumn(
        "return_rate", F.when(F.col("new_customers") > 0, F.col("returned") / F.col("new_customers")))


def set_aside_items(order_items: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Staged items that need attention, with their ``reason``: ``rejected`` for a missing key, ``early`` if their product was unknown when they landed."""
    rejected = order_items.where(~reduce(and_, map(is_present, REQUIRED[1:])) | F.col("pay_dt").isNull()).withColumn("reason", F.lit("rejected"))
    known = product_feed.groupBy(F.col("barcode").alias("_barcode")).agg(F.min("feed_dt").alias("_known"))
    kept = clean_items(order_items).join(known, F.col("barcode") == F.col("_barcode"), "left")
    early = kept.where(F.col("_known").isNull() | (F.col("_known") > F.col("load_dt"))).drop("_barcode", "_known")
    return rejected.unionByName(early.withColumn("reason", F.lit("early")))


def reconcile_order_loads(order_items: DataFrame, aside: DataFrame) -> DataFrame:
    """Per business day, what became of every staged item: rejected, superseded by another row of its key, early or complete."""
    staged = order_items.groupBy("pay_dt").agg(F.count("*").alias("staged"), F.max(F.date_diff("load_dt", "pay_dt")).alias("max_delay"))
    kept = clean_items(order_items).groupBy("pay_dt").agg(F.count("*").alias("kept"))
    early = F.col("reason") == "early"
    noted = aside.groupBy("pay_dt").agg(F.count(F.when(~early, 1)).alias("rejected"), F.count(F.when(early, 1)).alias("early"),
                                        F.sum(F.when(early, F.col("quantity") * F.col("price"))).alias("early_revenue"))
    days = staged.join(kept, "pay_dt", "left").join(noted, "pay_dt", "left").fillna(0, ["kept", "rejected", "early", "early_revenue"])
    return days.select("pay_dt", "staged", "rejected", (F.col("staged") - F.col("rejected") - F.col("kept")).alias("superseded"), "early",
                       (F.col("kept") - F.col("early")).alias("complete"), "early_revenue", "max_delay")


# Jobs over a folder of shop tables.

def daily_conversion_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_conversion_report(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "daily_active"))


def weekly_stock_cover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_stock_cover(read_table(spark, tables_dir, "stock_snapshots"), read_table(spark, tables_dir, "order_items"))


def interface_health_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interface_health_report(read_table(spark, tables_dir, "monitor_messages"))


def show_new_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_new_customers(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "shows"))


def reconcile_order_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the items to set aside with their reason, then account for every staged item."""
    items, path = read_table(spark, tables_dir, "order_items"), f"{work_dir(spark, 'set-aside')}/items"
    set_aside_items(items, read_table(spark, tables_dir, "product_feed")).write.partitionBy("reason").parquet(path)
    reasons = T.StructType([*items.schema.fields, T.StructField("reason", T.StringType())])
    return reconcile_order_loads(items, spark.read.schema(reasons).parquet(path))
