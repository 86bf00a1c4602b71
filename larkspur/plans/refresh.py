"""A stored warehouse that successive loads refresh: two dimensions and the order fact.

Every load merges its feeds into the dimensions that are there, so ids stay, and adds its items to the days on which they
were paid. Items are stored by day and load: an item that lands late leaves its day's earlier rows alone, and
a load that runs again replaces its own rows only.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.plans import dimensions
from larkspur.plans.facts import land_order_facts, model_order_facts
from larkspur.sources.files import write_by_partition
from larkspur.workspace import read_table, work_dir


class Warehouse:
    """The product dimension, the show dimension and the order fact below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.products, self.shows, self.orders = (os.path.join(root, name) for name in ("d_product", "d_show", "f_order"))

    def merge_products(self, feed: DataFrame) -> DataFrame:
        return dimensions.maintain_table(self.spark, self.products, dimensions.PRODUCT_DIM_SCHEMA,
                                         lambda stored: dimensions.upsert_product_dimension(feed, stored))

    def merge_shows(self, shows: DataFrame) -> DataFrame:
        return dimensions.maintain_table(self.spark, self.shows, dimensions.SHOW_DIM_SCHEMA,
                                         lambda stored: dimensions.upsert_show_dimension(shows, stored))

    def load(self, load_no: int, order_items: DataFrame, product_feed: DataFrame, shows: DataFrame) -> None:
        """Refresh everything from one load's rows."""
        self.merge_products(product_feed)
        self.merge_shows(shows)
        facts = land_order_facts(order_items)[0].withColumn("p_load", F.lit(load_no))
        write_by_partition(facts, self.orders, ["p_dw_dt", "p_load"])

    def order_facts(self, columns: str) -> DataFrame:
        """All stored items with the ids that their product and shows have by now."""
        facts = self.spark.read.schema(f"{columns}, p_load int").parquet(self.orders)
        return model_order_facts(facts, self.spark.read.parquet(self.products), self.spark.read.parquet(self.shows))


# The last day of the first load.
FIRST_LOAD_UP_TO = dt.date(2016, 3, 31)


def refresh_warehouse(spark: SparkSession, root: str, order_items: DataFrame, product_feed: DataFrame, shows: DataFrame,
                      up_to: dt.date = FIRST_LOAD_UP_TO) -> DataFrame:
    """Load what had landed by ``up_to``, then the rest, then the first product feeds again, which changes nothing."""
    stored, last = Warehouse(spark, root), F.lit(up_to)
    begun = F.unix_seconds("begin_ts") < ((up_to - dt.date(1970, 1, 1)).days + 1) * 86_400
    early = [F.coalesce(c, F.lit(False)) for c in (F.col("load_dt") <= last, F.col("feed_dt") <= last, begun)]
    tables = (order_items, product_feed, shows)
    stored.load(1, *[t.where(c) for t, c in zip(tables, early)])
    stored.load(2, *[t.where(~c) for t, c in zip(tables, early)])
    stored.merge_products(product_feed.where(early[1]))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in land_order_facts(order_items)[0].schema)
    return stored.order_facts(columns).select(
        "pay_dt", "user_id", "order_id", "product_dw_src_id", "quantity", "price", "product_dw_id", "show_dw_id",
        "preview_show_dw_id", "replay_show_dw_id", "p_dw_dt")


def refresh_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, name) for name in ("order_items", "product_feed", "shows"))
    return refresh_warehouse(spark, work_dir(spark, "warehouse"), *tables)
