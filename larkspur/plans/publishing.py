"""Publishing tables: JSON records to topics, latest records to a key-value store, and SQL over
the staging database in the catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.plans.dimensions import latest_shows
from larkspur.sources.keyvalue import TableKeyValueStore, templated_key
from larkspur.sources.topics import Topic, as_records, publish, read_topic
from larkspur.workspace import read_table, work_dir


def promotion_records(promotions: DataFrame) -> DataFrame:
    """(key, value): event_id and the row as compact JSON (create_dt as yyyy-MM-dd, nulls omitted)."""
    value = F.to_json(F.struct("event_id", "type_name", "event_name",
                               F.date_format("create_dt", "yyyy-MM-dd").alias("create_dt")))
    return as_records(promotions, "event_id", value)


def publish_kafka_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = Topic("promotions", path=os.path.join(work_dir(spark, "promotions-topic"), "topic"))
    publish(promotion_records(read_table(spark, tables_dir, "promotions")), topic)
    return read_topic(spark, topic)


def show_entries(shows: DataFrame) -> DataFrame:
    """``show:<id>:json`` keys and each show's latest record as JSON, times in epoch milliseconds."""
    latest = latest_shows(shows)
    value = F.to_json(F.struct("show_id", "show_name", F.unix_millis("begin_ts").alias("begin_ts"),
                               F.unix_millis("end_ts").alias("end_ts")))
    return latest.select(templated_key("show", "show_id", suffix="json").alias("key"), value.alias("value"))


def sink_key_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableKeyValueStore(spark, os.path.join(work_dir(spark, "show-store"), "store"))
    entries = show_entries(read_table(spark, tables_dir, "shows"))
    store.upsert(entries, 0)
    store.upsert(entries, 1)
    return store.read()


WAREHOUSE_COUNTS_SQL = """
SELECT warehouse_id, COUNT(*) AS n_items, COUNT(DISTINCT order_id) AS n_orders
FROM stg.order_items GROUP BY warehouse_id
"""


def register_staging(spark: SparkSession, tables_dir: str, database: str = "stg", tables=("order_items",)) -> None:
    """Register landed tables as external catalog tables of ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{t}")
        spark.catalog.createTable(f"{database}.{t}", path=os.path.join(tables_dir, f"{t}.parquet"), source="parquet")


def sql_catalog_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_staging(spark, tables_dir)
    names = [d.name for d in spark.catalog.listDatabases()]
    if "stg" not in names:
        raise RuntimeError("the staging database is not in the catalog")
    return spark.sql(WAREHOUSE_COUNTS_SQL)
