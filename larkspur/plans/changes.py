"""Jobs over the member database's change log and its snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import changes
from larkspur.operators.reshape import explode_change_rows
from larkspur.workspace import read_table

MEMBER_COLUMNS = ["member_id", "shop_id", "nick", "phone_tail", "level", "points", "balance", "status",
                  "created_at", "updated_at"]


def member_events(events: DataFrame) -> DataFrame:
    return changes.resolve_change_tables(events, table_name="member")


def resolve_change_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = member_events(read_table(spark, tables_dir, "change_events"))
    return ev.select("seq", "event_type", "table_id", "db_name", "table_name",
                     F.coalesce(F.size("rows"), F.lit(0)).cast("int").alias("n_rows"))


def apply_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = member_events(read_table(spark, tables_dir, "change_events"))
    snap = read_table(spark, tables_dir, "member_snapshot")
    return changes.apply_changes(snap, ev, MEMBER_COLUMNS)


def member_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = member_events(read_table(spark, tables_dir, "change_events"))
    return changes.row_history(read_table(spark, tables_dir, "member_snapshot"), ev, MEMBER_COLUMNS)


def explode_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_change_rows(read_table(spark, tables_dir, "change_events"))


def global_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and greatest seq of the change log, and the same over an event type that never
    occurs (0 and 0), all in one pass."""
    ev = read_table(spark, tables_dir, "change_events")
    return global_stats_with(ev, "seq", F.col("event_type") == "NO_SUCH_TYPE")


def global_stats_with(df: DataFrame, id_col: str, subset) -> DataFrame:
    """Count and greatest id of all rows and of the rows matching ``subset``, 0 when empty."""
    zero = F.lit(0).cast(df.schema[id_col].dataType)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.max(id_col), zero).alias("max_id"),
                  F.count(F.when(subset, 1)).alias("n_rows_empty"),
                  F.coalesce(F.max(F.when(subset, F.col(id_col))), zero).alias("max_id_empty"))


def collection_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larkspur.functions.collections import key_wise_running_sum, zip_to_map
    ev = read_table(spark, tables_dir, "change_events")
    resolved = member_events(ev).select("seq")
    joined = resolved.join(ev.select("seq", "rows"), "seq")
    first = F.try_element_at(F.col("rows"), F.lit(1))
    img = F.coalesce(first["after"], first["before"])
    image = zip_to_map(MEMBER_COLUMNS, img)
    n_after = F.size(F.filter(F.coalesce("rows", F.array()), lambda r: r["after"].isNotNull()))
    n_before = F.size(F.filter(F.coalesce("rows", F.array()), lambda r: r["before"].isNotNull()))
    base = joined.select(
        "seq",
        F.when(F.coalesce(F.size("rows"), F.lit(0)) > 0, 1).otherwise(0).alias("has_rows"),
        image.alias("image"),
        n_after.cast("long").alias("_na"), n_before.cast("long").alias("_nb"))
    base = base.select("*", F.struct(F.col("image")["member_id"].alias("member_id"),
                                     F.col("image")["points"].alias("points")).alias("picked"),
                       F.create_map(F.lit("after"), F.col("_na"), F.lit("before"), F.col("_nb")).alias("ops"))
    return key_wise_running_sum(base, "seq", "ops", "running_ops").drop("_na", "_nb")
