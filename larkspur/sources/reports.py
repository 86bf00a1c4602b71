"""Monthly overview reports: UTF-16 CSV files chosen by the month in their names, loaded in
day chunks, with the cursor for the next load."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.warehouse import path_exists
from larkspur.sources.files import write_by_partition

# Counts of an overview report, in file order.
REPORT_COUNTS = ["Current Device Installs", "Daily Device Installs", "Daily Device Uninstalls",
                 "Daily Device Upgrades", "Current User Installs", "Total User Installs", "Daily User Installs",
                 "Daily User Uninstalls"]


def snake(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def report_schema() -> T.StructType:
    return T.StructType([T.StructField("Date", T.StringType()), T.StructField("Package Name", T.StringType())]
                        + [T.StructField(c, T.LongType()) for c in REPORT_COUNTS])


def day_chunks(start: dt.date, end: dt.date, days: int) -> list[tuple[dt.date, dt.date]]:
    """Adjacent inclusive chunks of ``days`` days, the last one shorter if needed."""
    out, s = [], start
    while s <= end:
        e = min(s + dt.timedelta(days=days - 1), end)
        out.append((s, e))
        s = e + dt.timedelta(days=1)
    return out


def months_in(chunk: tuple[dt.date, dt.date]) -> list[str]:
    """yyyyMM of every first-of-month inside the chunk (both ends included)."""
    s, e = chunk
    d = dt.date(s.year, s.month, 1)
    if d < s:
        d = dt.date(s.year + (s.month // 12), s.month % 12 + 1, 1)
    out = []
    while d <= e:
        out.append(d.strftime("%Y%m"))
        d = dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)
    return out


def read_monthly_reports(spark: SparkSession, folder: str, months: list[str], name_pattern: str) -> DataFrame:
    """Rows of the reports whose name month is listed; ``name_pattern`` has ``{yyyyMM}``."""
    if not months:
        return spark.createDataFrame([], report_schema()).withColumn("report_month", F.lit(None).cast("string"))
    glob = "{" + ",".join(name_pattern.replace("{yyyyMM}", m) for m in months) + "}"
    raw = spark.read.schema(report_schema()).option("header", True).option("encoding", "UTF-16") \
        .option("multiLine", True).option("pathGlobFilter", glob).csv(folder)
    month = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{6})_overview\.csv$", 1)
    return raw.withColumn("report_month", month)


def load_reports(spark: SparkSession, folder: str, start: dt.date, end: dt.date, chunk_days: int, offset: int,
                 name_pattern: str) -> tuple[DataFrame, dt.date]:
    """Load every chunk's reports; return the rows and the next cursor (latest date + 1 + offset,
    or ``start`` when nothing loaded)."""
    months = [m for c in day_chunks(start, end, chunk_days) for m in months_in(c)]
    rows = read_monthly_reports(spark, folder, months, name_pattern)
    typed = rows.select("report_month", F.to_date("Date").alias("report_date"),
                        F.col("Package Name").alias("package_name"),
                        *[F.col(c).alias(snake(c)) for c in REPORT_COUNTS])
    latest = typed.agg(F.max("report_date")).first()[0]
    cursor = latest + dt.timedelta(days=1 + offset) if latest else start
    return typed, cursor


def save_cursor(spark: SparkSession, path: str, cursor: dt.date) -> None:
    spark.createDataFrame([(cursor,)], "next_start_dt date").write.mode("overwrite").parquet(path)


RUN_SCHEMA = "run_no int, next_start_dt date"


def load_next_reports(spark: SparkSession, folder: str, table: str, cursors: str, first_start: dt.date, run_day: dt.date,
                      name_pattern: str, offset: int = -1) -> DataFrame:
    """Load the reports since the last run and return the whole table, each row with its run and the cursor which that run saved.

    A run starts at the cursor that the last one saved below ``cursors`` (the first at ``first_start``) and takes the months whose
    first day is not after ``run_day``. A month that is loaded again replaces its rows. The next cursor is the day after the latest month's
    first day, moved by ``offset``; it is saved last, so a run that fails is simply run again.
    """
    def saved() -> DataFrame:
        return spark.read.schema(RUN_SCHEMA).parquet(cursors)

    last = saved().orderBy(F.desc("run_no")).first() if path_exists(spark, cursors) else None
    run_no, start = (last["run_no"] + 1, last["next_start_dt"]) if last else (1, first_start)
    rows = read_monthly_reports(spark, folder, months_in((start, run_day)), name_pattern)
    typed = rows.select(F.lit(run_no).alias("run_no"), "report_month", F.to_date("Date").alias("report_date"),
                        F.col("Current Device Installs").alias("current_device_installs"))
    write_by_partition(typed, table, ["report_month"])
    loaded = spark.read.schema(typed.schema).parquet(table)
    latest = loaded.where(F.col("run_no") == run_no).agg(F.to_date(F.max("report_month"), "yyyyMM")).first()[0]
    cursor = (latest or start - dt.timedelta(days=1)) + dt.timedelta(days=1 + offset)
    spark.createDataFrame([(run_no, cursor)], RUN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{cursors}/load={run_no}")
    return loaded.join(saved(), "run_no").select(*typed.columns, "next_start_dt")
