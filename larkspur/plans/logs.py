"""Batch jobs over the reading-log, trace and monitoring topics landed as tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import logs
from larkspur.operators.cleaning import require_columns
from larkspur.workspace import read_table, work_dir

log = logging.getLogger(__name__)


def parse_reading_logs(reading_logs: DataFrame):
    """Kept lines as (offset, dt, user_id, duration) and an observation counting skipped lines."""
    parsed = logs.parse_reading_lines(reading_logs)
    kept, obs = require_columns(parsed.withColumn("_flag", F.when(F.col("_ok"), F.lit("y"))), ["_flag"],
                                "skipped_lines")
    return kept.select("offset", "dt", "user_id", "duration"), obs


def parse_reading_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the parsed lines and log how many were skipped."""
    kept, skipped = parse_reading_logs(read_table(spark, tables_dir, "reading_logs"))
    path = f"{work_dir(spark, 'reading-logs')}/lines"
    kept.write.parquet(path)
    log.info("reading logs: %s", skipped.get)
    return spark.read.parquet(path)


def inflate_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = logs.inflate_payloads(read_table(spark, tables_dir, "trace_records"))
    return out.select("offset", "thread_no", "log_type", "body", "body_lines", "error")


def group_service_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.service_errors(read_table(spark, tables_dir, "trace_records"))


MONITOR_EVENT_SCHEMA = (
    "basicInfo struct<appVersion:string,appID:string,model:string,mobileOSVersion:string,mobileOS:string>, "
    "eventInfo struct<data:string,name:string,type:string>, "
    "interfaceInfos array<struct<interfaceID:bigint,state:string,timeDuration:double,name:string>>")

KEPT_LOGGER = "APMInfoDev"


def unwrap_monitor_events(messages: DataFrame, logger: str = KEPT_LOGGER) -> DataFrame:
    """Unwrap value -> message -> message JSON and keep one logger's events, flattened.

    Adds ``_ok``: false when any level fails to parse or the logger differs.
    """
    inner = F.get_json_object("value", "$.message")
    name = F.get_json_object(inner, "$.logger_name")
    event_text = F.get_json_object(inner, "$.message")
    is_object = F.coalesce(F.ltrim(event_text).startswith("{"), F.lit(False))
    event = F.from_json(event_text, MONITOR_EVENT_SCHEMA, {"mode": "PERMISSIVE"})
    staged = messages.select("*", name.alias("_logger"), event_text.alias("_etext"), event.alias("_e"))
    valid_json = F.get_json_object("_etext", "$").isNotNull()
    ok = (F.col("_logger") == logger) & is_object & valid_json
    e = F.col("_e")
    return staged.select(
        *messages.columns,
        e["basicInfo"]["appID"].alias("app_id"), e["basicInfo"]["appVersion"].alias("app_version"),
        e["basicInfo"]["model"].alias("model"), e["basicInfo"]["mobileOSVersion"].alias("mobile_os_version"),
        e["basicInfo"]["mobileOS"].alias("mobile_os"), e["eventInfo"]["name"].alias("event_name"),
        e["eventInfo"]["type"].alias("event_type"), e["interfaceInfos"].alias("interfaces"),
        F.coalesce(ok, F.lit(False)).alias("_ok"))


EVENT_COLUMNS = ["offset", "ts", "app_id", "app_version", "model", "mobile_os_version", "mobile_os", "event_name",
                 "event_type", "interfaces"]
