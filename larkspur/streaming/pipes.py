"""Topic-to-topic and topic-to-file streams.

They write through Spark's file sink (its commit log gives exactly-once files); rejected records
are counted with an observed metric and logged per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.logs import decode_trace_logs
from larkspur.plans.logs import EVENT_COLUMNS, unwrap_monitor_events
from larkspur.sources.files import number_lines
from larkspur.sources.topics import Topic, as_records, publish_stream, read_topic
from larkspur.streaming.common import job_folders, run_to_end, table_stream

log = logging.getLogger(__name__)

# Timestamps in published JSON keep microseconds.
JSON_TS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def await_and_count_rejects(query, name: str, pause: float = 0.5) -> int:
    """Wait for a stream to end and add up the records that its micro-batches rejected.

    A query only remembers its latest micro-batches, so they are noted while it runs.
    """
    rejected: dict[int, int] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(pause)
        for p in query.recentProgress:
            metrics = (p.observedMetrics or {}).get(name)
            if metrics is not None:
                rejected[p.batchId] = metrics["rejected"]
    total = sum(rejected.values())
    if total:
        log.warning("%s: %d records skipped", name, total)
    return total


def decode_traces_stream(records: DataFrame) -> DataFrame:
    """Decoded trace text per record; undecodable records are dropped and counted."""
    decoded = decode_trace_logs(records).observe("trace_rejects", F.count(F.when(~F.col("_ok"), 1)).alias("rejected"))
    return decoded.where("_ok").select("offset", "text")


def stream_decode_traces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "decode-traces")
    topic = Topic("trace-text", path=f["topic"])
    out = decode_traces_stream(table_stream(spark, tables_dir, "trace_records"))
    q = publish_stream(as_records(out, "offset", "text"), topic, f["checkpoint"])
    await_and_count_rejects(q, "trace_rejects")
    return read_topic(spark, topic).select(F.col("key").cast("long").alias("offset"), F.col("value").alias("text"))


EVENT_JSON_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in EVENT_COLUMNS[2:-1]],
    T.StructField("interfaces", T.ArrayType(T.StructType([
        T.StructField("interfaceID", T.LongType()), T.StructField("state", T.StringType()),
        T.StructField("timeDuration", T.DoubleType()), T.StructField("name", T.StringType())]))),
])


def unwrap_monitor_stream(messages: DataFrame) -> DataFrame:
    events = unwrap_monitor_events(messages).observe("monitor_rejects",
                                                     F.count(F.when(~F.col("_ok"), 1)).alias("rejected"))
    return events.where("_ok").select(*EVENT_COLUMNS)


def stream_unwrap_monitor_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "monitor-events")
    topic = Topic("monitor-events", path=f["topic"])
    events = unwrap_monitor_stream(table_stream(spark, tables_dir, "monitor_messages"))
    value = F.to_json(F.struct(*EVENT_COLUMNS), JSON_TS)
    q = publish_stream(as_records(events, "offset", value), topic, f["checkpoint"])
    await_and_count_rejects(q, "monitor_rejects")
    parsed = read_topic(spark, topic).select(F.from_json("value", EVENT_JSON_SCHEMA, JSON_TS).alias("e"))
    return parsed.select("e.*")


def stream_lines_to_files(lines: DataFrame, folder: str, checkpoint: str):
    """Append streamed lines to text files; files become visible only when their batch commits."""
    return run_to_end(lines.select("line").writeStream.format("text").option("path", folder)
                      .option("checkpointLocation", checkpoint))


def sink_stream_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "line-files")
    stream_lines_to_files(table_stream(spark, tables_dir, "reading_logs"), f["output"], f["checkpoint"])
    return spark.read.text(f["output"], lineSep="\n").select(F.col("value").alias("line"))


# Shipping time-named log files to a topic.

def hourly_names(template: str, start: dt.datetime, end: dt.datetime, period: dt.timedelta) -> list[str]:
    """File names of every period from start up to (not including) end."""
    from larkspur.functions.dates import fill_time_template_py
    out, t = [], start
    while t < end:
        out.append(fill_time_template_py(template.rsplit("/", 1)[-1], t))
        t += period
    return out


def ship_logs(spark: SparkSession, folder: str, template: str, start: dt.datetime, end: dt.datetime,
              period: dt.timedelta, topic: Topic, checkpoint: str, max_files: int = 1):
    """Stream the lines of the time-named files in [start, end) to ``topic``, numbered per file.

    Only files named for a period in the range are listed; the stream's checkpoint records the
    files already shipped, so a restart neither repeats nor skips lines.
    """
    from larkspur.functions.dates import template_topic
    names = hourly_names(template, start, end, period)
    glob = "{" + ",".join(names) + "}" if names else "__no_file__"
    lines = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", glob).option("maxFilesPerTrigger", max_files) \
        .load(folder).select(F.col("value").alias("line"), F.input_file_name().alias("file_path"),
                             F.input_file_block_start().alias("_start"))
    name = template_topic(template)

    def step(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("file_name", F.regexp_extract("file_path", r"([^/]+)$", 1)) \
            .withColumn("_mid", F.monotonically_increasing_id())
        numbered = number_lines(raw)
        out = numbered.select(F.lit(name).alias("topic"), "file_name", "line_no", "line")
        out.write.mode("overwrite").parquet(f"{topic.path}/batch_id={batch_id}")

    return run_to_end(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step))


SHIPPED_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("file_name", T.StringType()),
                               T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def read_shipped(spark: SparkSession, topic: Topic) -> DataFrame:
    return spark.read.schema(SHIPPED_SCHEMA).parquet(topic.path).select(*SHIPPED_SCHEMA.fieldNames())
