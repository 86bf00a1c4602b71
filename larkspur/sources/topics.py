"""Message topics: Kafka when brokers are configured, otherwise a folder-backed topic.

A folder-backed topic is a directory of Parquet files of ``(key, value, ts)`` records written by
Spark's file sink, whose commit log makes every micro-batch visible exactly once. It lets the
streaming jobs run and be tested where no broker is reachable. With ``bootstrap_servers`` set,
the same calls use Spark's Kafka source and sink (the connector must be on the class path).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.warehouse import path_exists

RECORD_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
                              T.StructField("ts", T.TimestampType())])


@dataclass(frozen=True)
class Topic:
    """A topic by name; ``path`` for a folder-backed topic, ``bootstrap_servers`` for Kafka."""

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def as_records(df: DataFrame, key: str | None, value) -> DataFrame:
    """``(key, value, ts)`` text records; ``value`` is a column name or a column."""
    v = F.col(value) if isinstance(value, str) else value
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), v.cast("string").alias("value"), F.current_timestamp().alias("ts"))


def publish(records: DataFrame, topic: Topic) -> None:
    """Append records to a topic (batch)."""
    if topic.is_kafka:
        records.select("key", "value").write.format("kafka") \
            .option("kafka.bootstrap.servers", topic.bootstrap_servers).option("topic", topic.name).save()
    else:
        records.write.mode("append").parquet(topic.path)


def publish_stream(records: DataFrame, topic: Topic, checkpoint: str, trigger_once: bool = True):
    """Start a streaming query that appends records to a topic; returns the query."""
    if topic.is_kafka:
        w = records.select("key", "value").writeStream.format("kafka") \
            .option("kafka.bootstrap.servers", topic.bootstrap_servers).option("topic", topic.name)
    else:
        w = records.writeStream.format("parquet").option("path", topic.path)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All committed records of a topic as ``(key, value)`` text."""
    if topic.is_kafka:
        raw = spark.read.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers) \
            .option("subscribe", topic.name).option("startingOffsets", "earliest").load()
        return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    return spark.read.schema(RECORD_SCHEMA).parquet(topic.path).select("key", "value")


def subscribe(spark: SparkSession, topic: Topic, starting: str = "earliest", max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame of a topic's ``(key, value)`` records."""
    if topic.is_kafka:
        raw = spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers) \
            .option("subscribe", topic.name).option("startingOffsets", starting).load()
        return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    r = spark.readStream.schema(RECORD_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(topic.path).select("key", "value")


def _store(records: DataFrame, target: str, checkpoint: str) -> None:
    query = records.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def skip_to_latest(spark: SparkSession, topic: Topic, target: str, checkpoint: str) -> None:
    """Let a subscription that has not run yet begin with the records published from now on.

    A Kafka subscription does so by ``starting="latest"``. For a folder-backed topic the files there are marked as read in the
    subscription's checkpoint, without reading them.
    """
    if not topic.is_kafka and not path_exists(spark, checkpoint):
        _store(subscribe(spark, topic).where(F.lit(False)), target, checkpoint)


def receive(spark: SparkSession, topic: Topic, target: str, checkpoint: str, starting: str = "earliest",
            max_files: int | None = None) -> None:
    """Store all records published so far, from where the subscription stopped last, at ``target``; each is stored once."""
    _store(subscribe(spark, topic, starting, max_files), target, checkpoint)
