"""Keyed running aggregates on streams: word counts, lookups into them, daily reading time and a
message counter. Each keeps its aggregate in Spark's checkpointed state store (update or
complete mode) and upserts absolute values to a key-value store per micro-batch, which makes
replays harmless. None sets a watermark: late rows update their old group."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.logs import parse_reading_lines, tokenize
from larkspur.sources.keyvalue import TableKeyValueStore, templated_key
from larkspur.streaming.common import job_folders, run_to_end, table_stream


def stream_words(texts: DataFrame, text: str = "text") -> DataFrame:
    return texts.select(F.explode(tokenize(F.col(text))).alias("word"))


def word_counts(streams: list[DataFrame], text: str = "text") -> DataFrame:
    """Running count per word over the bag union of several text streams."""
    merged = streams[0].select(text)
    for s in streams[1:]:
        merged = merged.unionByName(s.select(text))
    return stream_words(merged, text).groupBy("word").count()


def run_word_count(streams: list[DataFrame], store: TableKeyValueStore, checkpoint: str):
    """Maintain word counts, writing each micro-batch's updated counts to ``store``."""
    counts = word_counts(streams)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value")), batch_id)

    return run_to_end(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                      .foreachBatch(upsert))


def read_word_counts(store: TableKeyValueStore) -> DataFrame:
    return store.read().select(F.col("key").alias("word"), F.col("value").cast("long").alias("count"))


def stream_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "word-count")
    store = TableKeyValueStore(spark, f["store"])
    run_word_count([table_stream(spark, tables_dir, "documents"), table_stream(spark, tables_dir, "conversations")],
                   store, f["checkpoint"])
    return read_word_counts(store)


def lookup_words(requests: DataFrame, counts: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per request token with the word's live count, or null for an unseen word."""
    toks = requests.select(key, F.posexplode(tokenize(F.col(text))).alias("pos", "word"))
    return toks.join(counts, "word", "left").select(key, F.col("pos").cast("int").alias("pos"), "word", "count")


def stream_state_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "word-lookup")
    store = TableKeyValueStore(spark, f["store"])
    run_word_count([table_stream(spark, tables_dir, "documents")], store, f["checkpoint"] + "-counts")
    answers = lookup_words(table_stream(spark, tables_dir, "benchmark"), read_word_counts(store))
    run_to_end(answers.writeStream.format("parquet").option("path", f["output"])
               .option("checkpointLocation", f["checkpoint"]))
    return spark.read.schema(answers.schema).parquet(f["output"])


def daily_reading_time(logs: DataFrame) -> DataFrame:
    """Running total duration per (UTC+8 day, user) of the parsable reading-log lines, exact beyond 64 bits."""
    parsed = parse_reading_lines(logs).where("_ok")
    return parsed.groupBy("dt", "user_id").agg(F.sum(F.col("duration").cast("decimal(19,0)")).alias("total_duration"))


READING_KEY_PREFIX = "qd-readtime"


def run_daily_reading_time(logs: DataFrame, store: TableKeyValueStore, checkpoint: str):
    totals = daily_reading_time(logs)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        key = templated_key(READING_KEY_PREFIX, F.date_format("dt", "yyyy-MM-dd"), "user_id", sep=".")
        store.upsert(batch.select(key.alias("key"), F.col("total_duration").cast("string").alias("value")), batch_id)

    return run_to_end(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                      .foreachBatch(upsert))


def read_reading_totals(store: TableKeyValueStore) -> DataFrame:
    """Totals read back from the store; the key is ``qd-readtime.<yyyy-MM-dd>.<user_id>``. One that doesn't fit 64 bits is null."""
    parts = F.split(F.col("key"), r"\.", 3)
    return store.read().select(F.to_date(parts[1]).alias("dt"), parts[2].alias("user_id"),
                               F.col("value").try_cast("long").alias("total_duration"))


def stream_daily_reading_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "reading-time")
    store = TableKeyValueStore(spark, f["store"])
    run_daily_reading_time(table_stream(spark, tables_dir, "reading_logs"), store, f["checkpoint"])
    return read_reading_totals(store)


COUNTER_KEY = "messages:count"


def message_counts(messages: DataFrame) -> DataFrame:
    """Running count of all records, and of those whose value holds a non-null ``payload``."""
    has_payload = F.get_json_object("value", "$.payload").isNotNull()
    return messages.groupBy().agg(F.count(F.lit(1)).alias("message_count"),
                                  F.count(F.when(has_payload, 1)).alias("payload_count"))


def run_message_counter(messages: DataFrame, store: TableKeyValueStore, checkpoint: str):
    counts = message_counts(messages)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.select(F.lit(COUNTER_KEY).alias("key"), F.col("message_count").cast("string").alias("value"))
                     .unionByName(batch.select(F.lit(COUNTER_KEY + ":payload").alias("key"),
                                               F.col("payload_count").cast("string").alias("value"))), batch_id)

    return run_to_end(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                      .foreachBatch(upsert))


def stream_message_counter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "message-counter")
    store = TableKeyValueStore(spark, f["store"])
    run_message_counter(table_stream(spark, tables_dir, "monitor_messages"), store, f["checkpoint"])
    entries = store.read()
    return entries.agg(
        F.max(F.when(F.col("key") == COUNTER_KEY, F.col("value").cast("long"))).alias("message_count"),
        F.max(F.when(F.col("key") == COUNTER_KEY + ":payload", F.col("value").cast("long"))).alias("payload_count"))


def store_folder(root: str) -> str:
    return os.path.join(root, "store")
