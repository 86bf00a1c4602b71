"""Order-dependent streams: keyed runs and running app metrics.

These keep cross-batch state as tables versioned by micro-batch id (see ``common``). Each
micro-batch is processed with the batch operators (blocked scans, joins and aggregations), so a
hot key is still spread over many tasks. Rows that land before earlier ones wait for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.ordering import keyed_runs, running_sum
from larkspur.plans.logs import EVENT_COLUMNS, unwrap_monitor_events
from larkspur.sources.topics import Topic, as_records, read_topic
from larkspur.streaming.common import InOrder, VersionedTable, job_folders, run_to_end, table_stream

RUN_SCHEMA = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("first_seq", T.LongType()), T.StructField("v", T.LongType()),
    T.StructField("last_seq", T.LongType()), T.StructField("n_rows", T.LongType()),
    T.StructField("amount", T.LongType()),
])

FEED_SCHEMA = T.StructType([T.StructField("k", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("seq", "v", "amount")]])


def advance_runs(open_runs: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Continue each key's open run with a batch of rows; return (closed runs, new open runs).

    The batch's runs are found with the blocked keyed-run scan; the first one of a key merges
    with the key's open run when their values agree, and the last one stays open.
    """
    runs = keyed_runs(rows.select("k", "seq", "v", "amount"), "k", "seq", "v", "amount")
    bounds = runs.groupBy("k").agg(F.min("first_seq").alias("_lo"), F.max("first_seq").alias("_hi"))
    prev = open_runs.select(*[F.col(c).alias(f"p_{c}") for c in RUN_SCHEMA.fieldNames()])
    tagged = runs.join(bounds, "k").join(prev, F.col("k") == F.col("p_k"), "left")
    joins = (F.col("first_seq") == F.col("_lo")) & (F.col("p_v") == F.col("v"))
    amount = F.when(F.col("amount").isNull() & F.col("p_amount").isNull(), F.lit(None).cast("long")) \
        .otherwise(F.coalesce("amount", F.lit(0)) + F.coalesce("p_amount", F.lit(0)))
    merged = tagged.select(
        "k", F.when(joins, F.col("p_first_seq")).otherwise(F.col("first_seq")).alias("first_seq"), "v", "last_seq",
        F.when(joins, F.col("n_rows") + F.col("p_n_rows")).otherwise(F.col("n_rows")).alias("n_rows"),
        F.when(joins, amount).otherwise(F.col("amount")).alias("amount"),
        (F.col("first_seq") == F.col("_hi")).alias("_last"))
    # An open run closes when its key's batch starts with another value.
    ended = prev.join(bounds, F.col("p_k") == F.col("k"), "inner").join(
        runs.select(F.col("k").alias("_k2"), F.col("first_seq").alias("_f2"), F.col("v").alias("_v2")),
        (F.col("_k2") == F.col("p_k")) & (F.col("_f2") == F.col("_lo")), "inner").where(F.col("_v2") != F.col("p_v"))
    ended = ended.select(*[F.col(f"p_{c}").alias(c) for c in RUN_SCHEMA.fieldNames()])
    closed = merged.where(~F.col("_last")).drop("_last").unionByName(ended)
    still = merged.where("_last").drop("_last")
    untouched = open_runs.join(bounds.select("k"), "k", "left_anti")
    return closed.select(*RUN_SCHEMA.fieldNames()), still.select(*RUN_SCHEMA.fieldNames()).unionByName(
        untouched.select(*RUN_SCHEMA.fieldNames()))


def run_keyed_runs(rows: DataFrame, state: VersionedTable, closed: VersionedTable, waiting: InOrder, checkpoint: str):
    """Stream runs: closed runs are written per micro-batch, open runs kept in versioned state."""
    def step(batch: DataFrame, batch_id: int) -> None:
        done, still = advance_runs(state.read_before(batch_id), waiting.ready(batch.select("k", "seq", "v", "amount"), batch_id))
        closed.write(done, batch_id)
        state.write(still, batch_id)

    return run_to_end(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step))


def flushed_runs(state: VersionedTable, closed: VersionedTable, waiting: InOrder) -> DataFrame:
    """Every closed run, and those that are open or wait for missing rows at the end of input."""
    done, still = advance_runs(state.read_latest(), waiting.left())
    return closed.read_all().unionByName(done).unionByName(still)


def stream_keyed_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "keyed-runs")
    state = VersionedTable(spark, f["state"], RUN_SCHEMA)
    closed = VersionedTable(spark, f["output"], RUN_SCHEMA)
    waiting = InOrder(spark, f["store"], FEED_SCHEMA)
    run_keyed_runs(table_stream(spark, tables_dir, "sequenced_feeds", None), state, closed, waiting, f["checkpoint"])
    return flushed_runs(state, closed, waiting).select("k", "first_seq", "v", "last_seq", "n_rows", "amount")


def aligned_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch merge of the eight feeds' run sums on their value, up to the common frontier."""
    from larkspur.operators.joins import aligned_merge
    from larkspur.workspace import read_table
    runs = keyed_runs(read_table(spark, tables_dir, "sequenced_feeds"), "k", "seq", "v", "amount")
    merged = aligned_merge(runs, "k", "v", "amount", 8, "first_seq")
    return merged.select("v", F.col("sources").cast("array<struct<k:string,amount:bigint>>").alias("sources"))


# Running app and interface counters per day.

COUNTER_SCHEMA = T.StructType([T.StructField("dt", T.DateType()), T.StructField("type", T.StringType()),
                               T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
METRIC_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("dt", T.DateType()),
    T.StructField("type", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("allKindNum", T.LongType()), T.StructField("totalTs", T.LongType()),
    T.StructField("totalNum", T.LongType()), T.StructField("successNum", T.LongType()),
])
TOTAL_ID = "__total__"
# Stands for a missing id while counting, so that such rows find their counters in joins.
NO_ID = "__none__"


def app_metrics(events: DataFrame, carried: DataFrame, total_ts: int = 400) -> tuple[DataFrame, DataFrame]:
    """Metric rows for a batch of unwrapped events, and the updated day counters.

    ``carried`` holds counters from earlier batches: ``(dt, type, id, n)`` with ``id = __total__``
    for a day's total. Counts are read after the whole message, so repeated interface entries of
    one message show equal values. Every call counts as a success, so successNum equals totalNum.
    """
    msgs = events.select("offset", F.to_date("ts").alias("dt"), F.coalesce("app_id", F.lit(NO_ID)).alias("app"),
                         F.coalesce(F.size("interfaces"), F.lit(0)).cast("long").alias("n_if"), "interfaces")
    entries = msgs.select("offset", "dt", F.posexplode("interfaces").alias("_p", "_e")).select(
        "offset", "dt", (F.col("_p") + 1).cast("int").alias("pos"), F.coalesce(F.col("_e.interfaceID").cast("string"), F.lit(NO_ID)).alias("id"))

    def carried_for(kind: str, ids: bool) -> DataFrame:
        c = carried.where(F.col("type") == kind)
        c = c.where(F.col("id") != TOTAL_ID) if ids else c.where(F.col("id") == TOTAL_ID)
        return c.select("dt", *(["id"] if ids else []), F.col("n").alias("_c"))

    app_total = running_sum(msgs, ["dt"], "offset", F.lit(1).cast("long"), "_t") \
        .join(carried_for("app", False), "dt", "left")
    app_id_n = running_sum(msgs.withColumn("id", F.col("app")), ["dt", "id"], "offset", F.lit(1).cast("long"), "_n") \
        .join(carried_for("app", True), ["dt", "id"], "left")
    app_rows = app_total.select("offset", "dt", (F.col("_t") + F.coalesce("_c", F.lit(0))).alias("allKindNum")) \
        .join(app_id_n.select("offset", "id", (F.col("_n") + F.coalesce("_c", F.lit(0))).alias("totalNum")), "offset")
    app_rows = app_rows.select("offset", F.lit(0).alias("pos"), "dt", F.lit("app").alias("type"), "id",
                               "allKindNum", "totalNum", "totalNum")
    if_total = running_sum(msgs, ["dt"], "offset", F.col("n_if"), "_t").join(carried_for("interface", False), "dt", "left") \
        .select("offset", (F.col("_t") + F.coalesce("_c", F.lit(0))).alias("allKindNum"))
    per_msg = entries.groupBy("offset", "dt", "id").agg(F.count(F.lit(1)).alias("_k"))
    if_id = running_sum(per_msg, ["dt", "id"], "offset", "_k", "_n").join(carried_for("interface", True),
                                                                          ["dt", "id"], "left")
    total = (F.col("_n") + F.coalesce("_c", F.lit(0)))
    if_id = if_id.select("offset", "id", total.alias("totalNum"), total.alias("successNum"))
    if_rows = entries.join(if_total, "offset").join(if_id, ["offset", "id"]).select(
        "offset", "pos", "dt", F.lit("interface").alias("type"), "id", "allKindNum", "totalNum", "successNum")
    app_rows = app_rows.toDF("offset", "pos", "dt", "type", "id", "allKindNum", "totalNum", "successNum")
    rows = app_rows.unionByName(if_rows).select(
        "offset", F.col("pos").cast("int"), "dt", "type", F.nullif("id", F.lit(NO_ID)).alias("id"), "allKindNum", F.lit(total_ts).cast("long").alias("totalTs"),
        "totalNum", "successNum")
    batch_counts = (msgs.groupBy("dt").agg(F.count(F.lit(1)).alias("n")).select("dt", F.lit("app").alias("type"),
                                                                                 F.lit(TOTAL_ID).alias("id"), "n")
                    .unionByName(msgs.groupBy("dt", F.col("app").alias("id")).agg(F.count(F.lit(1)).alias("n"))
                                 .select("dt", F.lit("app").alias("type"), "id", "n"))
                    .unionByName(msgs.groupBy("dt").agg(F.sum("n_if").alias("n")).select(
                        "dt", F.lit("interface").alias("type"), F.lit(TOTAL_ID).alias("id"), "n"))
                    .unionByName(entries.groupBy("dt", "id").agg(F.count(F.lit(1)).alias("n")).select(
                        "dt", F.lit("interface").alias("type"), "id", "n")))
    counters = carried.unionByName(batch_counts).groupBy("dt", "type", "id").agg(F.sum("n").cast("long").alias("n"))
    return rows, counters


def run_app_metrics(messages: DataFrame, counters: VersionedTable, topic: Topic, checkpoint: str):
    """Unwrap messages, emit metric rows as JSON to ``topic`` and carry the day counters."""
    def step(batch: DataFrame, batch_id: int) -> None:
        events = unwrap_monitor_events(batch).where("_ok").select(*EVENT_COLUMNS)
        rows, new_counts = app_metrics(events, counters.read_before(batch_id))
        counters.write(new_counts, batch_id)
        records = as_records(rows, "offset", F.to_json(F.struct(*METRIC_SCHEMA.fieldNames())))
        records.write.mode("overwrite").parquet(f"{topic.path}/batch_id={batch_id}")

    return run_to_end(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step))


def stream_app_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "app-metrics")
    topic = Topic("app-metrics", path=f["topic"])
    run_app_metrics(table_stream(spark, tables_dir, "monitor_messages", None),
                    VersionedTable(spark, f["state"], COUNTER_SCHEMA), topic, f["checkpoint"])
    parsed = read_topic(spark, topic).select(F.from_json("value", METRIC_SCHEMA).alias("m"))
    return parsed.select("m.*")

