"""A replica of a table, kept up to date from its change log.

Two streams follow each other. The first names each change event's table and reduces a micro-batch to its effect on each row
image: whether it was deleted, and how many copies came after that. The second keeps each image's number of copies in Spark's
state store. So a micro-batch writes only what it changed, and the state store drops its old versions by itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larkspur.operators import changes
from larkspur.plans.changes import MEMBER_COLUMNS
from larkspur.streaming.common import VersionedTable, folder_stream, job_folders, run_to_end, table_stream
from larkspur.workspace import read_table

MAP_SCHEMA = T.StructType([T.StructField("table_id", T.LongType()), T.StructField("seq", T.LongType()),
                           T.StructField("db_name", T.StringType()), T.StructField("table_name", T.StringType())])
EFFECT_SCHEMA = T.StructType([T.StructField("image", T.ArrayType(T.StringType())), T.StructField("step", T.LongType()),
                              T.StructField("cleared", T.BooleanType()), T.StructField("added", T.LongType())])


def name_events(events: DataFrame, table_map: DataFrame, db: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The batch's row events of one table, and the table map to carry on."""
    carried = table_map.select("seq", F.lit(None).cast("timestamp").alias("ts"), F.lit("TABLE_MAP").alias("event_type"),
                               "table_id", "db_name", "table_name",
                               F.lit(None).cast(events.schema["rows"].dataType).alias("rows"))
    resolved = changes.resolve_change_tables(carried.unionByName(events.select(*carried.columns)), table_name=table, db_name=db)
    maps = events.where((F.col("event_type") == "TABLE_MAP") & F.col("table_id").isNotNull()) \
        .select("table_id", "seq", "db_name", "table_name").unionByName(table_map)
    latest = maps.groupBy("table_id").agg(F.max(F.struct("seq", "db_name", "table_name")).alias("m"))
    return resolved, latest.select("table_id", "m.seq", "m.db_name", "m.table_name")


def image_effects(events: DataFrame) -> DataFrame:
    """``(image, cleared, added)``: whether the events delete an image, and how often they insert it after its last delete."""
    ops = changes.change_ops(events)
    deleted = ops.where(~F.col("_ins")).groupBy("image").agg(F.max("_p").alias("_d"))
    counts = F.col("_ins") & (F.col("_d").isNull() | (F.col("_p") > F.col("_d")))
    return ops.join(deleted, "image", "left").groupBy("image").agg(
        F.max(F.col("_d").isNotNull()).alias("cleared"), F.count(F.when(counts, 1)).alias("added"))


def _count_copies(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    copies = state.get[0] if state.exists else 0
    steps = [step for frame in frames for step in zip(frame["step"], frame["cleared"], frame["added"])]
    for _, cleared, added in sorted(steps):
        copies = int(added) + (0 if cleared else copies)
    if copies:
        state.update((copies,))
    elif state.exists:
        state.remove()
    yield pd.DataFrame({"copies": [copies]})


class Replica:
    """A table's rows as of the last change event read, stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.maps = VersionedTable(spark, os.path.join(folder, "maps"), MAP_SCHEMA)
        self.effects = VersionedTable(spark, os.path.join(folder, "effects"), EFFECT_SCHEMA)
        self.reading, self.counting = os.path.join(folder, "reading"), os.path.join(folder, "counting")

    def follow(self, events: DataFrame, snapshot: DataFrame, db: str, table: str) -> None:
        """Apply all events that have landed since the last call; the first call starts from ``snapshot``.

        The counting stream starts once the other has committed its last micro-batch. A micro-batch that is repeated after a
        failure has therefore replaced its effects before anyone reads them.
        """
        if 0 not in self.effects.versions():
            image = F.array(*[F.col(c).cast("string") for c in snapshot.columns]).alias("image")
            seed = snapshot.select(image).groupBy("image").agg(F.count(F.lit(1)).alias("added"))
            self.effects.write(seed.withColumns({"step": F.lit(0).cast("long"), "cleared": F.lit(False)}), 0)

        def step(batch: DataFrame, batch_id: int) -> None:
            number = batch_id + 1
            resolved, maps = name_events(batch, self.maps.read_before(number), db, table)
            self.effects.write(image_effects(resolved).withColumn("step", F.lit(number).cast("long")), number)
            self.maps.write(maps, number)

        run_to_end(events.writeStream.option("checkpointLocation", self.reading).foreachBatch(step))
        effects = folder_stream(self.spark, self.effects.path, EFFECT_SCHEMA, max_files=None).select(*EFFECT_SCHEMA.names)
        copies = effects.groupBy("image").applyInPandasWithState(
            _count_copies, "copies long", "copies long", "update", GroupStateTimeout.NoTimeout)
        run_to_end(copies.writeStream.outputMode("update").option("checkpointLocation", self.counting).format("noop"))

    def images(self) -> DataFrame:
        """``(image, copies)`` for every distinct row, read from the state store."""
        state = self.spark.read.format("statestore").load(self.counting)
        return state.select("key.image", F.col("value.groupState.copies").alias("copies"))


def replica_table(images: DataFrame, columns: list[str], null_sentinel: str | None = None) -> DataFrame:
    """One row per copy with the columns as text; nulls optionally written as a sentinel."""
    values = [F.col("image")[i] for i in range(len(columns))]
    if null_sentinel is not None:
        values = [F.coalesce(v, F.lit(null_sentinel)) for v in values]
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_x")
    return images.select(*[v.alias(c) for v, c in zip(values, columns)], copies).drop("_x")


def stream_replicate_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    replica = Replica(spark, job_folders(spark, "member-replica")["state"])
    snapshot = read_table(spark, tables_dir, "member_snapshot").select(*MEMBER_COLUMNS)
    replica.follow(table_stream(spark, tables_dir, "change_events", None), snapshot, "shop", "member")
    return replica_table(replica.images(), MEMBER_COLUMNS)
