"""Change-log replay: naming row events by table-map events, and applying them to a snapshot.

Both steps avoid grouping a whole table's events in one task. Row events are joined to the few
intervals in which a table id has one meaning. The replay counts,
per row image, the inserts after its last delete with two distributive aggregations and a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ordering import keyed_runs

ROW_EVENTS = ("WRITE_ROWS", "UPDATE_ROWS", "DELETE_ROWS")


def table_names(events: DataFrame) -> DataFrame:
    """``(table_id, from_seq, to_seq, db_name, table_name)``: from which event to which an id has meant a table.

    Events that only repeat an id's table are folded into one interval, so there are about as many rows as tables.
    """
    maps = events.where((F.col("event_type") == "TABLE_MAP") & F.col("table_id").isNotNull()).select(
        "table_id", "seq", F.struct("db_name", "table_name").alias("name"), F.lit(0).alias("n"))
    runs = keyed_runs(maps, "table_id", "seq", "name", "n")
    after = F.lead("first_seq").over(Window.partitionBy("table_id").orderBy("first_seq"))
    return runs.select(F.col("table_id").alias("_id"), F.col("first_seq").alias("from_seq"), after.alias("to_seq"), "name.db_name", "name.table_name")


def resolve_change_tables(events: DataFrame, table_name: str | None = None, db_name: str | None = None) -> DataFrame:
    """Row events with the db and table of the latest earlier TABLE_MAP event of their table_id.

    Other event types are dropped; with ``table_name`` / ``db_name`` only that table's events stay. The row images aren't
    shuffled as long as the table of names is small enough for Spark to broadcast.
    """
    names = table_names(events)
    rows = events.where(F.col("event_type").isin(*ROW_EVENTS) & F.col("table_id").isNotNull()).select("seq", "ts", "event_type", "table_id", "rows")
    wanted = [F.col(c) == v for c, v in (("table_name", table_name), ("db_name", db_name)) if v is not None]
    for condition in wanted:
        names = names.where(condition)
    valid = (F.col("table_id") == F.col("_id")) & (F.col("seq") > F.col("from_seq")) & (F.col("to_seq").isNull() | (F.col("seq") < F.col("to_seq")))
    return rows.join(names, valid, "inner" if wanted else "left").select("seq", "ts", "event_type", "table_id", "db_name", "table_name", "rows")


def change_ops(events: DataFrame) -> DataFrame:
    """Row images to delete and insert, ``(image, _p, _ins)``: an update deletes all its
    before-images, then inserts all its after-images, so ``_p = 2 seq + phase``."""
    e = events.select("seq", "event_type", F.explode("rows").alias("_r"))
    deletes = e.where(F.col("event_type").isin("DELETE_ROWS", "UPDATE_ROWS") & F.col("_r.before").isNotNull()) \
        .select(F.col("_r.before").alias("image"), (F.col("seq") * 2).alias("_p"), F.lit(False).alias("_ins"))
    inserts = e.where(F.col("event_type").isin("WRITE_ROWS", "UPDATE_ROWS") & F.col("_r.after").isNotNull()) \
        .select(F.col("_r.after").alias("image"), (F.col("seq") * 2 + 1).alias("_p"), F.lit(True).alias("_ins"))
    return deletes.unionByName(inserts)


def apply_weighted(images: DataFrame, events: DataFrame) -> DataFrame:
    """Replay row events onto ``(image, copies)`` rows, matching whole rows with null equal to null.

    A delete removes every equal image. An image's final multiplicity is the number of inserts
    after its last delete, plus its existing copies if it was never deleted. Output: one
    ``(image, copies)`` row per distinct image still present.
    """
    base = images.select("image", F.lit(-1).cast("long").alias("_p"), F.lit(True).alias("_ins"),
                         F.col("copies").cast("long").alias("_w"))
    ops = base.unionByName(change_ops(events).withColumn("_w", F.lit(1).cast("long")))
    last_del = ops.where(~F.col("_ins")).groupBy("image").agg(F.max("_p").alias("_d"))
    ins = ops.where("_ins").join(last_del, "image", "left")
    live = ins.where(F.col("_d").isNull() | (F.col("_p") > F.col("_d")))
    return live.groupBy("image").agg(F.sum("_w").alias("copies"))


def row_history(snapshot: DataFrame, events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every period in which a distinct row was live, with the event that began it and the one that ended it.

    A row is live while the table holds a copy of it, judged after whole events. Both values of a beginning are null for rows of the
    snapshot, and both of an end for rows that are still live.
    """
    first = snapshot.select(F.array(*[F.col(c).cast("string") for c in columns]).alias("image"), F.lit(-1).cast("long").alias("seq"),
                            F.lit(True).alias("live"))
    changed = change_ops(events).select("image", F.shiftright("_p", 1).alias("seq"), F.col("_ins").alias("live"))
    # an event inserts after it deletes, so a row that it inserts is live afterwards
    states = first.union(changed).groupBy("image", "seq").agg(F.max("live").alias("live")).withColumn("n", F.lit(1))
    times = events.groupBy(F.col("seq").alias("first_seq")).agg(F.min("ts").alias("ts"))
    periods = keyed_runs(states, "image", "seq", "live", "n").join(times, "first_seq", "left")
    began = F.struct(F.when(F.col("first_seq") >= 0, F.col("first_seq")).alias("seq"), "ts")
    ended = F.lead(F.struct(F.col("first_seq").alias("seq"), "ts")).over(Window.partitionBy("image").orderBy("first_seq"))
    return periods.select("image", "live", began.alias("began"), ended.alias("ended")).where("live").select(
        *[F.col("image")[i].alias(c) for i, c in enumerate(columns)], F.col("began.seq").alias("from_seq"), F.col("began.ts").alias("valid_from"),
        F.col("ended.seq").alias("to_seq"), F.col("ended.ts").alias("valid_to"))


def apply_changes(snapshot: DataFrame, events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replay row events onto a snapshot table (see ``apply_weighted``); one output row per
    distinct final image, its columns and ``copies``."""
    images = snapshot.select(F.array(*[F.col(c).cast("string") for c in columns]).alias("image")) \
        .groupBy("image").agg(F.count(F.lit(1)).alias("copies"))
    counts = apply_weighted(images, events)
    return counts.select(*[F.col("image")[i].alias(c) for i, c in enumerate(columns)], "copies")


def replica_rows(final: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand ``(image, copies)`` rows into one row per copy."""
    return final.select(*columns, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_x")) \
        .drop("_x")
