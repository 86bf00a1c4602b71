"""Merge of ordered feeds on their value: a value leaves only once every feed has reached it.

Rows come in the order of their number. Each source buffers its rows; whenever all sources have buffered rows, those up to the smallest
of the sources' last values (the frontier) are released together.

When rows leave depends on all earlier rows, but only through two values a source: its last value and the greatest one still
buffered. So the feed is cut into ranges of the sequence number that are replayed side by side. Each starts
from an assumed state, and ranges are replayed again until every one has started where the one before it ended; buffers empty often, so that
takes few rounds. Rows still buffered at the end of a range are then joined to the later step at which the frontier reaches them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.ordering import DEFAULT_BLOCK_WIDTH
from larkspur.streaming.common import InOrder, VersionedTable, job_folders, run_to_end, table_stream
from larkspur.streaming.ordered import FEED_SCHEMA
from larkspur.workspace import checkpoint_root

# Rows carried between micro-batches: ``pending`` ones and, as ``last``, each source's latest value.
PENDING_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), *FEED_SCHEMA.fields])
RELEASE_SCHEMA = T.StructType([
    T.StructField("release_seq", T.LongType()), T.StructField("v", T.LongType()),
    T.StructField("sources", T.ArrayType(T.StructType([T.StructField("k", T.StringType()), T.StructField("amount", T.LongType())]))),
])
# What a range's replay returns: ``release`` and ``pending`` rows, ``frontier`` steps (at release_seq, up to v), and the ``end`` state of each source.
REPLAY_SCHEMA = T.StructType([T.StructField("block", T.LongType()), *PENDING_SCHEMA.fields, T.StructField("release_seq", T.LongType())])

# A source's state: its last value, and the greatest one still buffered or None.
State = dict[str, tuple[int, int | None]]


def replay_block(rows: pd.DataFrame, start: State, n_sources: int) -> list[tuple]:
    """Replay one range of rows from a known state; returns ``REPLAY_SCHEMA`` rows without the block."""
    last, top = {k: s[0] for k, s in start.items()}, {k: s[1] for k, s in start.items() if s[1] is not None}
    buffers: dict[str, dict[int, tuple]] = {}
    out, reached = [], None
    rows = rows.sort_values("seq")
    amounts = [None if pd.isna(a) else int(a) for a in rows["amount"]]
    for k, seq, v, amount in zip(rows["k"].tolist(), rows["seq"].tolist(), rows["v"].tolist(), amounts):
        buffers.setdefault(k, {})[v] = (seq, amount)
        last[k], top[k] = v, max(v, top.get(k, v))
        if len(top) < n_sources:
            continue
        frontier = min(last.values())
        if reached is None or frontier > reached:
            reached = frontier
            out.append(("frontier", None, None, frontier, None, seq))
        for source, buffer in buffers.items():
            for value in [b for b in buffer if b <= frontier]:
                out.append(("release", source, buffer[value][0], value, buffer.pop(value)[1], seq))
        top = {source: value for source, value in top.items() if value > frontier}
    out += [("pending", k, seq, v, amount, None) for k, buffer in buffers.items() for v, (seq, amount) in buffer.items()]
    return out + [("end", k, top.get(k), v, None, None) for k, v in last.items()]


def _replay(rows: DataFrame, starts: dict[int, State], n_sources: int) -> DataFrame:
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(replay_block(block, starts[key[0]], n_sources), columns=REPLAY_SCHEMA.names[1:], dtype=object)
        found.insert(0, "block", key[0])
        return found

    return rows.where(F.col("block").isin(list(starts))).groupBy("block").applyInPandas(run, REPLAY_SCHEMA)


def block_starts(rows: DataFrame, start: State, n_sources: int) -> dict[int, State]:
    """The state in which each range of rows starts. Only one row per range and source reaches the driver."""
    latest: dict[int, dict] = {}
    for r in rows.groupBy("block", "k").agg(F.max_by("v", "seq").alias("v")).collect():
        latest.setdefault(r["block"], {})[r["k"]] = r["v"]
    blocks, starts, state = sorted(latest), {}, start
    for block in blocks:
        starts[block] = state
        state = state | {k: (v, v) for k, v in latest[block].items()}
    open_blocks, ends = blocks[:-1], {}
    while open_blocks:
        for block in open_blocks:
            ends[block] = {}
        for r in _replay(rows, {b: starts[b] for b in open_blocks}, n_sources).where("kind = 'end'").collect():
            ends[r["block"]][r["k"]] = (r["v"], r["seq"])
        moved = [b for a, b in zip(blocks, blocks[1:]) if ends[a] != starts[b]]
        starts |= {b: ends[a] for a, b in zip(blocks, blocks[1:])}
        open_blocks = [b for b in moved if b != blocks[-1]]
    return starts


def merge_step(state: DataFrame, batch: DataFrame, n_sources: int, block_width: int = DEFAULT_BLOCK_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Add a batch to the pending rows of ``state``; return the released values and the new state."""
    checkpoint_root(batch.sparkSession)
    rows = batch.select(*FEED_SCHEMA.names, F.floor(F.col("seq") / block_width).alias("block"))
    top = F.max(F.when(F.col("kind") == "pending", F.col("v")))
    start = {r["k"]: (r["last"], r["top"]) for r in state.groupBy("k").agg(
        F.max(F.when(F.col("kind") == "last", F.col("v"))).alias("last"), top.alias("top")).collect()}
    starts = block_starts(rows, start, n_sources)
    replayed = _replay(rows, starts, n_sources).checkpoint()

    # Of rows with one source and value that wait together, only the latest counts.
    waiting = state.where("kind = 'pending'").select(F.lit(None).cast("long").alias("block"), *FEED_SCHEMA.names).unionByName(
        replayed.where("kind = 'pending'").select("block", *FEED_SCHEMA.names))
    steps = replayed.where("kind = 'frontier'")
    reach = sorted((r["block"], r["v"]) for r in steps.groupBy("block").agg(F.max("v").alias("v")).collect())
    later = F.array(*[F.struct(F.lit(b).cast("long").alias("block"), F.lit(v).cast("long").alias("v")) for b, v in reach])
    reached = F.get(F.filter(later, lambda s: (s["v"] >= F.col("v")) & (F.col("block").isNull() | (s["block"] > F.col("block")))), F.lit(0))
    waiting = waiting.withColumn("to", reached["block"]) if reach else waiting.withColumn("to", F.lit(None).cast("long"))
    # In the range that reaches a value, the first frontier step at or above it releases it.
    ahead = Window.partitionBy("to").orderBy("v", "step").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    freed = (waiting.where("to is not null").select("to", *FEED_SCHEMA.names, F.lit(None).cast("long").alias("step"))
             .unionByName(steps.select(F.col("block").alias("to"), *FEED_SCHEMA.names, F.col("release_seq").alias("step")))
             .withColumn("release_seq", F.min("step").over(ahead)).where("step is null"))
    columns = ["release_seq", *FEED_SCHEMA.names]
    released = (replayed.where("kind = 'release'").select(*columns).unionByName(freed.select(*columns))
                .groupBy("release_seq", "v", "k").agg(F.max(F.struct("seq", "amount")).alias("row"))
                .groupBy("release_seq", "v").agg(F.sort_array(F.collect_list(F.struct("k", F.col("row.amount").alias("amount")))).alias("sources")))
    left = waiting.where("to is null").groupBy("k", "v").agg(F.max(F.struct("seq", "amount")).alias("row")).select(
        F.lit("pending").alias("kind"), "k", "row.seq", "v", "row.amount")
    last_block = replayed.where((F.col("kind") == "end") & (F.col("block") == max(starts, default=None))) if starts else None
    sources = state.where("kind = 'last'") if last_block is None else last_block.withColumn("kind", F.lit("last")).withColumn(
        "seq", F.lit(None).cast("long"))
    return released, left.unionByName(sources.select(*PENDING_SCHEMA.names))


def run_aligned_merge(rows: DataFrame, state: VersionedTable, released: VersionedTable, waiting: InOrder, checkpoint: str,
                      n_sources: int, block_width: int = DEFAULT_BLOCK_WIDTH):
    """Stream the merge: released values are written per micro-batch, pending rows and last values kept in versioned state."""
    def step(batch: DataFrame, batch_id: int) -> None:
        ready = waiting.ready(batch, batch_id)
        out, left = merge_step(state.read_before(batch_id), ready, n_sources, block_width)
        released.write(out, batch_id)
        state.write(left, batch_id)

    return run_to_end(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step))


def all_released(state: VersionedTable, released: VersionedTable, waiting: InOrder, n_sources: int) -> DataFrame:
    """Everything released so far, and what the rows release that still wait for missing ones at the end of input."""
    return released.read_all().unionByName(merge_step(state.read_latest(), waiting.left(), n_sources)[0])


def stream_aligned_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = job_folders(spark, "aligned-merge")
    state, released = VersionedTable(spark, f["state"], PENDING_SCHEMA), VersionedTable(spark, f["output"], RELEASE_SCHEMA)
    waiting = InOrder(spark, f["store"], FEED_SCHEMA)
    run_aligned_merge(table_stream(spark, tables_dir, "sequenced_feeds", None), state, released, waiting, f["checkpoint"], 8)
    return all_released(state, released, waiting, 8)
