"""Order-dependent operators: dense surrogate ids, running counts, keyed runs and top-n.

None of these sorts a whole key, or the whole table, in one task. Dense ids range-partition the
keys, fix the partitioning with a checkpoint and add per-partition offsets. Running counts and
keyed runs split each key's sequence into fixed-width blocks of the (unique, integral) sequence
column, scan every block on its own and stitch the blocks with a small per-block summary, so a
key holding a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.workspace import checkpoint_root

# Width of a scan block, in units of the sequence column. A block of one key never holds more
# rows than this, which bounds the rows any single window task sorts.
DEFAULT_BLOCK_WIDTH = 1 << 20


def assign_dense_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "dw_id",
                     start: int = 0) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order``, densely and without gaps.

    The rows are range-partitioned and sorted within partitions; a checkpoint fixes the sampled
    boundaries so that the per-partition counts and the numbering see the same partitions.
    Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    pid = F.spark_partition_id().cast("long")
    ranged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", pid)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(p, 0)
    if not offsets:
        return ranged.drop("_pid", "_pos").withColumn(id_col, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (F.col("_pid") + 1).cast("int"))
    return (ranged.withColumn(id_col, F.lit(start).cast("long") + offset + F.col("_pos") + F.lit(1))
            .drop("_pid", "_pos"))


def max_id(df: DataFrame, id_col: str = "dw_id") -> int:
    """The greatest id of a table, 0 when it is empty (a one-row aggregate)."""
    row = df.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()
    return int(row["m"])


def _blocked(df: DataFrame, seq: str, block_width: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(seq) / F.lit(block_width)).cast("long"))


def running_sum(df: DataFrame, keys: Sequence[str], seq: str, value: str | Column, out: str,
                block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """For every row, the sum of ``value`` over the rows of its keys with ``seq`` at most its own.

    With no keys this is a running total over the whole table, still computed block by block.
    """
    v = F.col(value) if isinstance(value, str) else value
    b = _blocked(df, seq, block_width).withColumn("_v", v)
    keys = list(keys)
    local = b.withColumn("_loc", F.sum("_v").over(Window.partitionBy(*keys, "_blk").orderBy(seq)
                                                  .rowsBetween(Window.unboundedPreceding, 0)))
    summary = b.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_n"))
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_blk", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    return (local.join(summary, [*keys, "_blk"])
            .withColumn(out, (F.col("_loc") + F.col("_off")))
            .drop("_blk", "_v", "_loc", "_off"))


def running_count(df: DataFrame, key: str, seq: str, out: str = "n_so_far",
                  block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """For every row, the number of rows of its key with ``seq`` at most its own."""
    counted = running_sum(df, [key], seq, F.lit(1).cast("long"), out, block_width)
    return counted.withColumn(out, F.col(out).cast("long"))


def keyed_runs(df: DataFrame, key: str, seq: str, value: str, amount: str,
               block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per key, maximal blocks of consecutive rows (by ``seq``) sharing ``value``, aggregated.

    A value that returns after another starts a new run. Output: key, first_seq, value,
    last_seq, n_rows and the sum of ``amount`` (null when all are null).
    """
    b = _blocked(df.select(key, seq, value, amount), seq, block_width)
    w = Window.partitionBy(key, "_blk").orderBy(seq)
    local = b.withColumn("_prev", F.lag(value).over(w))
    summary = b.groupBy(key, "_blk").agg(F.max_by(value, seq).alias("_last"))
    kw = Window.partitionBy(key).orderBy("_blk")
    summary = summary.select(key, "_blk", F.lag("_last").over(kw).alias("_carry"))
    joined = local.join(summary, [key, "_blk"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    flagged = joined.withColumn("_new", F.when(prev.isNull() | (prev != F.col(value)), 1).otherwise(0))
    local_runs = flagged.withColumn("_lrun", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = flagged.groupBy(key, "_blk").agg(F.sum("_new").alias("_starts"))
    prior = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(key, "_blk", F.coalesce(F.sum("_starts").over(prior), F.lit(0)).alias("_roff"))
    runs = local_runs.join(starts, [key, "_blk"]).withColumn("_run", F.col("_lrun") + F.col("_roff"))
    return (runs.groupBy(key, "_run")
            .agg(F.min(seq).alias("first_seq"), F.first(value).alias(value), F.max(seq).alias("last_seq"),
                 F.count(F.lit(1)).alias("n_rows"), F.sum(amount).alias(amount))
            .drop("_run"))


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge of at most
    ``n`` rows per partition; the rank is then numbered over those ``n`` rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
