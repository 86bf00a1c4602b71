"""Lookup, snowflake and aligned joins.

Joins are stated as equi-joins and left to Catalyst: adaptive execution turns a shuffle join into
a broadcast join when the runtime size of a side is below ``spark.sql.autoBroadcastJoinThreshold``
and splits skewed partitions, so no side is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.aggregates import last_wins


def lookup_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                order: Sequence[str] | None = None, keep_key: bool = False) -> DataFrame:
    """Left lookup that never multiplies rows: one right row per key, misses padded with nulls.

    Repeated right keys collapse to the greatest by ``order`` (all right columns by default).
    Right columns whose names already exist on the left are dropped: the left value wins.
    """
    order = list(order) if order is not None else [c for c in right.columns if c != right_on]
    one = last_wins(right, [right_on], order)
    dup = [c for c in one.columns if c in left.columns and c != right_on]
    one = one.drop(*dup)
    if right_on in left.columns:
        renamed = "_lk_" + right_on
        one = one.withColumnRenamed(right_on, renamed)
        joined = left.join(one, left[left_on] == one[renamed], "left")
        return joined if keep_key else joined.drop(renamed)
    joined = left.join(one, left[left_on] == one[right_on], "left")
    return joined if keep_key else joined.drop(right_on)


def optional_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str, spread_by: str) -> DataFrame:
    """Left join on a text id that many rows lack; ``right`` has one row per id.

    Rows without the id match nothing. They are dealt out by ``spread_by``, as equal null keys would all meet in one task.
    """
    key = F.coalesce(left_on, F.concat(F.lit("\0"), F.col(spread_by)))
    return left.withColumn("_key", key).join(right, (F.col("_key") == right[right_on]) & left[left_on].isNotNull(), "left").drop("_key")


@dataclass
class Branch:
    """A child table joined to its parent on ``parent_key = child_key``."""

    name: str
    table: DataFrame
    parent_key: str
    child_key: str
    branches: list["Branch"] = field(default_factory=list)


def snowflake_join(root: DataFrame, branches: Sequence[Branch]) -> DataFrame:
    """Join a tree of tables onto ``root``; children resolve first.

    A child's columns are prefixed ``<branch>_`` (nesting stacks the prefixes), each join is a
    ``lookup_join`` and, when a name occurs twice, the parent's value wins.
    """
    out = root
    for b in branches:
        child = snowflake_join(b.table, b.branches)
        prefixed = child.select(*[F.col(c).alias(f"{b.name}_{c}") for c in child.columns])
        out = lookup_join(out, prefixed, b.parent_key, f"{b.name}_{b.child_key}", keep_key=True)
    return out


def aligned_merge(rows: DataFrame, source: str, key: str, value: str, n_sources: int,
                  order: str) -> DataFrame:
    """N-way merge on ``key`` of ordered sources, kept only up to the common frontier.

    Within a source a repeated key keeps the row greatest by ``order``. The frontier is the
    smallest over sources of the source's greatest key; nothing is returned while fewer than
    ``n_sources`` sources occur. Output: the key and ``sources``, one ``(source, value)`` struct
    per source holding the key, sorted by source.
    """
    one = last_wins(rows.select(source, key, value, order), [source, key], [order])
    bound = (one.groupBy(source).agg(F.max(key).alias("_m"))
             .agg(F.min("_m").alias("f"), F.count(F.lit(1)).alias("n")).first())
    if bound is None or bound["n"] is None or bound["n"] < n_sources:
        return one.where(F.lit(False)).groupBy(key).agg(
            F.sort_array(F.collect_list(F.struct(source, value))).alias("sources"))
    kept = one.where(F.col(key) <= F.lit(bound["f"]))
    return kept.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(source, value))).alias("sources"))
