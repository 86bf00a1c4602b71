"""Grouped reductions: last-wins collapse, statistics, distinct sets and zero-filled sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def last_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest), values kept even when null.

    The remaining columns break ties, so the result never depends on arrival order or
    partitioning. The winner is found with a partial aggregate on each side of the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in df.columns if c not in keys])
            .select(*df.columns))


def global_stats(df: DataFrame, id_col: str) -> DataFrame:
    """Row count and greatest id, with 0 rather than null on an empty input."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.coalesce(F.max(id_col), F.lit(0).cast(df.schema[id_col].dataType)).alias("max_id"))


def collect_distinct(df: DataFrame, key: str, columns: Sequence[str], out: str = "values") -> DataFrame:
    """Per key, the sorted set of non-null values found in any of ``columns``."""
    vals = F.array(*[F.col(c) for c in columns])
    return (df.select(key, F.explode(vals).alias("_v"))
            .groupBy(key)
            .agg(F.array_sort(F.collect_set("_v")).alias(out)))


def sum_fields(facts: DataFrame, keys: DataFrame, key: str, fields: Sequence[str],
               count_as: str | None = None) -> DataFrame:
    """Field-wise sums of ``facts`` per key of ``keys``; keys without facts get zeros.

    The facts are reduced to one row per key before the join, so the join only sees the
    distinct keys on both sides.
    """
    aggs = [F.sum(f).alias(f) for f in fields]
    if count_as:
        aggs = [F.count(F.lit(1)).alias(count_as)] + aggs
    sums = facts.groupBy(key).agg(*aggs)
    out_names = ([count_as] if count_as else []) + list(fields)
    joined = keys.select(key).distinct().join(sums, key, "left")
    return joined.select(key, *[F.coalesce(F.col(n), F.lit(0).cast(sums.schema[n].dataType)).alias(n)
                                for n in out_names])


def distinct_counts(df: DataFrame, key: str, counted: dict[str, str]) -> DataFrame:
    """Exact distinct counts per key, ``{output name: counted column}``."""
    return df.groupBy(key).agg(*[F.count_distinct(c).alias(n) for n, c in counted.items()])
