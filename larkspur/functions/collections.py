"""Records, maps and key-wise sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.ordering import running_sum


def zip_to_map(names: Sequence[str], values: Column) -> Column:
    """A map from ``names`` to the values of an array of the same length; null otherwise."""
    return F.when(values.isNotNull() & (F.size(values) == len(names)),
                  F.map_from_arrays(F.array(*[F.lit(n) for n in names]), values))


def select_keys(m: Column, keys: Sequence[str]) -> Column:
    return F.map_filter(m, lambda k, _: k.isin(*keys))


def non_empty_flag(c: Column) -> Column:
    """1 when the array or map is non-null and non-empty, else 0."""
    return F.when(F.coalesce(F.size(c), F.lit(0)) > 0, 1).otherwise(0)


def add_maps(a: Column, b: Column) -> Column:
    """Key-wise sum of two count maps; a key missing on one side counts 0."""
    return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def key_wise_running_sum(df: DataFrame, seq: str, map_col: str, out: str) -> DataFrame:
    """For every row, the key-wise sum of ``map_col`` over this and all earlier rows by ``seq``.

    Each map key is a separate running total computed block by block; the totals are put back
    into one map per row.
    """
    entries = df.select(seq, F.explode(map_col).alias("_k", "_v"))
    sums = running_sum(entries, ["_k"], seq, "_v", "_s")
    maps = sums.groupBy(seq).agg(F.map_from_entries(F.collect_list(F.struct("_k", F.col("_s").cast("long")))).alias(out))
    return df.join(maps, seq, "left")
