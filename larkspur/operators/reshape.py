"""Row-local reshaping: projections by position, unpivot, explode, cells, attributes, series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_by_position(df: DataFrame, positions: Mapping[str, int] | None = None,
                        names: Mapping[str, str] | None = None, constants: Mapping[str, object] | None = None,
                        groups: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Select columns by position or name under new names, add constants and group columns into
    structs, in that order."""
    cols: list[Column] = []
    for alias, i in (positions or {}).items():
        cols.append(F.col(df.columns[i]).alias(alias))
    for alias, name in (names or {}).items():
        cols.append(F.col(name).alias(alias))
    for alias, value in (constants or {}).items():
        cols.append(F.lit(value).alias(alias))
    for alias, members in (groups or {}).items():
        cols.append(F.struct(*[F.col(m) for m in members]).alias(alias))
    return df.select(*cols)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name_col: str = "col_name", value_col: str = "value") -> DataFrame:
    """One row per input row and listed column, nulls kept."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def explode_change_rows(events: DataFrame) -> DataFrame:
    """One row per element of ``rows`` with its 0-based position and the row's first value."""
    e = events.select("seq", "event_type", F.posexplode("rows").alias("pos", "_r"))
    after, before = F.col("_r.after"), F.col("_r.before")
    first = F.when(after.isNotNull(), F.try_element_at(after, F.lit(1))).otherwise(F.try_element_at(before, F.lit(1)))
    return e.select("seq", F.col("pos").cast("int").alias("pos"), "event_type", before.alias("before"),
                    after.alias("after"), first.alias("member_id"))


def rows_to_cells(df: DataFrame, row_key: str, families: Mapping[str, Sequence[str]],
                  rendered: Mapping[str, Column] | None = None) -> DataFrame:
    """Wide-column cells (row_key, family, qualifier, value) for every non-null spec column.

    ``rendered`` gives the text form of a column; other columns are cast to string.
    """
    rendered = rendered or {}
    cells = [F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                      (rendered.get(q, F.col(q).cast("string"))).alias("value"))
             for fam, qs in families.items() for q in qs]
    out = df.select(F.col(row_key).cast("string").alias("row_key"), F.inline(F.array(*cells)))
    return out.where(F.col("value").isNotNull())


def select_attribute(triples: DataFrame, attribute: str, entity: str = "entity", attr: str = "attribute",
                     value: str = "value") -> DataFrame:
    """The (entity, value) pairs of one attribute of entity/attribute/value rows."""
    return triples.where(F.col(attr) == attribute).select(entity, value)


def long_series(df: DataFrame, x: str, series_map: str) -> DataFrame:
    """``x -> {series -> y}`` rows as long ``(x, series, y)`` rows."""
    return df.select(x, F.explode(series_map).alias("series", "y"))


def aligned_series(long: DataFrame, x: str = "x", series: str = "series", y: str = "y") -> DataFrame:
    """One row per series with the shared sorted categories and ys aligned to them.

    The categories are the distinct x values, found by a subquery; each
    series collects its (x, y) pairs, bounded by the number of categories.
    """
    per = long.groupBy(series).agg(F.map_from_entries(F.collect_list(F.struct(x, y))).alias("_m"))
    per = per.withColumn("categories", long.select(F.array_sort(F.collect_set(x))).scalar())
    return per.select(F.col(series).alias("series"), "categories",
                      F.transform("categories", lambda c: F.try_element_at(F.col("_m"), c)).alias("ys"))
