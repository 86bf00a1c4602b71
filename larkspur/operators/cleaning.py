"""Null tokens, typed casts and required-column checks for staged text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that staging extracts use for a missing value.
NULL_TOKENS = ("", "NULL", "null")


def blank_to_null(col: Column | str) -> Column:
    """The column with the null tokens turned into SQL null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)


def is_present(col: Column | str) -> Column:
    """True when the value is neither null nor a null token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(*NULL_TOKENS)


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType], lenient: bool = False) -> DataFrame:
    """Map null tokens to null, then cast each named column to its type.

    With ``lenient`` a value that does not parse becomes null; otherwise it raises, as ANSI casts do.
    Columns not named keep their type; text is not trimmed.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = blank_to_null(c)
        target = types.get(field.name)
        if target is not None and target != field.dataType:
            c = c.try_cast(target) if lenient else c.cast(target)
        out.append(c.alias(field.name))
    return df.select(*out)


def blank_text_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null tokens by null in the given text columns, keeping column order."""
    wanted = set(columns)
    return df.select(*[blank_to_null(f.name).alias(f.name) if f.name in wanted else F.col(f.name)
                       for f in df.schema.fields])


def require_columns(df: DataFrame, required: Iterable[str], name: str = "rejected",
                    blank_is_missing: bool = True) -> tuple[DataFrame, Observation]:
    """Keep rows whose required columns are all present; count the others. Blank text and null tokens count as
    missing unless ``blank_is_missing`` is false.

    Returns the kept rows and an ``Observation`` whose ``get["rejected"]`` holds the number of
    rejected rows once an action on the kept rows has run. The count is gathered while the data
    streams through, so it costs no extra pass.
    """
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in required:
        cond = cond & (is_present(c) if blank_is_missing and types.get(c) == "string" else F.col(c).isNotNull())
    obs = Observation(name)
    marked = df.withColumn("_ok", cond)
    marked = marked.observe(obs, F.count(F.when(~F.col("_ok"), 1)).alias("rejected"),
                            F.count(F.lit(1)).alias("seen"))
    return marked.where("_ok").drop("_ok"), obs
