"""File tables: partitioned writes, delimited text, numbered lines and compressed output.

Delimited warehouse tables bind columns by position with an explicit schema, never by
inference. Numbered lines keep each file's line order without reading a file whole: a split's
rows are numbered locally, and each split is offset by the line counts of the earlier splits of
the same file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_by_partition(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                       options: dict | None = None) -> None:
    """Write one folder per partition value, replacing only the partitions present.

    A rebalance on the partition columns keeps the file count per folder low; adaptive
    execution splits a partition value that holds a large share of the rows.
    """
    w = df.hint("rebalance", *partition_by).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(path)


def read_staging_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Comma-separated staging files with one header line each, columns bound by position.

    Quoted fields may hold separators, line breaks and doubled quotes, so a file is read by one task. Empty fields are null.
    """
    return spark.read.schema(schema).option("header", True).option("sep", sep).option("enforceSchema", True) \
        .option("multiLine", True).option("lineSep", "\n").option("escape", '"').option("mode", "FAILFAST").csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\x01", compression: str | None = None,
                    partition_by: Sequence[str] = ()) -> None:
    """Replace a table with headerless delimited text; null is an empty field, nothing is quoted."""
    out = df.hint("rebalance", *partition_by) if partition_by else df
    w = out.write.mode("overwrite").options(**text_options(sep))
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.csv(path)


def text_options(sep: str) -> dict:
    """Delimited text without quoting or white-space trimming; null is an empty field."""
    return {"sep": sep, "quote": "\u0000", "escape": "\u0000", "nullValue": "", "emptyValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\x01") -> DataFrame:
    """Headerless delimited text (compressed or not, partition folders discovered) with a schema;
    an empty field reads as null."""
    return spark.read.schema(schema).options(**text_options(sep)).option("mode", "FAILFAST").csv(path)


def read_numbered_lines(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """Lines of text files as ``(file_path, file_name, line_no, line)``, line_no 1-based per file."""
    reader = spark.read.format("text").option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.load(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"))
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Number lines read with their file's path and split start and a row id in read order."""
    local = raw.withColumn("_ln", F.row_number().over(Window.partitionBy("file_path", "_start").orderBy("_mid")))
    splits = raw.groupBy("file_path", "_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = local.join(splits, ["file_path", "_start"])
    return out.select("file_path", "file_name", (F.col("_ln") + F.col("_off")).cast("long").alias("line_no"), "line")


def cut_key(line, sep: str = "|"):
    """The text before the first ``sep`` (or the whole line) and the rest after it (or null)."""
    import re as _re
    parts = F.split(line, _re.escape(sep), 2)
    return parts[0], F.try_element_at(parts, F.lit(2))
