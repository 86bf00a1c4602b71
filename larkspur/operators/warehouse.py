"""Warehouse maintenance: fact stamps, type-1 dimension merges, dictionaries and table swaps."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.ordering import assign_dense_ids, max_id

DAY_START = "T00:00:00+0000"


def stamp_fact(df: DataFrame, business_date: str | Column, src_id: Column) -> DataFrame:
    """Prepend ``dw_dt``, ``dw_ts`` (the date followed by ``T00:00:00+0000``) and ``dw_src_id``,
    and append the partition value ``p_dw_dt`` (the date as ``yyyy-MM-dd``)."""
    d = F.col(business_date) if isinstance(business_date, str) else business_date
    text = F.date_format(d, "yyyy-MM-dd")
    return df.select(d.alias("dw_dt"), F.concat(text, F.lit(DAY_START)).alias("dw_ts"),
                     src_id.cast("string").alias("dw_src_id"), *df.columns, text.alias("p_dw_dt"))


def composite_key(*cols: str) -> Column:
    """A JSON object of the named columns, keys in the given order, without spaces."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def hadoop_delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created (staging copies only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` through a staging copy, and return the new table.

    The result is written to a staging folder first, so ``df`` may read the very table it
    replaces; only then is the target overwritten from the staged copy.
    """
    spark = df.sparkSession
    stage = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:10]}"
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(stage)
    staged = spark.read.format(fmt).load(stage)
    w2 = staged.write.mode("overwrite").format(fmt)
    if partition_by:
        w2 = w2.partitionBy(*partition_by)
    w2.save(path)
    hadoop_delete(spark, stage)
    return spark.read.format(fmt).load(path)


def merge_dimension(target: DataFrame, source: DataFrame, key: str, attrs: Sequence[str],
                    stamps: dict[str, tuple[str, str]], new_order: Sequence[str], mode: str = "column") -> DataFrame:
    """Type-1 merge of ``source`` into ``target`` on ``target.dw_src_id = source[key]``.

    ``source`` has one row per key with the attribute columns and its own stamp columns;
    ``stamps`` maps each output stamp to ``(source column, rule)`` with rule ``"first"`` (keep the
    target's value when the key exists) or ``"latest"`` (take the source's value when present).
    In ``column`` mode an attribute is ``coalesce(source, target)``; in ``row`` mode a present
    source row replaces every attribute, nulls included. Existing ids stay; new keys are numbered
    densely from the target's greatest id, in ``new_order`` (source columns).
    A source row whose ``latest`` stamps are older than the target's is ignored, so an old feed can be merged again.
    Output: ``dw_id, dw_src_id``, the stamps, then the attributes.
    """
    src_cols = list(dict.fromkeys([*attrs, *[v[0] for v in stamps.values()], *new_order]))
    t = target.select("dw_id", "dw_src_id", *[F.col(c).alias(f"_t_{c}") for c in [*stamps.keys(), *attrs]])
    s = source.select(F.col(key).alias("dw_src_id"), F.lit(True).alias("_in_src"),
                      *[F.col(c).alias(f"_s_{c}") for c in src_cols])
    j = t.join(s, "dw_src_id", "full")
    present = F.coalesce(F.col("_in_src"), F.lit(False))
    for name, (src_col, rule) in stamps.items():
        if rule == "latest":  # a source row older than what the target has already seen changes nothing
            present = present & F.coalesce(F.col(f"_s_{src_col}") >= F.col(f"_t_{name}"), F.lit(True))
    out = [F.col("dw_id"), F.col("dw_src_id")]
    for name, (src_col, rule) in stamps.items():
        sc, tc = F.col(f"_s_{src_col}"), F.col(f"_t_{name}")
        if rule == "first":
            out.append(F.when(F.col("dw_id").isNotNull(), tc).otherwise(sc).alias(name))
        else:
            out.append(F.when(present, sc).otherwise(tc).alias(name))
    for a in attrs:
        sa, ta = F.col(f"_s_{a}"), F.col(f"_t_{a}")
        out.append((F.when(present, F.coalesce(sa, ta)).otherwise(ta) if mode == "column" else F.when(present, sa).otherwise(ta)).alias(a))
    order_cols = [F.col(f"_s_{c}").alias(f"_o{i}") for i, c in enumerate(new_order)]
    merged = j.select(*out, *order_cols)
    existing = merged.where(F.col("dw_id").isNotNull())
    fresh = merged.where(F.col("dw_id").isNull()).drop("dw_id")
    numbered = assign_dense_ids(fresh, [f"_o{i}" for i in range(len(new_order))], "dw_id", max_id(target))
    cols = ["dw_id", "dw_src_id", *stamps.keys(), *attrs]
    return existing.select(*cols).unionByName(numbered.select(*cols))


def new_keyword_ids(dictionary: DataFrame, keywords: DataFrame, order: Sequence[str]) -> DataFrame:
    """Known keywords keep their ids; unknown ones are numbered from the current maximum + 1.

    ``keywords`` has ``dw_keyword`` and the ``order`` columns; keywords missing from it are kept.
    """
    fresh = keywords.join(dictionary.select("dw_keyword"), "dw_keyword", "left_anti")
    numbered = assign_dense_ids(fresh, list(order), "dw_id", max_id(dictionary))
    return dictionary.select("dw_id", "dw_keyword").unionByName(numbered.select("dw_id", "dw_keyword"))
