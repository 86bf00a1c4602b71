"""Key-value sinks: idempotent upserts of text values under templated keys.

``TableKeyValueStore`` keeps entries as Parquet files, one folder per write version (a batch
id); a rewrite of the same version replaces its folder, so replaying a micro-batch leaves the
store unchanged. Reading takes each key's value from its latest version. For an external store
(such as Redis), ``upsert_with_client`` writes each partition through a client made on the
executor by a factory; writes are absolute ``set``s, so replays are harmless there too.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
                             T.StructField("version", T.LongType())])


def templated_key(prefix: str, *parts: Column | str, sep: str = ":", suffix: str | None = None) -> Column:
    """``prefix<sep>part<sep>...[<sep>suffix]``."""
    cols = [F.lit(prefix)] + [F.col(p) if isinstance(p, str) else p for p in parts]
    if suffix is not None:
        cols.append(F.lit(suffix))
    return F.concat_ws(sep, *[c.cast("string") for c in cols])


class TableKeyValueStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def upsert(self, entries: DataFrame, version: int) -> None:
        """Write ``(key, value)`` entries as version ``version`` (replacing that version)."""
        out = entries.select(F.col("key").cast("string"), F.col("value").cast("string"))
        out.write.mode("overwrite").parquet(os.path.join(self.path, f"version={int(version)}"))

    def read(self) -> DataFrame:
        """Each key with the value of its latest version."""
        try:
            raw = self.spark.read.schema(ENTRY_SCHEMA).parquet(self.path)
        except Exception:
            return self.spark.createDataFrame([], ENTRY_SCHEMA).drop("version")
        latest = raw.groupBy("key").agg(F.max_by("value", "version").alias("value"))
        return latest


def upsert_with_client(entries: DataFrame, client_factory: Callable[[], object]) -> None:
    """Set every ``(key, value)`` through a client with a ``set(key, value)`` method, one client per
    partition."""
    def write(rows):
        client = client_factory()
        for r in rows:
            client.set(r["key"], r["value"])
        close = getattr(client, "close", None)
        if close:
            close()
    entries.select("key", "value").foreachPartition(write)
