"""Shared pieces of the streaming jobs: sources, runs to completion and versioned state tables.

Jobs with ordered, cross-batch state use ``foreachBatch`` and keep their state as Parquet tables
versioned by micro-batch id. A micro-batch ``b`` reads the latest version below ``b`` and writes
version ``b`` with overwrite, so a batch replayed after a restart recomputes the same version and
the output is exactly-once. Keyed aggregations use Spark's own checkpointed state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larkspur.workspace import work_dir


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                  max_files: int | None = 1, fmt: str = "parquet", max_bytes: int | None = None) -> DataFrame:
    """A file stream of ``folder``, taking at most ``max_files`` new files, or about ``max_bytes``, per micro-batch."""
    r = spark.readStream.schema(schema).format(fmt)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        r = r.option("maxBytesPerTrigger", max_bytes)
    return r.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_bytes: int | None = 1 << 30) -> DataFrame:
    """A landed topic table ``<tables_dir>/<name>.parquet`` read as a stream, about ``max_bytes`` of files per micro-batch.

    Every micro-batch loads and commits the whole state, so their number must not follow that of the files.
    Files come in the order of their modification times, which need not be that of their rows. Jobs that depend on the order
    pass ``max_bytes=None``: all files that have landed then form one micro-batch, ordered by its own column.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    if os.path.isdir(path):
        return folder_stream(spark, path, schema, None, None, max_bytes=max_bytes)
    return folder_stream(spark, tables_dir, schema, f"{name}.parquet", None, max_bytes=max_bytes)


def run_to_end(writer) -> StreamingQuery:
    """Start a stream writer with an available-now trigger and wait until it has read everything."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class VersionedTable:
    """A Parquet table kept as ``<path>/version=<n>`` folders, one per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[int]:
        p, fs = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("version="):
                if fs.exists(st.getPath().suffix("/_SUCCESS")):
                    out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, f"version={version}"))

    def read_before(self, version: int) -> DataFrame:
        return self.read(self.latest_before(version))

    def read_latest(self) -> DataFrame:
        vs = self.versions()
        return self.read(vs[-1] if vs else None)

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite") \
            .parquet(os.path.join(self.path, f"version={version}"))

    def read_all(self) -> DataFrame:
        """Every version's rows, for tables that keep per-batch output."""
        if not self.versions():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*[f.name for f in self.schema.fields])


class InOrder:
    """Rows of a numbered feed, held back until all rows with smaller numbers have landed.

    ``seq`` counts up from ``first`` by one. Each micro-batch's ``ready`` rows continue those of the one before; rows beyond a
    missing number wait in a versioned table. ``left`` gives the rows that still wait, for the end of input.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, first: int = 0):
        self.first = first
        self.held = VersionedTable(spark, os.path.join(path, "held"), schema)
        self.position = VersionedTable(spark, os.path.join(path, "position"), T.StructType([T.StructField("next", T.LongType())]))

    def ready(self, batch: DataFrame, batch_id: int) -> DataFrame:
        before = self.position.read_before(batch_id).first()
        start = before["next"] if before else self.first
        rows = self.held.read_before(batch_id).unionByName(batch.select(*self.held.schema.names))
        numbers = rows.select("seq").where(F.col("seq") >= start)
        after = numbers.select((F.col("seq") + 1).alias("seq")).union(numbers.sparkSession.range(start, start + 1).select("id"))
        missing = after.join(numbers, "seq", "left_anti").agg(F.min("seq")).first()[0]
        self.held.write(rows.where(F.col("seq") > missing), batch_id)
        self.position.write(rows.sparkSession.range(missing, missing + 1).select(F.col("id").alias("next")), batch_id)
        return rows.where(F.col("seq") < missing)

    def left(self) -> DataFrame:
        return self.held.read_latest()


def job_folders(spark: SparkSession, name: str) -> dict[str, str]:
    """Fresh checkpoint, state and output folders for one run of a streaming job."""
    root = work_dir(spark, name)
    return {k: os.path.join(root, k) for k in ("checkpoint", "state", "output", "topic", "store")}
