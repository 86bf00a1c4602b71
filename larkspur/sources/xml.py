"""XML documents: elements selected by path, attributes as columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_xml_attributes(spark: SparkSession, path: str, element_path: str, attributes: Sequence[str]) -> DataFrame:
    """One row per element at ``element_path`` (``a/b/c``) with the chosen attributes (null when
    missing). Elements of the same name elsewhere don't count. Each document is one record of the XML
    source, holding only the elements on the path."""
    root, *steps = element_path.strip("/").split("/")
    schema = T.StructType([T.StructField(f"_{a}", T.StringType()) for a in attributes]
                          + [T.StructField("_VALUE", T.StringType())])
    for step in reversed(steps):
        schema = T.StructType([T.StructField(step, T.ArrayType(schema))])
    raw = spark.read.format("xml").option("rowTag", root).option("attributePrefix", "_") \
        .option("valueTag", "_VALUE").option("ignoreNamespace", True).schema(schema).load(path)
    for step in steps:
        raw = raw.select(F.explode(step).alias("_element")).select("_element.*")
    return raw.select(*[F.col(f"_{a}").alias(a) for a in attributes])
