"""From raw documents to a training mix, in stages that each work on all that the one before kept.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame with the columns of ``documents``. Its
result is written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.llm import decontamination, secret_scan, simhash_dedup, source_mixing, toxicity
from larkspur.workspace import read_table, work_dir


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score as toxic go; the scores are learned from all labels."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model, threshold=0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents whose fingerprints of 4-word shingles are linked at 4 or fewer bits, the one with the smallest id stays."""
    return simhash_dedup.keep_one_of_each_group(docs, shingle_words=4, radius=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Runs of ten words or more that a benchmark item also has are cut out."""
    return decontamination.remove_contamination(docs, read_table(spark, tables_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets are replaced by a mask."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics are levelled, with each document's probability and token weight."""
    return source_mixing.mixing_probabilities(docs).where("kept").drop("kept")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the stages' results stay below the session's checkpoint folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
