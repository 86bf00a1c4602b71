"""The corpus operators over a folder of tables, with the settings used in production.

Each function takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<table>.parquet`` whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larkspur.llm import (decontamination, html_extraction, language_id, license_scan, minhash_dedup, neighbours,
                          periodic_runs, repeat_dedup, secret_scan, simhash_dedup, source_mixing, toxicity)
from larkspur.workspace import read_table


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts of the documents a row is in, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name one."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    model = language_id.fit_languages(documents.where(~held_out))
    found = language_id.identify_languages(documents, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, their places, and those found by entropy."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["order"] < len(secret_scan.KNOWN_FORMS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s["order"] == order), False)).cast("long").alias(f"n_{form.kind}")
              for order, form in enumerate(secret_scan.KNOWN_FORMS)]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = _fold(5) == 0
    model = toxicity.fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    found = neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0", k=10)
    return found.select(F.col("query_id").cast("long").alias("query_id"), "rank", F.col("vec_id").cast("long").alias("vec_id"), "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document, and the licenses whose notices some block resembles in its words alone."""
    found = license_scan.find_licenses(read_table(spark, tables_dir, "documents"))
    starts = F.flatten(F.transform("phrase_starts", lambda p: p["starts"]))
    phrased = F.transform(F.filter("phrase_starts", lambda p: F.size(p["starts"]) > 0), lambda p: p["label"])
    noticed = F.transform("blocks", lambda b: b["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    best = F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), listed(phrased).alias("base_labels"),
                        listed(F.concat(phrased, noticed)).alias("labels"), F.when(F.size(starts) > 0, 1.0).otherwise(best).alias("score"),
                        listed(F.transform("pairs", lambda p: p["label"])).alias("similar_labels"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the probability of being in the training mix, and whether it was drawn."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return source_mixing.mixing_probabilities(documents).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of 4-word shingles at 4 or fewer differing bits."""
    found = simhash_dedup.simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words repeat ten words or more of a benchmark item, and which items those are."""
    found = decontamination.contaminated_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is left of it once all strings of 400 bytes that occur more than once are gone."""
    found = repeat_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), length=400)
    return found.select(F.col("row_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_runs(documents: DataFrame) -> DataFrame:
    """For every document, how many runs of words repeat with a period, the longest of them, and checksums of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents, least=12)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), "longest.length", (-F.col("longest.col3")).alias("period"),
        F.expr("longest.length * 1000 div -longest.col3").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document among those that share 80 % of their 2-word shingles, and whether it is the one to keep."""
    found = minhash_dedup.minhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
