"""Inputs that once broke the text operators: plain pages, very long keys, sister licenses and empty tables."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larkspur.llm import html_extraction, language_id, queries, toxicity
from larkspur.llm.license_scan import find_licenses
from larkspur.llm.secret_scan import find_secrets, window_entropy
from larkspur.llm.source_mixing import count_words, topic_of
from larkspur.workspace import read_table
from .rows import documents, prose

PAGES = {
    '<body><div class="x1"><p>Story text goes on here.</p><p>And here is more of it.</p></div></body>': "Story text goes on here.\nAnd here is more of it.",
    '<body><h1>Title</h1><div>Plain story text.</div><div>More of the story.</div><form><input name="q"><label>Search</label></form></body>':
        "Title\nPlain story text.\nMore of the story.",
    '<body><div class="k2"><h2>Name</h2><p>One two.</p></div><div class="k7"><a href="/">Home</a> <a href="/b">News</a></div></body>': "Name\nOne two."}


def test_pages_with_plain_names_keep_their_story():
    model = html_extraction.default_model()
    assert {page: html_extraction.main_text(page, model) for page in PAGES} == PAGES


def test_stray_end_tags_cost_linear_time():
    start = time.perf_counter()
    html_extraction.parse_page("<font>a</center>" * 20_000)
    assert time.perf_counter() - start < 5


def test_long_keys_keep_their_entropy_and_take_seconds(spark):
    pick = random.Random(1)
    key = "".join(pick.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(300_000))  # made up for this test
    values = spark.createDataFrame([(n, "a" * n + key[:20] + "a" * (600 - n)) for n in range(230, 300)], "n int, value string")
    assert values.select(F.round(window_entropy(F.col("value")), 6).alias("e")).distinct().count() == 1  # wherever pieces are cut
    start = time.perf_counter()
    found = find_secrets(documents(spark, ["key " + key + " end"])).first()["secrets"]
    assert [(s["start"], s["end"], s["kind"]) for s in found] == [(4, 300_004, "entropy_alnum")]
    assert time.perf_counter() - start < 60


def test_sister_licenses_are_told_apart(spark):
    notice = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    lines = {notice.format(""): {"cc-by"}, notice.format("-NonCommercial"): {"cc-by-nc"}, notice.format("-ShareAlike"): {"cc-by-sa"},
             "Drivers licensed under the old rules may keep their license, says the office, whose BSD system and GNU clock run in public, general use": set(),
             "Licensed under the BSD 3-Clause License": {"bsd"}, "licensed under the MPL 2.0": {"mpl-2"}}
    found = find_licenses(documents(spark, list(lines))).orderBy("doc_id").collect()
    assert [{b["label"] for b in r["blocks"]} for r in found] == list(lines.values())


def test_empty_tables_give_no_rows(spark, data_root, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, f"{data_root}/sf0.001", table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for query in (queries.document_languages, queries.document_toxicity, corpus_pipeline.run):
        assert query(spark, str(tmp_path)).count() == 0


def test_texts_without_anything_to_learn_from(spark):
    rows = documents(spark, ["some text", None, "..."], lang=None)
    found = language_id.identify_languages(rows, language_id.fit_languages(rows)).collect()
    assert {(r["lang"], r["score"]) for r in found} == {("und", 0.0)}
    model = toxicity.fit_toxicity(rows, spark.createDataFrame([(99, 1), (98, 0)], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(rows, model).where("score < 0.01").count() == 3


def test_pipeline_from_documents_to_mix(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    secret, passage = "token = q8Zr2LmV7xK4tWn9", read_table(spark, source, "benchmark").where("length(text) > 200").first()["text"]  # the token is made up
    planted = documents(spark, [prose(1, 80), prose(1, 80), f"{prose(2, 60)} {secret}", f"{prose(3, 60)} {passage} {prose(4, 60)}"], 10_000_000,
                        lang="en", source="planted", n_chars=0)
    read_table(spark, source, "documents").unionByName(planted).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        read_table(spark, source, table).write.parquet(f"{tmp_path}/{table}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        docs = after.checkpoint()
    texts = {r["doc_id"] - 10_000_000: r["text"] for r in docs.where("source = 'planted'").collect()}
    assert set(texts) == {0, 2, 3} and secret not in texts[2] and passage not in texts[3] and prose(4, 60) in texts[3]
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < mixed.count() <= docs.count() and set(docs.columns) <= set(mixed.columns)


def test_words_and_topics_of_mixed_texts(spark):
    texts = {"def f(a):\n        return a [0]\n": (5, "code"), "  one \t two\r\n\n three ": (3, "prose"), "plain { brace in a long line of ordinary words": (10, "prose"),
             "in 1999 and 2004 came 31": (6, "figures"), " \n\t ": (0, "prose"), "": (0, "empty"), None: (0, "empty"), "see https://example.org/page for it": (4, "links")}
    rows = documents(spark, list(texts)).select("doc_id", count_words(F.coalesce("text", F.lit(""))).alias("n"), topic_of(F.col("text")).alias("topic"))
    assert [(r["n"], r["topic"]) for r in rows.orderBy("doc_id").collect()] == list(texts.values())
