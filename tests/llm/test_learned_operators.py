"""Operators that learn or estimate: held-out accuracy, recall against brute force, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm import queries
from larkspur.llm.html_extraction import default_model, extract_main_text, main_text, parse_page
from larkspur.llm.language_id import fit_languages, identify_languages
from larkspur.llm.neighbours import nearest_neighbours
from larkspur.llm.secret_scan import redact_secrets, window_entropy
from larkspur.llm.source_mixing import mixing_probabilities
from larkspur.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from larkspur.workspace import read_table
from .rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


PAGES = {
    '<body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two <b>three</b><br>four<p>Five</article><footer>&copy; x</footer>': "A & B\nOne two three four\nFive",
    '<div class="menu">Start</div><div class="post"><h1>T</h1><p>Text, here.</p><div class="advert">Buy</div></div><div id="comments"><p>Nice</p></div>': "T\nText, here.",
    '<main><p>x<script>var a="</p>";</script> y</p><form><p>Mail</p></form><aside>s</aside><ul><li>a<li>b</ul></main>': "x y\na\nb",
    "no markup at all": "no markup at all", "": "", None: "", "<p>open <b>tags": "open tags", "</div></p><p>1 < 2 &lt; 3</p>": "1 < 2 < 3",
}


def test_main_text_of_pages(spark):
    rows = spark.createDataFrame([(i, None, html, 1) for i, html in enumerate(PAGES)], "page_id long, url string, html string, text int")
    got = {r["page_id"]: r["text"] for r in extract_main_text(rows).collect()}
    assert [got[i] for i in range(len(PAGES))] == list(PAGES.values())
    assert extract_main_text(rows.limit(0)).count() == 0


def test_marginals_equal_those_of_all_labellings():
    model = default_model()
    elements, pieces = parse_page('<div class="post"><p>a <a href="x">b</a></p><aside>c</aside></div><nav><a>d</a></nav>')
    got = model.marginals(elements, pieces)
    elements, pieces = parse_page('<div class="post"><p>a <a href="x">b</a></p><aside>c</aside></div><nav><a>d</a></nav>')
    from larkspur.llm.html_extraction import _linked_thirds
    linked = _linked_thirds(elements, pieces)
    total, each = 0.0, np.zeros(len(elements))
    for code in range(2 ** len(elements)):
        state = [code >> i & 1 for i in range(len(elements))]
        weight = 1.0
        for i, e in enumerate(elements):
            own = model.own(e.tag, elements[e.parent].tag if i else "", e.words, linked[i])
            weight *= own if state[i] else 1
            if i:
                p = model.edge(e)[0 if state[e.parent] else 1]
                weight *= p if state[i] else 1 - p
        total, each = total + weight, each + weight * np.array(state)
    assert np.allclose(got, each / total)


def test_main_text_of_a_table_keeps_the_article(spark, tables):
    html = {r["page_id"]: r["html"] for r in read_table(spark, tables, "pages").collect()}
    model = default_model()
    for r in queries.main_texts(spark, tables).collect():
        page = html[r["page_id"]]
        assert r["text"] == main_text(page[page.index("<article"):page.index("</article>")], model)


def test_languages_held_out(spark, tables):
    known = read_table(spark, tables, "documents").select("doc_id", "lang").where("lang is not null")
    found = queries.document_languages(spark, tables)
    assert found.join(known, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(spark):
    labelled = documents(spark, [prose(i, 40) for i in range(40)], lang="en").union(
        documents(spark, ["älter wörter über große städte straße fluß"] * 10 + [None, "123"], lang="de"))
    model = fit_languages(labelled)
    got = [tuple(r)[1:] for r in identify_languages(documents(spark, ODD_TEXTS + ["über die straße", "zqxj vkqz"], lang=3), model).orderBy("doc_id").collect()]
    assert [g[0] == "und" for g in got[:5]] == [True, True, True, False, False]
    assert got[-2][0] == "de" and got[-1][2]
    unlearned = identify_languages(labelled, fit_languages(labelled.limit(0)))  # nothing to learn from: all texts stay undetermined
    assert {r["lang"] for r in unlearned.collect()} == {"und"}


def test_toxicity_held_out(spark, tables):
    truth = read_table(spark, tables, "labels").select("doc_id", "toxic")
    rows = queries.document_toxicity(spark, tables).where("held_out").join(truth, "doc_id").collect()
    toxic, other = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    assert np.mean([(a > b) + 0.5 * (a == b) for a in toxic for b in other]) > 0.75


def test_toxicity_of_odd_texts(spark):
    # made-up insults, put into otherwise ordinary text
    marked = [f"{prose(i, 20)} nincompoop {prose(i + 500, 20)} blithering {prose(i + 900, 20)}" for i in range(60)]
    rows = documents(spark, marked + [prose(i, 60) for i in range(1000, 1120)], toxic="clash")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(180)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(rows, labels)
    fresh = documents(spark, ODD_TEXTS + ["what a nincompoop, a blithering one", prose(77, 50)])
    got = [r["score"] for r in score_toxicity(fresh, model).orderBy("doc_id").collect()]
    assert got[-2] > 0.5 and max(got[:-2] + got[-1:]) < 0.5
    assert drop_toxic(fresh, model).count() == fresh.count() - 1
    assert 0 <= score_toxicity(fresh, fit_toxicity(rows, labels.where("toxic = 0"))).first()["score"] < 0.5
    # ordinary text around the insults does not cancel them, however long it is
    long = documents(spark, [f"{prose(70, 900)} nincompoop {prose(71, 900)} blithering {prose(72, 900)}", prose(73, 2700)])
    assert [r["score"] > 0.5 for r in score_toxicity(long, model).orderBy("doc_id").collect()] == [True, False]


def test_neighbours_against_brute_force(spark, tables):
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in read_table(spark, tables.replace("sf0.01", "sf0.1"), "embeddings").collect()}
    ids = np.array(sorted(rows))
    points, hits = np.stack([rows[i] for i in ids]), 0
    got = queries.nearest_vectors(spark, tables.replace("sf0.01", "sf0.1")).collect()
    for q in ids[ids % 100 == 0]:
        distance = np.sqrt(((points - rows[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(score - np.sqrt(((rows[v] - rows[q]) ** 2).sum())) < 1e-12 for _, v, score in own)
        hits += len({int(ids[i]) for i in best} & {r[1] for r in own})
    assert hits >= 0.9 * 10 * (ids % 100 == 0).sum()


@pytest.mark.parametrize("cell_rows", [2, 16_384])
def test_neighbours_with_odd_vectors(spark, cell_rows):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0]] * 5 + [None, [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [], [2.0, 0.0], [0.0, 1.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score int")
    got = sorted(tuple(r) for r in nearest_neighbours(rows, "vec_id % 5 = 0", k=5, cell_rows=cell_rows).collect())
    assert got == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, 0.0), (0, 4, 4, 0.0), (0, 5, 12, 1.0)]
    assert nearest_neighbours(rows.limit(0), "vec_id = 0").count() == 0


def test_neighbours_are_found_when_parts_are_in_different_tasks(spark):
    points = np.random.default_rng(5).normal(size=(3000, 16))
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(rows, "vec_id % 100 = 0").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {(q, int(i)) for q in range(0, 3000, 100) for i in np.argsort(((points - points[q]) ** 2).sum(axis=1))[1:11]}
    assert len(got & want) >= 0.9 * len(want)


def test_window_entropy_is_that_of_the_best_window(spark):
    pick = random.Random(4)
    values = ["".join(pick.choice("abcdef0123") for _ in range(n)) for n in (5, 20, 21, 45)] + ["a" * 30, "", "ab" * 15]

    def entropy(w):
        return -sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w))
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(window_entropy(F.col("v"))).collect()]
    assert np.allclose(got, [max((entropy(v[i:i + 20]) for i in range(len(v) - 19)), default=0) for v in values])


def test_random_keys_of_one_letter_case_are_masked(spark):
    # made up for this test: none of these opens anything
    keys = ["q7m2xk9v4tz8w1hj5rbn", "sk_live_" + "q7m2xk9v4tz8w1hj5rbn", "Q7M2XK5V4TZ3W6HJ5RBN", "3f9a0c7be1d4825fa6b0"]
    plain = ["internationalisation2", "notes-of-the-meeting-2024-05-17", "/usr/share/doc/packages/readme2", "20240517123456789012345"]
    got = [r["text"] for r in redact_secrets(documents(spark, [f"use {k} here" for k in keys + plain])).orderBy("doc_id").collect()]
    assert got == ["use [REDACTED] here"] * len(keys) + [f"use {p} here" for p in plain]


def test_secrets_are_masked(spark):
    # made up for this test: these open nothing
    rows = documents(spark, ["a token=abcdef0123456789abcdef01 b", "é AKIA" + "Z9" * 9 + ".", "clean", None, ""], n_chars=1, secrets="clash")
    got = [(r["text"], r["n_chars"], r["secrets"]) for r in redact_secrets(rows).orderBy("doc_id").collect()]
    assert got == [("a [REDACTED] b", 14, "clash"), ("é [REDACTED].", 13, "clash"), ("clean", 5, "clash"), (None, None, "clash"), ("", 0, "clash")]


def test_mixing_meets_its_targets(spark, tables):
    rows = read_table(spark, tables, "documents")
    targets = {"lang": {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}}
    got = mixing_probabilities(rows, share=0.5, targets=targets).where("probability > 0").cache()
    mass = F.col("n_tokens") * F.col("probability") * F.col("token_weight")
    total = got.agg(F.sum(mass)).first()[0]
    shares = {r["lang"]: r["m"] / total for r in got.groupBy("lang").agg(F.sum(mass).alias("m")).collect()}
    assert all(abs(shares[k] - v) < 0.001 for k, v in targets["lang"].items())
    drawn = got.agg(F.sum(F.col("n_tokens") * F.col("kept").cast("int")) / F.sum(F.col("n_tokens") * F.col("probability"))).first()[0]
    assert 0.85 < drawn < 1.15


def test_mixing_of_odd_rows(spark):
    rows = documents(spark, ODD_TEXTS, lang=None, source="s", kept=3)
    got = {r["doc_id"]: (r["n_tokens"], r["kept"]) for r in mixing_probabilities(rows, share=1.0).collect()}
    assert len(got) == len(ODD_TEXTS) and got[0] == got[1] == (0, False) and got[3] == (1, True)
    assert mixing_probabilities(rows.limit(0)).count() == 0
