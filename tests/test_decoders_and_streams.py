"""Decoders, text streams and user-function jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import base64
import binascii
import gzip
import json
import math
import os
import zlib
from collections import Counter

import pytest

from brute_force import plain_merge
from larkspur.operators.logs import LOG_TYPE_LABELS, TRACE_LEVELS
from larkspur.plans import calculations, changes, extensions, features, logs
from larkspur.streaming import aligned, counts, ordered, pipes


def _table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _inflate(value):
    try:
        message = json.loads(value)["message"]
    except (ValueError, KeyError, TypeError):
        return None, None, None
    parts = message.split("#;#", 2)
    thread_no, log_type, payload = (parts + [None, None, None])[:3]
    try:
        raw = base64.b64decode(payload or "", validate=True)
        return thread_no, log_type, gzip.decompress(raw).decode("utf-8")
    except (binascii.Error, OSError, EOFError, zlib.error, UnicodeDecodeError, ValueError):
        return thread_no, log_type, None


def test_inflate_payloads_matches_python(spark, sf01):
    want = {}
    for r in _table(spark, sf01, "trace_records").collect():
        want[r["offset"]] = _inflate(r["value"])[2]
    got = {r["offset"]: (r["body"], r["error"]) for r in logs.inflate_payloads_job(spark, sf01).collect()}
    assert set(got) == set(want)
    for off, body in want.items():
        assert got[off][0] == body
        assert (got[off][1] is None) == (body is not None)


def _trace_text(thread_no, log_type, body):
    lines = []
    for entry in body.split("#;#"):
        if not entry:
            continue
        fields = {}
        for f in entry.split("#,#"):
            if f and f[0] not in fields:
                fields[f[0]] = f[1:]
        level = fields.get("0")
        level = TRACE_LEVELS[int(level) - 1] if level and level.isdigit() and 1 <= int(level) <= 6 else "[DEBUG]"
        parts = [fields.get("1", " " * 10), fields.get("2", " " * 12), level, fields.get("4"), fields.get("7"),
                 fields.get("8"), fields.get("9")]
        lines.append(" ".join(p for p in parts if p is not None))
    return f"thread_no={thread_no} log_type={LOG_TYPE_LABELS[int(log_type) - 1]}\n" + "\n".join(lines)


def test_decode_traces_matches_python(spark, sf01):
    want = {}
    for r in _table(spark, sf01, "trace_records").collect():
        thread_no, log_type, body = _inflate(r["value"])
        if body is not None and log_type and log_type.isdigit() and 1 <= int(log_type) <= 9:
            want[r["offset"]] = _trace_text(thread_no, log_type, body)
    got = {r["offset"]: r["text"] for r in pipes.stream_decode_traces_job(spark, sf01).collect()}
    assert got == want


def _words(text):
    if text is None:
        return []
    if text and not text.strip(" "):
        return []
    parts = text.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizer_rules(spark):
    from pyspark.sql import functions as F
    from larkspur.operators.logs import tokenize
    # Made-up texts covering the edge cases of splitting on single spaces.
    texts = ["a  b", " a", "a ", "   ", "", "tab\there new\nline", "é é"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(tokenize(F.col("t")).alias("w")).collect()
    assert [r["w"] for r in got] == [_words(t) for t in texts]


def test_word_count_matches_python(spark, sf01):
    want = Counter()
    for name in ["documents", "conversations"]:
        for r in _table(spark, sf01, name).select("text").collect():
            want.update(_words(r["text"]))
    got = {r["word"]: r["count"] for r in counts.stream_word_count_job(spark, sf01).collect()}
    assert got == dict(want)


def test_state_query_matches_python(spark, sf01):
    known = Counter()
    for r in _table(spark, sf01, "documents").select("text").collect():
        known.update(_words(r["text"]))
    want = {}
    for r in _table(spark, sf01, "benchmark").collect():
        for pos, w in enumerate(_words(r["text"])):
            want[(r["item_id"], pos)] = (w, known.get(w))
    got = {(r["item_id"], r["pos"]): (r["word"], r["count"]) for r in counts.stream_state_query_job(spark, sf01).collect()}
    assert got == want


def test_stream_aligned_merge_matches_python(spark, sf01):
    rows = [tuple(r) for r in _table(spark, sf01, "sequenced_feeds").select("k", "seq", "v", "amount").collect()]
    got = Counter((r["release_seq"], r["v"], tuple((s["k"], s["amount"]) for s in r["sources"]))
                  for r in aligned.stream_aligned_merge_job(spark, sf01).collect())
    assert got == plain_merge(rows, 8)


def test_formula_math_matches_python(spark, sf01):
    phi = (1 + math.sqrt(5)) / 2

    def inv(a):
        return (math.inf if a >= 0 else -math.inf) if a == 0 else 1 / a

    def ln(a):
        return -math.inf if a == 0 else (math.nan if a < 0 else math.log(a))

    def safe(fn, a):
        try:
            return fn(a)
        except ValueError:
            return math.nan

    got = {r["seq"]: r for r in calculations.formula_math_job(spark, sf01).collect()}
    feeds = [r for r in _table(spark, sf01, "sequenced_feeds").collect() if r["amount"] is not None]
    assert set(got) == {r["seq"] for r in feeds}
    for r in feeds:
        y = float(r["amount"])
        x = y / 100
        g = got[r["seq"]]
        want = {"abs_": abs(x - 0.5), "sq": safe(math.sqrt, x), "ex": math.exp(x), "ln_": ln(x),
                "sin_": math.sin(x), "cos_": math.cos(x), "tan_": math.tan(x), "asin_": safe(math.asin, x),
                "acos_": safe(math.acos, x), "atan_": math.atan(x), "at2": math.atan2(x, y), "sinh_": math.sinh(x),
                "cosh_": math.cosh(x), "tanh_": math.tanh(x), "sec_": inv(math.cos(x)), "csc_": inv(math.sin(x)),
                "cot_": inv(math.tan(x)), "asec_": safe(math.acos, inv(y)), "acsc_": safe(math.asin, inv(y)),
                "acot_": math.atan(inv(y)), "k": math.e + math.pi + phi}
        for col, value in want.items():
            assert math.isclose(g[col], value, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(g[col]) and math.isnan(value)), col
        assert 0 <= g["r"] < 1


def test_collection_functions_running_ops(spark, sf01):
    rows = sorted(changes.collection_functions_job(spark, sf01).collect(), key=lambda r: r["seq"])
    after = before = 0
    for r in rows:
        after += r["ops"]["after"]
        before += r["ops"]["before"]
        assert r["running_ops"] == {"after": after, "before": before}
        assert r["has_rows"] in (0, 1)
        if r["image"] is not None:
            assert r["picked"]["member_id"] == r["image"]["member_id"]


def test_user_functions_match_built_ins(spark, sf01):
    from pyspark.sql import functions as F
    from larkspur.plans.orders import clean_items
    flat = extensions.udtf_flat_map_job(spark, sf01)
    ranged = features.range_join_job(spark, sf01)
    assert Counter(map(tuple, flat.collect())) == Counter(map(tuple, ranged.select(*flat.columns).collect()))
    folded = {r["user_id"]: r for r in extensions.udaf_fold_job(spark, sf01).collect()}
    items = clean_items(_table(spark, sf01, "order_items"))
    for r in items.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("o"),
                                          F.min("pay_dt").alias("a"), F.max("pay_dt").alias("b")).collect():
        f = folded[r["user_id"]]
        assert (f["n_items"], f["n_orders"], f["first_dt"], f["last_dt"]) == (r["n"], r["o"], str(r["a"]), str(r["b"]))
    scalar = extensions.udf_scalar_job(spark, sf01).collect()
    for r in scalar:
        assert (r["category_path"], r["category_key"]) == extensions.merge_category(r["category_1"], r["category_2"])


def test_classifier_scores_test_users(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector
    scored = features.train_purchase_classifier_job(spark, sf01)
    rows = scored.collect()
    assert len({r["user_id"] for r in rows}) == len(rows)
    for r in rows:
        assert len(r["probability"]) == 2 and abs(sum(r["probability"]) - 1) < 1e-9
        assert r["prediction"] == float(r["probability"][1] > r["probability"][0])
    labels = Counter(r["label"] for r in rows)
    if min(labels.values()) >= 100:
        auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(
            scored.withColumn("raw", array_to_vector("probability")))
        assert auc >= 0.6
