"""Customer segments and grouped service errors, which no SQL statement expresses."""

from __future__ import annotations

import base64
import gzip
import json
import os
import re

import numpy as np
import pytest

from larkspur.operators.logs import service_errors


def _check_segments(rows):
    x = np.log1p(np.maximum(np.array([[r["recency"], r["order_cnt"], r["revenue"]] for r in rows], float), 0))
    sd = x.std(axis=0)
    x = np.where(sd > 1e-9, (x - x.mean(axis=0)) / np.where(sd > 1e-9, sd, 1), 0)
    own = np.array([r["segment"] for r in rows])
    names = sorted(set(own.tolist()))
    assert names == list(range(1, min(5, len(np.unique(x, axis=0))) + 1))
    means = np.stack([x[own == s].mean(axis=0) for s in names])
    distance = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    to_own = distance[np.arange(len(x)), own - 1]
    assert (to_own <= distance.min(axis=1) + 1e-9).mean() >= 0.99
    revenue = [np.mean([r["revenue"] for r in rows if r["segment"] == s]) for s in names]
    assert revenue == sorted(revenue, reverse=True)
    if len(rows) >= 100:
        assert to_own.sum() <= 0.4 * (x ** 2).sum()


def test_errors_are_grouped_by_service_and_pattern(spark):
    def record(offset, *entries, log_type="1"):
        payload = base64.b64encode(gzip.compress("#;#".join(entries).encode())).decode()
        return offset, json.dumps({"message": f"7#;#{log_type}#;#{payload}"})

    # made-up trace entries: fields named by their first digit, 0 the level, 7 the service, 9 the message
    rows = [record(1, "05#,#7pay#,#9timeout after 30 ms", "06#,#7pay#,#9timeout after 1200 ms", "03#,#7pay#,#9fine"),
            record(4, "05#,#7pay#,#9timeout after 7 ms#,#9no  Route 12a3", "05#,#9lost", "7pay#,#9timeout after 1 ms"),
            record(5, "06#,#7pay#,#9timeout after 5 ms"), record(6, "05#,#7pay#,#9timeout after 5 ms", log_type="44"), (7, "no json")]
    got = {tuple(r) for r in service_errors(spark.createDataFrame(rows, "offset long, value string")).collect()}
    assert got == {("pay", "timeout after <n> ms", 3, 2, 2, 1, 5), ("pay", "no  Route <n>a<n>", 1, 0, 1, 4, 4), (None, "lost", 1, 0, 1, 4, 4)}


def test_error_groups_of_a_table_hold_every_error_line(spark, sf01):
    from larkspur.operators.logs import decode_trace_logs
    records = spark.read.parquet(os.path.join(sf01, "trace_records.parquet"))
    lines = [line for r in decode_trace_logs(records).where("_ok").select("text").collect() for line in r["text"].split("\n")[1:]]
    n = sum(r["n_entries"] for r in service_errors(records).collect())
    assert n == sum(bool(re.search(r"^.{23,24}\[(ERROR|FATAL)\]", line)) for line in lines) > 0
