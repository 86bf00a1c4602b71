"""Periodic runs of words against a plain search of every period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from larkspur.llm import periodic_runs
from .rows import ODD_TEXTS, documents, prose


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)  # the smallest period comes first
            i = j + 1
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(pick):
    letters, words = pick.choice([1, 2, 3, 8, 50]), []
    while len(words) < pick.randrange(1, 120):
        words += [pick.randrange(letters) for _ in range(pick.randrange(1, 30))] * pick.choice([1, 1, 2, 3, 5])
        if pick.random() < 0.3:
            words += words[-pick.randrange(1, len(words) + 1):]
    return words


@pytest.mark.parametrize("least", [4, 7, 12, 13])
def test_runs_of_repetitive_texts(least):
    for seed in range(250):
        pick = random.Random(seed)
        texts = [repetitive(pick) for _ in range(pick.randrange(1, 5))] + [[]]
        texts.append(texts[0])
        bounds = np.cumsum([0] + [len(t) for t in texts])
        want = [(s + bounds[i], e + bounds[i], q) for i, t in enumerate(texts) for s, e, q in plain_runs(t, least)]
        found = periodic_runs.word_runs(np.array(sum(texts, []), np.int64), bounds, least)
        assert [tuple(r) for r in found.tolist()] == sorted(want, key=lambda r: (r[0], r[2])), (seed, texts)


def test_one_period_of_every_run_stays(spark, monkeypatch):
    block = prose(1, 40)
    texts = ODD_TEXTS + [f"{prose(2, 9)} {block}\n{block}\t{block} {prose(3, 9)}", "na " * 12, "na " * 11, f"a\x0bb\x0c c\r\n d e " * 6]
    rows = documents(spark, texts, runs="clash", n_words=1)
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(rows.repartition(2)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 12)
        gone = {k for s, e, q in runs for k in range(s + q, e)}
        assert [tuple(r) for r in got[i]["runs"]] == [(s, e - s, q) for s, e, q in runs]
        assert (got[i]["n_words"], got[i]["collapsed"]) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert got[len(ODD_TEXTS) + 1]["collapsed"] == "na"
    assert periodic_runs.collapse_runs(rows.limit(0)).count() == 0
