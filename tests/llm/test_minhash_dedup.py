"""MinHash groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import re

import numpy as np
import pytest

from larkspur.llm import minhash_dedup, queries
from larkspur.workspace import read_table
from .rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_groups(texts, size=2):
    """(n_shingles, component) by id; sets are compared through an index of who holds a shingle."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    group, holders = {i: i for i in texts}, {}
    for i in sorted(sets):
        shared = {}
        for shingle in sets[i]:
            for other in holders.setdefault(shingle, []):
                shared[other] = shared.get(other, 0) + 1
            holders[shingle].append(i)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[other]) - n) and group[i] != group[other]:
                low, high = sorted((group[i], group[other]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_of_a_table(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        texts = {r["doc_id"]: r["text"] for r in read_table(spark, f"{data_root}/{folder}", "documents").collect()}
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.similar_document_groups(spark, f"{data_root}/{folder}").collect()}
        assert got == plain_groups(texts)
        assert any(i != g for i, (_, g) in got.items())


@pytest.mark.parametrize("tile_rows", [8, 2048])
def test_chains_copies_and_odd_texts(spark, tile_rows):
    base = prose(1, 120).split()
    chain = [" ".join(base[:60] + [f"changed{k}" for k in range(i * 4)] + base[60 + i * 4:]) for i in range(12)]
    edge = [" ".join(f"w{k}" for k in range(n)) for n in (9, 10, 11, 13, 14)]
    texts = dict(enumerate(ODD_TEXTS + chain + edge + ["one", "ONE", "one two"] + [base_text.upper() for base_text in chain[:3]] * 4 + [prose(i, 80) for i in range(2, 9)]))
    rows = documents(spark, list(texts.values()), component="clash", n_shingles=1)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash_dedup.minhash_groups(rows, tile_rows=tile_rows).collect()}
    assert got == plain_groups(texts)


def test_missing_and_repeated_ids(spark):
    rows = documents(spark, ["same words in here", "other words of this text", "same words in here"])
    rows = rows.union(rows.where("doc_id = 2")).union(spark.createDataFrame([(None, "same words in here"), (None, "no id"), (None, "")], rows.schema))
    got = sorted(tuple(r) for r in minhash_dedup.minhash_groups(rows.where("doc_id is not null")).collect())
    assert got == [(0, 3, 0), (1, 4, 1), (2, 3, 0), (2, 3, 0)]
    assert [r["component_id"] for r in minhash_dedup.minhash_groups(rows).where("doc_id is null").orderBy("n_shingles").collect()] == [None, None, 0]
    assert minhash_dedup.minhash_groups(rows.limit(0)).count() == 0


def test_similar_sets_agree_on_enough_coordinates():
    pick = np.random.default_rng(5)
    for size in (4, 40, 400):
        joint = pick.integers(0, 1 << 63, (3000, size + size // 4), dtype=np.uint64)
        bounds = np.arange(len(joint) + 1)
        a, b = (minhash_dedup.signatures(part.ravel(), bounds * part.shape[1]) for part in (np.ascontiguousarray(joint[:, :size]), joint))
        assert (a == b).sum(axis=1).min() >= minhash_dedup.MATCHES
