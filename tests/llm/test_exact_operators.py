"""Operators with one right answer, against brute-force versions over small rows and whole test tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from larkspur.llm import queries, repeat_dedup, simhash_dedup
from larkspur.llm.license_scan import TEMPLATES, find_licenses
from larkspur.llm.decontamination import contaminated_words, remove_contamination
from larkspur.workspace import read_table
from .rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r["doc_id"]: r["text"] for r in read_table(spark, tables, "documents").collect()}


# near duplicates

def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(found[i:i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, radius):
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicate_groups_of_a_table(spark, tables, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = {(i, f"{prints[i]:016x}", g) for i, g in plain_components(prints, 4).items()}
    assert {tuple(r) for r in queries.near_duplicate_groups(spark, tables).collect()} == want


@pytest.mark.parametrize("tile_rows", [5, 4096])
def test_near_duplicate_chains_and_odd_texts(spark, tile_rows):
    base = prose(1, 300).split()
    near = [" ".join(base[:i * 7] + ["changed"] + base[i * 7 + 1:]) for i in range(30)]
    texts = dict(enumerate(ODD_TEXTS + near + [prose(i, 200) for i in range(2, 12)]))
    found = simhash_dedup.simhash_groups(documents(spark, list(texts.values()), text_hash="clash"), radius=6, tile_rows=tile_rows)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == plain_components(prints, 6)


def test_one_document_of_each_group_stays(spark):
    rows = documents(spark, ["same words in here", prose(3, 50), "same words in here"], component_id=7)
    repeated = rows.union(rows.where("doc_id = 1")).union(spark.createDataFrame([(None, "no id", 7)], rows.schema))
    kept = simhash_dedup.keep_one_of_each_group(repeated)
    assert kept.columns == rows.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "1", "None"]
    assert simhash_dedup.keep_one_of_each_group(rows.limit(0)).count() == 0


# benchmark passages

def plain_overlap(text, items, size=10):
    found, hit, named = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(size, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        places = [i for i in range(len(found) - n + 1) if tuple(found[i:i + n]) in windows] if windows else []
        hit.update(k for i in places for k in range(i, i + n))
        named |= {str(item)} if places else set()
    return len(found), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit)


def test_benchmark_overlaps_of_a_table(spark, tables, texts):
    items = [tuple(r) for r in read_table(spark, tables, "benchmark").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_overlaps(spark, tables).collect()}
    assert got == {i: plain_overlap(t, items) for i, t in texts.items()}
    assert any(r[4] for r in got.values())


@pytest.mark.parametrize("index_words", [20, 2_000_000])
def test_benchmark_overlaps_of_odd_rows(spark, index_words):
    passage = prose(5, 25)
    items = [(1, passage), (2, "Short one"), (3, None), (4, "..."), (5, passage), (None, "no id here")]
    texts = ODD_TEXTS + [f"{prose(6, 9)}, {passage.upper()}! {prose(7, 9)}", "a short ONE. short one", passage[:60], "no id here", "short"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contaminated_words(documents(spark, texts, spans=1), benchmark, index_words=index_words)
    got = {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"]) for r in got.collect()}
    for i, text in enumerate(texts):
        n, hit, _, _, _ = plain_overlap(text, items)
        assert got[i][:2] == (n, hit)
    assert got[len(ODD_TEXTS)][2] == ["1", "5"] and got[len(ODD_TEXTS) + 3][2] == []


def test_contamination_is_cut_out(spark):
    passage = prose(8, 12)
    rows = documents(spark, ["Before, it. " + passage + ". After it!", passage, "clean text", None, ""], n_chars=5)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in remove_contamination(rows, benchmark).collect()}
    assert kept == {0: ("Before, it. \n. After it!", 24), 2: ("clean text", 10), 3: (None, None), 4: ("", 0)}
    assert remove_contamination(rows, benchmark.limit(0)).count() == 5


# repeated byte strings

def plain_repeats(texts, length):
    seen = defaultdict(int)
    data = {i: (t or "").encode() for i, t in texts.items()}
    for t in data.values():
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] += 1
    out = {}
    for k, t in data.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[k] = len(t), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()
    return out


def test_repeated_passages_of_a_table(spark, tables, texts):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_passages(spark, tables).collect()}
    assert got == plain_repeats(texts, 400)
    assert any(r[1] for r in got.values())


@pytest.mark.parametrize("group_rows", [3, 20_000])
def test_repeated_strings_around_the_least_length(spark, group_rows):
    shared = prose(9, 60)
    cut = [prose(20 + i, 12) + shared[i * 9:i * 9 + 90 + 3 * i] + prose(50 + i, 12) for i in range(12)]
    chained = [shared[:130] + "|" + prose(70, 9), prose(71, 9) + "|" + shared[40:170] + "|", shared[100:260], shared[100:260]]
    texts = dict(enumerate(ODD_TEXTS + cut + chained + ["é" * 80, "-" + "é" * 80]))
    found = repeat_dedup.remove_repeats(documents(spark, list(texts.values()), kept="clash"), length=100, group_rows=group_rows)
    got = {r["row_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in found.collect()}
    assert got == plain_repeats(texts, 100)


def test_a_very_common_passage_is_spread_over_tasks(spark):
    line = prose(12, 30) + "\n"
    texts = [prose(100 + i, 12) + line * 12 + prose(500 + i, 12) for i in range(160)]
    rows = documents(spark, texts).repartition(8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        found = repeat_dedup.repeated_spans(rows, length=100, group_rows=50).groupBy("repeat", F.spark_partition_id().alias("task")).count()
        in_tasks = found.groupBy("repeat").agg(F.sum("count").alias("all"), F.max("count").alias("most")).orderBy(F.desc("all")).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert in_tasks["all"] >= 160 * 10 and in_tasks["most"] <= in_tasks["all"] / 2
    got = {r["row_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
           for r in repeat_dedup.remove_repeats(rows, length=100, group_rows=50).collect()}
    assert got == plain_repeats(dict(enumerate(texts)), 100)


def test_long_texts_are_cut_into_pieces_without_loss(monkeypatch):
    text = prose(11, 900).encode()
    places, hashes = repeat_dedup.anchor_positions(text, 400)
    monkeypatch.setattr(repeat_dedup, "PIECE_BYTES", 1000)
    again, same = repeat_dedup.anchor_positions(text, 400)
    assert places.tolist() == again.tolist() and hashes.tolist() == same.tolist()


# secrets and licenses

FORMS = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
         ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
# made up for this test: none of these opens anything
SECRETS = ['token = "0123456789abcdef0123456789"', "é\U0001f600 PASSWORD: hunter22, apikey=short", "AKIA" + "Q7" * 9 + " AKIAQ7", "secret=token :abcdefgh",
           "f00dfeed" * 5 + "api_key='zz.yy.xx'", "key Zk3v9QpX7mLw2RtB8nYc5HdF ok", "id 3f2504e0-4f89-11d3-9a0c-0305e82c3301"]


def plain_secrets(text):
    spans = [(m.start(), k, m.end(), name) for k, (name, form, group, least) in enumerate(FORMS)
             for m in form.finditer(text or "") if len(m[group]) >= least]
    listed = ",".join(f"{name}:{a}:{b}" for a, _, b, name in sorted(spans))
    return *(sum(s[1] == k for s in spans) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest(), listed


def plain_licenses(text):
    found, places, labels = words(text), [], set()
    for phrase, label in {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}.items():
        own = phrase.split()
        here = [i for i in range(len(found)) if found[i:i + len(own)] == own]
        places += here
        labels |= {label} if here else set()
    return len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def written(spark, folder, texts):
    documents(spark, texts, lang="xx", source="made up", n_chars=0).write.parquet(f"{folder}/documents.parquet")
    return str(folder), dict(enumerate(texts))


def test_secrets(spark, tables, texts, tmp_path):
    for folder, rows in ((tables, texts), written(spark, tmp_path, ODD_TEXTS + SECRETS)):
        got = {r["doc_id"]: tuple(r)[1:] for r in queries.document_secrets(spark, folder).collect()}
        for i, text in rows.items():
            want = plain_secrets(text)
            assert got[i][:4] == want[:4], text
            assert set(filter(None, want[4].split(","))) <= set(got[i][4].split(","))
    assert got[len(ODD_TEXTS) + 5][4] == "entropy_alnum:4:28" and got[len(ODD_TEXTS) + 6][4] == ""


def test_licenses(spark, tables, texts, tmp_path):
    lines = ["Released UNDER the MIT license, under the mit license.\nCC-BY-NC cc by nc cc by nc", "under the mit licenses", "Apache License, Version 2.0",
             "intro\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation", "ünder the mit license"]
    for folder, rows in ((tables, texts), written(spark, tmp_path, ODD_TEXTS + lines)):
        got = {r["doc_id"]: tuple(r)[1:] for r in queries.document_licenses(spark, folder).collect()}
        for i, text in rows.items():
            assert got[i][:5] == plain_licenses(text), text
            assert set(filter(None, got[i][4].split(","))) <= set(got[i][5].split(","))
    assert got[len(ODD_TEXTS) + 3][5] == "mit" and 0.9 <= got[len(ODD_TEXTS) + 3][6] < 1


def test_short_license_notices(spark, tmp_path):
    notices = {"This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under the GNU Lesser General Public License v2.1": "lgpl",
               "# licensed under the AGPL": "agpl", "Licensed under the BSD 3-Clause License.": "bsd", "Licensed under the Mozilla Public License, version 2.0": "mpl-2",
               "The general public is licensed to fish": ""}
    folder, _ = written(spark, tmp_path, list(notices))
    assert [r["labels"] for r in queries.document_licenses(spark, folder).orderBy("doc_id").collect()] == list(notices.values())


def test_wrapped_license_notices(spark, tmp_path):
    texts = ["/*\n * Copyright. Permission is hereby granted, free of charge, to any person obtaining a copy\n *\n * of this software and associated documentation files",
             "# This program is free software: you can redistribute it\n# and/or modify it under the terms of the\n# GNU General\n# Public License as published",
             "Licensed under the MIT License.\nLicensed under the MIT License.", "Permission is hereby granted, free of charge,\n" + "to any other word\n" * 30]
    folder, _ = written(spark, tmp_path, texts)
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet")).orderBy("doc_id").collect()
    assert [[(b["label"], b["block"]) for b in r["blocks"]] for r in found] == [[("mit", 1)], [("gpl", 0)], [("mit", 0), ("mit", 1)], []]


def plain_pairs(text):
    """Every block and template that share 90 % of the template's words."""
    lines = [(i, found) for i, line in enumerate((text or "").split("\n")) if (found := words(line))]
    for k, (i, line) in enumerate(lines):
        after = [w for _, found in lines[k + 1:] for w in found]
        for t, (_, notice, *_) in enumerate(TEMPLATES):
            wanted = set(words(notice))
            common = len(wanted & set(line + after[:len(words(notice))]))
            if 10 * common >= 9 * len(wanted):
                yield t, i, round(common / len(wanted), 9)


def test_every_block_that_reaches_the_threshold_is_paired(spark, tables, texts, tmp_path):
    reordered = "Licensed under a Creative Commons License: this work is International, 4.0, Attribution"
    lines = [reordered, "Copyright\nLicensed under the License of MIT", "an intro\nLicensed under the MIT License.\nMore", "Licensed under the GNU Lesser General Public License"]
    for folder, rows in ((tables, texts), written(spark, tmp_path, ODD_TEXTS + lines)):
        found = find_licenses(read_table(spark, folder, "documents")).collect()
        got = {r["doc_id"]: sorted((p["template"], p["block"], round(p["share"], 9)) for p in r["pairs"]) for r in found}
        assert got == {i: sorted(plain_pairs(text)) for i, text in rows.items()}
    assert all(got[len(ODD_TEXTS) + i] for i in range(len(lines)))
