"""Streams fed in several micro-batches and restarted midway equal their batch twins."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute_force import plain_merge
from larkspur.operators import changes
from larkspur.operators.ordering import keyed_runs
from larkspur.plans.changes import MEMBER_COLUMNS
from larkspur.sources.keyvalue import TableKeyValueStore
from larkspur.streaming import aligned, counts, ordered
from larkspur.streaming.common import InOrder, VersionedTable, folder_stream, table_stream
from larkspur.streaming.replica import Replica, replica_table


def _split_into_files(df, folder, order, parts, prefix="part"):
    """Write ``df`` as ``parts`` Parquet folders in ``order`` ranges, one after another."""
    rows = df.orderBy(order).collect()
    step = max(1, len(rows) // parts + 1)
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), step):
        chunk = df.sparkSession.createDataFrame(rows[i:i + step], df.schema)
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{prefix}-{i:08d}"))


def _stage(spark, df, order, parts=4):
    root = tempfile.mkdtemp(prefix="larkspur-stream-")
    src = os.path.join(root, "src")
    _split_into_files(df, src, order, parts)
    return root, src


def _stream(spark, src, schema, max_files=1):
    return folder_stream(spark, src + "/*", schema, None, max_files)


def test_keyed_runs_over_batches_and_restart(spark, sf01):
    feeds = spark.read.parquet(os.path.join(sf01, "sequenced_feeds.parquet")).select("seq", "k", "v", "amount")
    root, src = _stage(spark, feeds.where("seq < 500 or seq between 1000 and 1599"), "seq")
    state = VersionedTable(spark, os.path.join(root, "state"), ordered.RUN_SCHEMA)
    closed = VersionedTable(spark, os.path.join(root, "closed"), ordered.RUN_SCHEMA)
    ckpt = os.path.join(root, "ckpt")
    waiting = InOrder(spark, os.path.join(root, "waiting"), ordered.FEED_SCHEMA)
    ordered.run_keyed_runs(_stream(spark, src, feeds.schema), state, closed, waiting, ckpt)
    # Files with earlier rows land late, and the stream restarts from its checkpoint.
    _split_into_files(feeds.where("seq between 500 and 999 or seq >= 1600"), src, "seq", 2, "late")
    ordered.run_keyed_runs(_stream(spark, src, feeds.schema), state, closed, waiting, ckpt)
    got = Counter(tuple(r) for r in ordered.flushed_runs(state, closed, waiting).select("k", "first_seq", "v", "last_seq", "n_rows", "amount").collect())
    want = Counter(tuple(r) for r in keyed_runs(feeds, "k", "seq", "v", "amount").select(
        "k", "first_seq", "v", "last_seq", "n_rows", "amount").collect())
    assert got == want


def test_word_counts_over_batches_and_restart(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text")
    root, src = _stage(spark, docs.where("doc_id < 500"), "doc_id", 3)
    store = TableKeyValueStore(spark, os.path.join(root, "store"))
    ckpt = os.path.join(root, "ckpt")
    counts.run_word_count([_stream(spark, src, docs.schema)], store, ckpt)
    _split_into_files(docs.where("doc_id >= 500"), src, "doc_id", 2, "late")
    counts.run_word_count([_stream(spark, src, docs.schema)], store, ckpt)
    got = {r["word"]: r["count"] for r in counts.read_word_counts(store).collect()}
    batch = counts.stream_words(docs).groupBy("word").count()
    assert got == {r["word"]: r["count"] for r in batch.collect()}


def test_replica_over_batches_and_restart_equals_batch_replay(spark, sf01):
    events = spark.read.parquet(os.path.join(sf01, "change_events.parquet"))
    snapshot = spark.read.parquet(os.path.join(sf01, "member_snapshot.parquet")).select(*MEMBER_COLUMNS)
    middle = events.approxQuantile("seq", [0.6], 0)[0]
    root, src = _stage(spark, events.where(F.col("seq") <= middle), "seq", 3)
    for rows in (events.where(F.col("seq") <= middle), events):
        if rows is events:
            _split_into_files(events.where(F.col("seq") > middle), src, "seq", 2, "later")
        replica = Replica(spark, os.path.join(root, "replica"))  # a new one each time, as after a restart
        replica.follow(_stream(spark, src, events.schema), snapshot, "shop", "member")
        final = changes.apply_changes(snapshot, changes.resolve_change_tables(rows, table_name="member", db_name="shop"), MEMBER_COLUMNS)
        want = Counter(tuple(r) for r in changes.replica_rows(final, MEMBER_COLUMNS).collect())
        assert Counter(tuple(r) for r in replica_table(replica.images(), MEMBER_COLUMNS).collect()) == want
    touched = changes.change_ops(changes.resolve_change_tables(events, table_name="member", db_name="shop")).select("image").distinct().count()
    assert replica.effects.read(replica.effects.versions()[-1]).count() < touched  # a step stores what it changed, not the table


def _released(frame):
    return Counter((r["release_seq"], r["v"], tuple(tuple(s) for s in r["sources"])) for r in frame.collect())


@pytest.mark.parametrize("width", [7, 64, 1 << 20])
def test_aligned_merge_in_ranges_equals_one_pass(spark, width):
    for seed in range(3):
        pick, reach = random.Random(seed), [0] * 4
        rows = []
        for seq in range(400):
            k = pick.choice([0, 0, 0, 1, 1, 2, 3]) if seq < 200 or seed else pick.randrange(3)  # with seed 0, one source falls silent
            reach[k] += pick.choice([0, 0, 0, 1, 2]) + max(0, max(reach) - reach[k] - 20)
            rows.append((f"feed-{k}", seq, max(0, reach[k] - pick.choice([0] * 20 + [3, 9])), pick.choice([None, seq])))
        frame = spark.createDataFrame(rows, aligned.FEED_SCHEMA)
        state, found = spark.createDataFrame([], aligned.PENDING_SCHEMA), Counter()
        for low, high in ((0, 150), (150, 150), (150, 400)):
            released, state = aligned.merge_step(state, frame.where(F.col("seq").between(low, high - 1)), 4, width)
            found += _released(released)
            state = state.checkpoint()
        assert found == plain_merge(rows, 4)


def test_aligned_merge_over_batches_and_restart(spark, sf01):
    feeds = spark.read.parquet(os.path.join(sf01, "sequenced_feeds.parquet")).select("seq", "ts", "k", "v", "amount")
    root, src = _stage(spark, feeds.where("seq < 700 or seq >= 1400"), "seq", 3)
    state = VersionedTable(spark, os.path.join(root, "state"), aligned.PENDING_SCHEMA)
    released = VersionedTable(spark, os.path.join(root, "out"), aligned.RELEASE_SCHEMA)
    waiting = InOrder(spark, os.path.join(root, "waiting"), aligned.FEED_SCHEMA)
    want = plain_merge([tuple(r) for r in feeds.select("k", "seq", "v", "amount").collect()], 8)

    def run():
        aligned.run_aligned_merge(_stream(spark, src, feeds.schema), state, released, waiting, os.path.join(root, "ckpt"), 8, 500)
        return _released(released.read_all())

    assert run() == Counter({r: n for r, n in want.items() if r[0] < 700})  # later rows wait for the missing ones
    _split_into_files(feeds.where("seq >= 700 and seq < 1400"), src, "seq", 2, "late")
    assert run() == want == _released(aligned.all_released(state, released, waiting, 8))


def test_small_files_share_a_micro_batch(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/reading_logs.parquet").repartition(12).write.parquet(f"{tmp_path}/reading_logs.parquet")
    store = TableKeyValueStore(spark, f"{tmp_path}/store")
    counts.run_daily_reading_time(table_stream(spark, str(tmp_path), "reading_logs"), store, f"{tmp_path}/checkpoint")
    assert len([f for f in os.listdir(f"{tmp_path}/store") if f.startswith("version=")]) == 1
    assert store.read().count() > 0
