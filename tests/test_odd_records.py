"""Single odd records: codes out of range, line breaks inside words, far-off dates, paths and old feeds."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from larkspur.functions import dates, formulas
from larkspur.operators.logs import decode_trace_logs, parse_reading_lines, tokenize
from larkspur.operators.warehouse import merge_dimension
from larkspur.plans.facts import land_inventory_facts
from larkspur.sources.files import read_numbered_lines
from larkspur.sources.xml import read_xml_attributes
from larkspur.streaming.ordered import stream_keyed_runs_job


def test_a_line_break_is_a_last_word(spark):
    row = spark.createDataFrame([("foo bar \n",)], "t string").select(tokenize(F.col("t")).alias("w")).first()
    assert row["w"] == ["foo", "bar", "\n"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_dates_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = [f"s|INFO|readingTime={ms}&userId=1&logTime=5|r" for ms in (1472716800000, 1472745600000, -1, 9223372036854775807)]
        frame = spark.createDataFrame([(x.replace("s|INFO|", "s|INFO|", 1),) for x in lines], "line string")
        got = [(r["dt"], r["_ok"]) for r in parse_reading_lines(frame).collect()]
        millis = spark.createDataFrame([(dt.date(2016, 9, 1),)], "d date").select(dates.epoch_millis_of_day(F.col("d"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(dt.date(2016, 9, 1), True), (dt.date(2016, 9, 2), True), (dt.date(1970, 1, 1), True), (None, False)]
    assert millis == 1472688000000


def test_trace_codes_out_of_range(spark):
    def record(log_type, body):
        payload = base64.b64encode(gzip.compress(body.encode())).decode()
        return json.dumps({"message": f"T00001#;#{log_type}#;#{payload}"}),
    rows = [record(*r) for r in ((0, "9x"), (-1, "9x"), (10, "9x"), (1, "00#,#9first#,#9last"), (9, "06#,#9x"))]
    got = [(r["_ok"], r["text"]) for r in decode_trace_logs(spark.createDataFrame(rows, "value string")).collect()]
    assert [ok for ok, _ in got] == [False, False, False, True, True]
    assert "[DEBUG]" in got[3][1] and got[3][1].endswith("last") and "[FATAL]" in got[4][1]


def test_lines_keep_carriage_returns(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\rstill one\ntwo\r\n")
    assert [r["line"] for r in read_numbered_lines(spark, str(tmp_path)).orderBy("line_no").collect()] == ["one\rstill one", "two\r"]


def test_xml_elements_need_the_whole_path(spark, tmp_path):
    (tmp_path / "a.xml").write_text('<top><set><cell id="1"/><cell id="2"/></set><other><cell id="3"/></other><set><cell/></set></top>')
    got = read_xml_attributes(spark, str(tmp_path), "top/set/cell", ["id"]).collect()
    assert [r["id"] for r in got] == ["1", "2", None]


def test_least_common_multiple_of_large_numbers(spark):
    row = spark.createDataFrame([(2594073385365405732, 36)], "a long, b long").select(formulas.lcm("a", "b")).first()
    assert row[0] == 2594073385365405732


def test_inventory_keeps_blank_warehouses(spark):
    day = dt.date(2016, 1, 1)
    stock = spark.createDataFrame([(day, w, "b", 1) for w in ("", "NULL", "w", None)], "snapshot_dt date, warehouse_id string, barcode string, stock int")
    assert land_inventory_facts(stock)[0].count() == 3


def test_an_older_feed_changes_nothing(spark):
    def feed(day, name):
        return spark.createDataFrame([("b1", dt.date(2016, 1, day), name)], "barcode string, day date, name string")
    empty = spark.createDataFrame([], "dw_id long, dw_src_id string, first_dt date, latest_dt date, name string")
    stamps = {"first_dt": ("day", "first"), "latest_dt": ("day", "latest")}
    now = empty
    for source in (feed(1, "old"), feed(9, "new"), feed(1, "old")):
        merged = merge_dimension(now, source, "barcode", ["name"], stamps, ["day", "barcode"])
        now = spark.createDataFrame(merged.collect(), empty.schema)
    assert [tuple(r) for r in now.collect()] == [(1, "b1", dt.date(2016, 1, 1), dt.date(2016, 1, 9), "new")]


def test_ordered_streams_follow_seq_whatever_the_file_times(spark, tmp_path):
    import os
    rows = [(i, dt.datetime(2016, 9, 1), "k", i // 4, 1) for i in range(12)]
    folder = tmp_path / "sequenced_feeds.parquet"
    for n in range(3):
        part = spark.createDataFrame(rows[n * 5:n * 5 + 5], "seq long, ts timestamp, k string, v long, amount long")
        part.coalesce(1).write.mode("append").parquet(str(folder))
        for file in folder.glob("part-*.parquet"):
            os.utime(file, (10_000 + 1000 * n, 10_000 - 1000 * n) if file.stat().st_mtime > 20_000 else (file.stat().st_atime, file.stat().st_mtime))
    got = sorted((r["first_seq"], r["v"], r["n_rows"]) for r in stream_keyed_runs_job(spark, str(tmp_path)).collect())
    assert got == [(0, 0, 4), (4, 1, 4), (8, 2, 4)]
