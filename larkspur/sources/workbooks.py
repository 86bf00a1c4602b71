"""Spreadsheet workbooks: the first sheet of each XLSX file as rows.

Each workbook is parsed in one task by a pandas function over ``binaryFile`` rows, with the
standard library's ``zipfile`` and an incremental XML parser, so no spreadsheet library is
needed. Shared strings are resolved, cells whose number format contains ``yy`` are rendered as
date-times, gaps are null and row 1 fixes the width.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
# Built-in number formats that show dates or times.
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)

ROW_SCHEMA = T.StructType([T.StructField("workbook", T.StringType()), T.StructField("row_no", T.LongType()),
                           T.StructField("cells", T.ArrayType(T.StringType()))])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = first.get(f"{_REL_NS}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in st.iter(f"{_NS}numFmt")}
    out = set()
    xfs = st.find(f"{_NS}cellXfs")
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _BUILTIN_DATE_FORMATS or "yy" in custom.get(fid, "").lower():
            out.add(i)
    return out


def first_sheet_rows(name: str, content: bytes) -> list[tuple[str, int, list]]:
    """(workbook, row_no, cells) for every row of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS}si")]
    dates = _date_styles(z)
    rows, width = [], None
    with z.open(_first_sheet_path(z)) as sheet:
        for _, el in ET.iterparse(sheet):
            if el.tag != f"{_NS}row":
                continue
            values = {}
            for c in el.iter(f"{_NS}c"):
                idx = _column_index(c.get("r"))
                kind, style = c.get("t"), int(c.get("s", "0"))
                v = c.find(f"{_NS}v")
                if kind == "s" and v is not None:
                    values[idx] = shared[int(v.text)]
                elif kind == "inlineStr":
                    values[idx] = _text(c)
                elif v is not None and v.text is not None:
                    if style in dates:
                        values[idx] = (_EPOCH + dt.timedelta(days=float(v.text))).isoformat(sep=" ")
                    else:
                        values[idx] = v.text
            if width is None:
                width = (max(values) + 1) if values else 0
            rows.append((name, int(el.get("r")), [values.get(i) for i in range(width)]))
            el.clear()
    return rows


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = first_sheet_rows(path.rsplit("/", 1)[-1], content)
            yield pd.DataFrame(rows, columns=["workbook", "row_no", "cells"])


def read_first_sheets(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``, one workbook per task."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    n = max(1, files.select("path").count())
    spread = files.repartitionByRange(n, "path")
    return spread.mapInPandas(_parse_batches, ROW_SCHEMA)


def widen(rows: DataFrame, width: int, prefix: str = "c") -> DataFrame:
    """``cells`` as columns ``c1`` to ``c<width>``."""
    return rows.select("workbook", "row_no", *[F.try_element_at("cells", F.lit(i + 1)).alias(f"{prefix}{i + 1}")
                                               for i in range(width)])
