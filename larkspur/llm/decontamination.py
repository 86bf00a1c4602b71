"""Finding and removing benchmark passages in training text.

Benchmark items are cut into windows of consecutive words. The windows form a hash table that
every task gets; document words are looked up in the table's vocabulary, and wherever enough known words stand in
a row, the hash of that window is searched and the hit verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

INDEX_WORDS = 2_000_000
_WORD = rb"[0-9a-z\x80-\xff]+"
_TO_WORDS = bytes(c if re.match(_WORD, bytes([c])) else 32 for c in bytes(range(256)).lower())
_CHUNK = 1 << 16


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters (A-Z lower-cased) and non-ASCII characters."""
    return (text or b"").translate(_TO_WORDS).split()


@dataclass(frozen=True)
class _Windows:
    """All windows of one length: word numbers by row, rows in the order of their hashes, and the items of each."""
    factors: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    items: list[list]


class WindowIndex:
    """A hash table of the windows of some benchmark items. An item shorter than a window is one window itself."""

    def __init__(self, items: list[tuple], window: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple, set]] = {}
        for item, text in items:
            numbers = tuple(self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text))
            size = min(window, len(numbers))
            for i in range(len(numbers) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(numbers[i:i + size], set()).add(item)
        self.tables = {size: self._table(windows, size) for size, windows in found.items()}

    @staticmethod
    def _table(windows: dict[tuple, set], size: int) -> _Windows:
        words, random = np.array(list(windows), np.int64).reshape(-1, size), np.random.default_rng(1)
        while True:
            factors = random.integers(1, 1 << 62, size, dtype=np.int64) | 1
            hashes = words @ factors
            if len(np.unique(hashes)) == len(hashes):  # else two windows share a hash; draw again
                break
        order, items = np.argsort(hashes), list(windows.values())
        return _Windows(factors, hashes[order], words[order], [sorted(i for i in items[k] if i is not None) for k in order])

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans of words that lie in some window's occurrence, and the ids of the items that have those windows."""
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        known = np.r_[0, np.cumsum(numbers >= 0)]
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        for size, table in self.tables.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size) if len(words) >= size else ()
            for a in range(0, len(starts), _CHUNK):
                at = starts[a:a + _CHUNK]
                windows = numbers[at[:, None] + np.arange(size)]
                row = np.minimum(np.searchsorted(table.hashes, windows @ table.factors), len(table.hashes) - 1)
                same = (table.words[row] == windows).all(axis=1)
                hit[at[same]] += 1
                np.subtract.at(hit, at[same] + size, 1)
                for k in np.unique(row[same]):
                    items.update(table.items[k])
        edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(hit) > 0, 0]))
        return list(zip(edges[::2].tolist(), edges[1::2].tolist())), items

    def clean(self, text: bytes) -> bytes:
        """The text without its hit spans; each leaves a line break. Repeated until nothing is found."""
        while spans := self.find(words_of(text))[0]:
            places = [m.span() for m in re.finditer(_WORD, text.lower())]
            edges = [0, *(x for a, b in spans for x in (places[a][0], places[b - 1][1])), len(text)]
            text = b"\n".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        return text


def _indexes(benchmark: DataFrame, window: int, index_words: int, id_col: str, text_col: str) -> Iterator[WindowIndex]:
    """The benchmark's index, in as many slices as keep each below ``index_words`` words."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // (2 * index_words) + 1  # a word and its gap take two bytes at least
    for k in range(slices):
        part = items if slices == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k)
        yield WindowIndex([tuple(row) for row in part.toLocalIterator()], window)


def contaminated_words(documents: DataFrame, benchmark: DataFrame, window: int = 10, index_words: int = INDEX_WORDS,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``(doc_id, n_words, spans, items)``, one row per input row.

    ``spans`` are the runs of words (start, end exclusive) inside any occurrence of a window, and ``items`` the distinct ids of
    the benchmark items whose windows occur, as sorted strings. Null texts have no words; items without an id mark words
    but aren't listed. A benchmark of more than ``index_words`` words is sent to the tasks and
    scanned in slices of that size.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.selectExpr("doc_id", "text", "0L as n_words", "cast(array() as array<struct<start:bigint,end:bigint>>) as spans",
                           "cast(array() as array<string>) as items")
    for index in _indexes(benchmark, window, index_words, item_col, text_col):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, items = [], [], []
                for text, earlier, known in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4))):
                    words = words_of(text)
                    hit, found = shared.value.find(words)
                    counts.append(len(words))
                    spans.append(_union([*((s["start"], s["end"]) for s in earlier), *hit]))
                    items.append(sorted({*known, *map(str, found)}))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                     pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], span),
                     pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "spans", "items"])

        rows = rows.mapInArrow(run, f"doc_id {id_type}, text binary, n_words long, "
                                    "spans array<struct<start:long,end:long>>, items array<string>")
    return rows.drop("text")


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, index_words: int = INDEX_WORDS,
                         text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``documents`` with every benchmark passage cut out of ``text``; documents of which no word is left are dropped.

    All columns and all documents without a passage stay as they are, those with null or empty text too. ``n_chars``, where
    there is such a column, follows the text.
    """
    schema, position = documents.schema, documents.columns.index(text_col)
    out = documents
    for index in _indexes(benchmark, window, index_words, item_col, text_col):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column(position)
                before = [t if t is None else t.encode() for t in column.to_pylist()]
                after = [t if t is None else shared.value.clean(t) for t in before]
                texts = pa.array([t if t is None else t.decode() for t in after], column.type)
                kept = pa.array([a == b or bool(words_of(b)) for a, b in zip(before, after)], pa.bool_())
                yield batch.set_column(position, batch.schema.field(position), texts).filter(kept)

        out = out.mapInArrow(run, schema)
    return out.withColumn("n_chars", F.char_length(text_col).cast(schema["n_chars"].dataType)) if "n_chars" in out.columns else out
