"""MinHash near-duplicates: documents that share most of their word shingles.

Every distinct shingle set gets a signature of ``COORDINATES`` minima. Sets that are similar enough agree on at least
``MATCHES`` of them. Each set is posted under its rarest coordinate values only: two sets that agree
on that many coordinates can't miss each other there, whatever the order, and common values stay out of the lists.
In a list, members whose signatures agree often enough are joined to groups, and members that are already joined are
skipped. Then every link is confirmed on the full sets of its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from larkspur.llm.components import connected_components
from larkspur.llm.word_arrays import slices, spread, text_bytes, words_of
from larkspur.workspace import checkpoint_root

COORDINATES = 32
MATCHES = 13            # sets with 80 % in common agree less often in one of a million cases
LEAST_SHARE = 80        # per cent of the joint shingles
TILE_ROWS = 2048
_BUCKETS = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as sorted hashes, end to end, and the bounds of each text's set.

    ASCII letters are lower-cased and words are what ASCII white space separates. A text of fewer words is one shingle;
    a text without words has none.
    """
    words, bounds = words_of(pc.ascii_lower(pc.fill_null(texts, "")))
    named = words.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in named.dictionary.cast(pa.large_binary()).to_pylist()], np.uint64)
    hashes = hashes[named.indices.to_numpy()] if len(hashes) else hashes
    n_words = np.diff(bounds)
    at, text = spread(bounds[:-1], bounds[:-1] + np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1)))
    shingles = np.zeros(len(at), np.uint64)
    for i in range(shingle_words):
        inside = at + i < bounds[text + 1]
        mixed = (shingles[inside] ^ hashes[at[inside] + i]) * _MIX
        shingles[inside] = mixed ^ (mixed >> np.uint64(32))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])][:len(text)]
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of minima per set; sets must not be empty."""
    out = np.empty((len(bounds) - 1, COORDINATES), np.uint32)
    for i, factor in enumerate(_FACTORS if len(out) else ()):
        out[:, i] = np.minimum.reduceat(shingles * factor, bounds[:-1]) >> np.uint64(32)
    return out


def _fixed(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as one binary value per row."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32)), pa.py_buffer(rows)])


def _rows_of(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, signature)``, one row per input row; both last ones are null for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(text_bytes(batch.column(1))):
                yield described(batch.slice(start, end - start))

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = shingle_sets(batch.column(1), shingle_words)
        sizes, raw = np.diff(bounds), shingles.tobytes()
        keys = [xxhash.xxh3_128_digest(raw[8 * a:8 * b]) if b > a else None for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        rows = _fixed(signatures(shingles, np.r_[bounds[:-1][sizes > 0], bounds[-1]]))
        rows = rows.take(pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(keys, pa.binary()), rows],
                                          ["doc_id", "n_shingles", "set_key", "signature"])

    return documents.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key binary, signature binary")


def _elements(signature: np.ndarray) -> np.ndarray:
    """Coordinate and value as one mixed number."""
    return (signature.astype(np.uint64) + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) + np.uint64(1)) * _MIX


def _value_counts(sets: DataFrame) -> np.ndarray:
    """How often values occur, in ``_BUCKETS`` buckets by their hash; a table of fixed size for any input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            found = _elements(_rows_of(batch.column(0), np.uint32, COORDINATES))
            counts += np.bincount((found >> np.uint64(46)).astype(np.int64).ravel(), minlength=_BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "count"])

    found = sets.select("signature").mapInArrow(run, "bucket long, count long").groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(_BUCKETS, np.int64)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return counts


def _postings(sets: DataFrame) -> DataFrame:
    """``(value, first_id, n_shingles, marks)``: every set under its rarest values, with one byte of each coordinate."""
    counts = sets.sparkSession.sparkContext.broadcast(_value_counts(sets))
    posted = COORDINATES - MATCHES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = _rows_of(batch.column(2), np.uint32, COORDINATES)
            found = _elements(signature)
            often = np.minimum(counts.value[found >> np.uint64(46)], (1 << 32) - 1).astype(np.uint64)
            rarest = np.argpartition((often << np.uint64(32)) | (found >> np.uint64(32)), posted - 1, axis=1)[:, :posted]
            row = pa.array(np.repeat(np.arange(len(signature)), posted))
            marks = _fixed(signature.astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.take_along_axis(found, rarest, axis=1).ravel().view(np.int64)), batch.column(0).take(row), batch.column(1).take(row), marks.take(row)],
                ["value", "first_id", "n_shingles", "marks"])

    id_type = sets.schema["first_id"].dataType.simpleString()
    return sets.select("first_id", "n_shingles", "signature").mapInArrow(run, f"value long, first_id {id_type}, n_shingles long, marks binary")


def _linked_in_cells(rows: DataFrame, key: str, tile_rows: int, links: Callable) -> DataFrame:
    """Links ``(first_id, near_id)`` that ``links(columns, bounds)`` finds among rows of equal ``key``.

    Keys with more than ``tile_rows`` rows are dealt into tiles, and every two tiles meet in a cell of their own, so no task
    holds more than two tiles of a key at once. ``links`` gets whole cells, end to end.
    """
    crowded = rows.groupBy(key).count().where(F.col("count") > tile_rows).select(
        F.col(key).alias("crowded"), F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
    tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("first_id", F.lit(5)), tiles).cast("int")
    cells = (rows.join(crowded, F.col(key) == F.col("crowded"), "left").withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select(F.xxhash64(key, F.least(tile, "other"), F.greatest(tile, "other")).alias("cell"), *(c for c in rows.columns if c != key)))
    id_type = rows.schema["first_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            cell = table.column(0).to_numpy()
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on in the next batch
            yield from found(table.slice(0, whole), cell[:whole])
            rest = table.slice(whole)
        if rest is not None:
            yield from found(rest, rest.column(0).to_numpy())

    def found(table: pa.Table, cell: np.ndarray) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True]) if len(cell) else np.zeros(1, np.int64)
        shared = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
        if shared.any():
            table, sizes = table.filter(pa.array(shared)).combine_chunks(), np.diff(bounds)
            columns = [c.chunk(0) for c in table.columns]
            a, b = links(columns[1:], np.r_[0, np.cumsum(sizes[sizes > 1])])
            ids = columns[1]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["first_id", "near_id"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, f"first_id {id_type}, near_id {id_type}")


def _spanning(members: np.ndarray, sizes: np.ndarray, near: Callable) -> Iterator[tuple[int, int]]:
    """Links that join all members which ``near(one, others)`` connects; members once reached aren't compared again."""
    left = members[np.argsort(sizes[members], kind="stable")]
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            low, high = np.searchsorted(sizes[left] * 100, [sizes[one] * LEAST_SHARE, sizes[one] * 10000 // LEAST_SHARE + 1])
            if low == high:
                continue
            met = np.flatnonzero(near(one, left[low:high])) + low
            yield from ((one, other) for other in left[met])
            reached += left[met].tolist()
            left = np.delete(left, met)


def _pairs(links: list[tuple[int, int]]) -> np.ndarray:
    return np.array(links, np.int64).reshape(-1, 2).T


def _signature_links(columns: list[pa.Array], bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between members of a list whose signatures agree on ``MATCHES`` coordinates or more."""
    sizes, marks = columns[1].to_numpy(), _rows_of(columns[2], np.uint8, COORDINATES)
    first = np.repeat(bounds[:-1], np.diff(bounds))
    small, large = np.minimum(sizes, sizes[first]), np.maximum(sizes, sizes[first])
    near = ((marks == marks[first]).sum(axis=1) >= MATCHES) & (small * 100 >= large * LEAST_SHARE)
    rest = np.add.reduceat(~near, bounds[:-1])
    near[bounds[:-1]] = False
    links = [link for i in np.flatnonzero((rest > 0) & (np.diff(bounds) > 2)) for link in _spanning(
        np.arange(bounds[i], bounds[i + 1]), sizes, lambda one, others: (marks[others] == marks[one]).sum(axis=1) >= MATCHES)]
    more = _pairs(links)
    return np.r_[first[near], more[0]], np.r_[np.flatnonzero(near), more[1]]


def _set_links(shingle_words: int) -> Callable:
    """A search for links between texts of a group that have ``LEAST_SHARE`` per cent of their joint shingles in common."""
    def links(columns: list[pa.Array], bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for first, last in slices(np.add.reduceat(text_bytes(columns[1]), bounds[:-1])):
            shingles, ends = shingle_sets(columns[1].slice(bounds[first], bounds[last] - bounds[first]), shingle_words)
            for start, end in zip(bounds[first:last] - bounds[first], bounds[first + 1:last + 1] - bounds[first]):
                near = _shared_shingles(shingles[ends[start]:ends[end]], ends[start:end + 1] - ends[start])
                offset = start + bounds[first]
                found += [(a + offset, b + offset) for a, b in _spanning(np.arange(end - start), np.diff(ends[start:end + 1]), near)]
        return tuple(_pairs(found))
    return links


def _shared_shingles(shingles: np.ndarray, ends: np.ndarray) -> Callable:
    """A test of one set of a group against others: which of them share enough with it."""
    _, shingle = np.unique(shingles, return_inverse=True)
    sizes = np.diff(ends)
    holder = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(shingle, kind="stable")]
    holders = np.r_[0, np.cumsum(np.bincount(shingle))]

    def near(one: int, others: np.ndarray) -> np.ndarray:
        own = shingle[ends[one]:ends[one + 1]]
        at, _ = spread(holders[own], holders[own + 1])
        shared = np.bincount(holder[at], minlength=len(sizes))[others]
        return 100 * shared >= LEAST_SHARE * (sizes[one] + sizes[others] - shared)
    return near


def minhash_groups(documents: DataFrame, shingle_words: int = 2, id_col: str = "doc_id", text_col: str = "text",
                   tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per input row.

    Documents are linked if they share 80 % or more of their joint distinct shingles; component_id is the smallest id that links
    reach, the row's own included. A text without words is linked with nothing. Sets that only rows without an id have
    take no part in links, and their component is null. Rows that repeat an id keep one output row each.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = _sets(rows, shingle_words).checkpoint()
    distinct = (sets.where("set_key is not null").groupBy("set_key")
                .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
                .where("first_id is not null").checkpoint())
    listed = _linked_in_cells(_postings(distinct), "value", tile_rows, _signature_links)
    groups = connected_components(listed, "first_id", "near_id")
    texts = rows.join(groups, F.col("doc_id") == F.col("node")).select("component", F.col("doc_id").alias("first_id"), "text")
    linked = connected_components(_linked_in_cells(texts, "component", tile_rows // 4, _set_links(shingle_words)), "first_id", "near_id")
    component = distinct.join(linked, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_key").alias("of"), F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(component, F.col("set_key") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
