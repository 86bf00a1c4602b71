"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of a whole corpus does not fit a task, so suffixes are sampled first: in every
string of ``length`` bytes, the ``GRAM``-byte piece with the smallest hash is its anchor. Equal strings
have equal anchors at equal places, so all repeats of ``length`` bytes or more meet in the groups of equal anchors.
Anchors whose whole surroundings (all that a string of that length around them can reach) are repeated need no
text. For the others, each group gets an enhanced suffix array: the suffixes that start at the anchor, sorted, with the
lengths of their common prefixes. A stack scan walks its tree of common-prefix intervals. In every interval the occurrences
share a right extent, and comparing their left extents gives the repeats that can be extended no further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from larkspur.workspace import work_dir

GRAM = 64
GROUP_ROWS = 20_000
PIECE_BYTES = 1 << 20
_POSITION = np.uint64((1 << 24) - 1)
_SCATTER = np.random.default_rng(7).integers(0, 1 << 63, 256 + 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPANS = "row_id {id}, row_hash long, start int, end int, repeat long"


def anchor_positions(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors of ``text`` and the hashes of the pieces there; none below ``length`` bytes."""
    places, hashes = [], []
    for start in range(0, max(len(text) - length + 1, 0), PIECE_BYTES):
        h = _SCATTER[np.frombuffer(text, np.uint8, min(PIECE_BYTES + length - 1, len(text) - start), start)]
        span = 1
        for factor in _SCATTER[256:256 + GRAM.bit_length() - 1]:
            h = h[:-span] * factor + h[span:]
            span *= 2
        h ^= h >> np.uint64(29)
        h *= _SCATTER[-1]
        # ties go to the leftmost piece, so the place is part of what is compared
        least = (h & ~_POSITION) | np.arange(len(h), dtype=np.uint64)
        window, span = length - GRAM + 1, 1
        while span < window:
            step = min(span, window - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & _POSITION).astype(np.int64)
        at = at[np.r_[True, at[1:] != at[:-1]]]
        places.append(at + start)
        hashes.append(h[at])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def _keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with the key that finds them again: the id and a hash of the text, as ids may be null or repeated."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return documents.select(F.col(id_col).alias("row_id"), F.xxhash64(text).alias("row_hash"), text.alias("text"))


def _anchors(rows: DataFrame, length: int) -> DataFrame:
    """One row for each anchor: its place, how far its surroundings reach, and hashes of both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, ats, lefts, rights, grams, around = [], [], [], [], [], []
            for k, text in enumerate(batch.column(2).to_pylist()):
                places, hashes = anchor_positions(text, length)
                left, right = np.minimum(places, length - GRAM), np.minimum(len(text) - places, length)
                of.append(np.full(len(places), k))
                ats.append(places)
                lefts.append(left)
                rights.append(right)
                grams.append(hashes)
                around += [xxhash.xxh3_64_intdigest(text[a:b], a - c) for a, b, c in
                           zip((places - left).tolist(), (places + right).tolist(), (places - 2 * left).tolist())]
            of = pa.array(np.concatenate(of)) if of else pa.array([], pa.int64())
            if len(of):
                join = np.concatenate
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of), pa.array(join(ats).astype(np.int32)),
                     pa.array(join(lefts).astype(np.int32)), pa.array(join(rights).astype(np.int32)),
                     pa.array(join(grams).view(np.int64)), pa.array(np.array(around, np.uint64).view(np.int64))],
                    ["row_id", "row_hash", "at", "left", "right", "gram", "around"])

    id_type = rows.schema["row_id"].dataType.simpleString()
    return rows.where(F.length("text") >= length).mapInArrow(
        run, f"row_id {id_type}, row_hash long, at int, left int, right int, gram long, around long")


def _joined(rows: DataFrame, keyed: DataFrame, keys: list[str], size: str, most: int) -> DataFrame:
    """Inner join with ``keyed``, which has one row per key and in ``size`` how many of ``rows`` share it.

    A shuffle would bring all rows of a key to one task. Keys with more than ``most`` rows are few, so they are broadcast instead
    and their rows stay where they are.
    """
    common = F.broadcast(keyed.where(F.col(size) > most))
    others = rows.join(common, keys, "left_anti").join(keyed.where(F.col(size) <= most), keys)
    return rows.join(common, keys).unionByName(others)


def repeated_spans(documents: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   group_rows: int = GROUP_ROWS) -> DataFrame:
    """Occurrences ``(row_id, row_hash, start, end, repeat)`` of strings that occur at least twice.

    ``[start, end)`` are bytes of the row's text. Every byte of it lies in a string of ``length`` bytes that also starts
    elsewhere, and every such string lies in the spans. Occurrences of one repeat share ``repeat``. ``row_hash`` is the hash
    of the text, as rows may repeat an id. A group of more than ``group_rows`` different surroundings is
    compared in pairs of tiles of that size, and a string with more than ``group_rows`` occurrences is looked up where these are,
    so no task has to hold or read such a group whole.
    """
    if length <= GRAM:
        raise ValueError(f"length must be above {GRAM}")
    rows = _keyed(documents, id_col, text_col)
    spark = documents.sparkSession
    path = f"{work_dir(spark, 'anchors')}/anchors"
    _anchors(rows, length).write.parquet(path)
    anchors = spark.read.parquet(path)

    contexts = anchors.groupBy("gram", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_id", "row_hash", "at")).alias("sample"))
    repeated = contexts.where("copies > 1").select("gram", "around", "copies")
    whole = _joined(anchors, repeated, ["gram", "around"], "copies", group_rows).select(
        "row_id", "row_hash", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"),
        F.col("gram").alias("repeat"))

    groups = contexts.groupBy("gram").agg(F.count("*").alias("members"), F.min("copies").alias("fewest")).where(
        "members > 1 and fewest = 1").select("gram", "members", F.ceil(F.col("members") / group_rows).cast("int").alias("tiles"))
    wanted = _joined(contexts, groups, ["gram"], "members", group_rows).groupBy("sample.row_id", "sample.row_hash").agg(
        F.collect_list(F.struct("gram", "sample.at", "tiles", (F.col("copies") > 1).alias("known"))).alias("wanted"))
    return whole.union(_scanned(_surroundings(rows, wanted, length), length))


def _same_row(left: DataFrame, right: DataFrame):
    return left["row_hash"].eqNullSafe(right["row_hash"]) & left["row_id"].eqNullSafe(right["row_id"])


def _surroundings(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes around the wanted anchors, with the cell or cells in which each is compared."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids, row_hashes, texts, lists = (batch.column(i) for i in range(4))
            for k, places in enumerate(lists.to_pylist()):
                text = texts[k].as_py()
                n, at = len(places), [p["at"] for p in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(row_ids[k], n), pa.repeat(row_hashes[k], n), pa.array(at, pa.int32()),
                     pa.array([p["gram"] for p in places], pa.int64()), pa.array([p["tiles"] for p in places], pa.int32()),
                     pa.array([p["known"] for p in places], pa.bool_()),
                     pa.array([text[max(a - length + GRAM, 0):a] for a in at], pa.binary()),
                     pa.array([text[a:a + length] for a in at], pa.binary())],
                    ["row_id", "row_hash", "at", "gram", "tiles", "known", "before", "after"])

    id_type = rows.schema["row_id"].dataType.simpleString()
    found = rows.join(wanted, _same_row(rows, wanted)).select(rows["row_id"], rows["row_hash"], "text", "wanted").mapInArrow(
        cut, f"row_id {id_type}, row_hash long, at int, gram long, tiles int, known boolean, before binary, after binary")
    tile = F.pmod(F.xxhash64("row_id", "row_hash", "at"), "tiles").cast("int")
    return found.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumn(
        "cell", F.xxhash64("gram", F.least(tile, "other"), F.greatest(tile, "other"))).drop("tiles", "other")


def _scanned(surroundings: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            whole = rest["cell"] != (rest["cell"].iloc[-1] if len(rest) else None)  # the last cell may go on
            if whole.any():
                yield spans(rest[whole])
                rest = rest[~whole]
        if rest is not None and len(rest):
            yield spans(rest)

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        cells, before, after, known = (rows[c].to_numpy() for c in ("cell", "before", "after", "known"))
        bounds = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True]).tolist()
        reach = [r for a, b in zip(bounds[:-1], bounds[1:]) for r in repeat_extents(before[a:b], after[a:b], length)]
        left, right = np.array(reach, np.int32).reshape(-1, 2).T
        out = rows[["row_id", "row_hash"]].assign(start=rows["at"] - left, end=rows["at"] + right, repeat=rows["gram"])
        return out[(right > 0) & ~known.astype(bool)]

    id_type = surroundings.schema["row_id"].dataType.simpleString()
    return (surroundings.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(run, SPANS.format(id=id_type)))


def _shared(a: bytes, b: bytes, order: str) -> int:
    """How many bytes two strings share: at their starts (order "big") or at their ends ("little")."""
    n = min(len(a), len(b))
    a, b = (a[:n], b[:n]) if order == "big" else (a[len(a) - n:], b[len(b) - n:])
    return n - ((int.from_bytes(a, order) ^ int.from_bytes(b, order)).bit_length() + 7) // 8


def repeat_extents(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int]]:
    """For each occurrence of an anchor, how far its repeats of ``length`` bytes or more reach to the left and right.

    ``after`` holds the suffixes from the anchor on and ``before`` the bytes ahead of it. The result is (0, 0) for an occurrence
    that shares no string of that length with another one.
    """
    n = len(after)
    suffixes = sorted(range(n), key=after.__getitem__)
    prefix = [_shared(after[a], after[b], "big") for a, b in zip(suffixes, suffixes[1:])] + [-1]
    leftwards = [b[::-1] for b in before] if n > 2 else before
    reach = [(0, 0)] * n

    def close(first: int, last: int, right: int) -> None:
        """One common-prefix interval: its members share ``right`` bytes, so look how far they agree to the left."""
        members = suffixes[first:last + 1]
        if len(members) > 2:
            members.sort(key=leftwards.__getitem__)
        for a, b in zip(members, members[1:]):
            left = _shared(before[a], before[b], "little")
            if left + right >= length:
                for k in (a, b):
                    reach[k] = (max(reach[k][0], left), max(reach[k][1], right))

    open_intervals: list[tuple[int, int]] = []  # (first suffix, common prefix), prefixes rising
    for i, shared in enumerate(prefix):
        first = i
        while open_intervals and open_intervals[-1][1] > shared:
            first, right = open_intervals.pop()
            if right >= length - max(map(len, (before[k] for k in suffixes[first:i + 1]))):
                close(first, i, right)
        if shared >= 0 and (not open_intervals or open_intervals[-1][1] < shared):
            open_intervals.append((first, shared))
    return reach


def remove_repeats(documents: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   group_rows: int = GROUP_ROWS) -> DataFrame:
    """Each row's text without the bytes that a repeated string of ``length`` bytes covers.

    Returns ``(row_id, kept, n_bytes, n_removed, n_spans)``, one row per input row; ``kept`` is binary, as a cut can fall within a
    character. All occurrences go, the first one too. Texts are judged as they came in, and strings never cross rows. Null
    texts count as empty. Rows that repeat an id and a text are copies of each other.
    """
    rows = _keyed(documents, id_col, text_col)
    spans = repeated_spans(documents, length, id_col, text_col, group_rows).groupBy("row_id", "row_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                runs = merged([(s["start"], s["end"]) for s in found or ()])
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                counts.append((len(text), len(text) - len(kept[-1]), len(runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))],
                ["row_id", "kept", "n_bytes", "n_removed", "n_spans"])

    id_type = rows.schema["row_id"].dataType.simpleString()
    return rows.join(spans, _same_row(rows, spans), "left").select(rows["row_id"], "text", "spans").mapInArrow(
        cut, f"row_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as sorted runs; spans that touch become one run."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs
