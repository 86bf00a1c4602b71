"""SimHash near-duplicates: 64-bit fingerprints, linked by exact tiled comparison.

Every document gets one fingerprint from its word shingles. Distinct fingerprints are compared
exactly: if two differ in at most ``radius`` of 64 bits and the bits are cut into blocks, all but
``radius`` blocks agree, so pairs only need comparing among fingerprints that agree on some choice of
blocks. Those sets are laid out in tiles of bounded size, and a tile pair is compared with one
numpy exclusive-or and bit count, unless the population counts alone rule it out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from larkspur.llm.components import connected_components
from larkspur.workspace import checkpoint_root

SEED = 42
TILE_ROWS = 4096
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text; 0 if it has no words.

    ASCII letters are lower-cased and words are what ASCII white space separates. A bit is set if more
    than half of the shingle hashes have it; repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())], np.uint64)
    byte_counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    set_bits = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(set_bits.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)``, one row per input row; the fingerprint's 64 bits are read as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def simhash_groups(documents: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id",
                   text_col: str = "text", tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per input row.

    Fingerprints at ``radius`` or fewer differing bits are linked, and component_id is the smallest id that
    links reach, the row's own included. Texts that are null or have no word share fingerprint 0 and are linked like
    any other. Repeated rows keep one output row each. A fingerprint that only rows without an id
    have takes no part in links, and its component is null.
    """
    checkpoint_root(documents.sparkSession)
    prints = simhash_fingerprints(documents, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(near_links(distinct, radius, tile_rows), "first_id", "near_id")
    component = distinct.join(found, F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(component, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def near_links(distinct: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(first_id, near_id)`` that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` holds one row ``(fingerprint, first_id)`` per fingerprint. Of every compared set, only enough links
    to connect its members are returned, so a large group of near copies yields as many links as it has members.
    """
    rows = distinct.where(F.col("first_id").isNotNull())
    masks = _agreement_masks(rows.count(), radius, tile_rows)
    keyed = rows.select("fingerprint", "first_id", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias("band", "bits"))
    crowded = (keyed.groupBy("band", "bits").count().where(F.col("count") > tile_rows)
               .select("band", "bits", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")))
    tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    cells = (keyed.join(crowded, ["band", "bits"], "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select("fingerprint", "first_id", F.xxhash64(
                 "band", "bits", F.least(tile, "other"), F.greatest(tile, "other")).alias("cell")))
    id_type = rows.schema["first_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rest["cell"].iloc[-1] if len(rest) else None
            whole = rest["cell"] != last  # the last cell may go on in the next batch
            if whole.any():
                yield _cell_links(rest[whole], radius)
                rest = rest[~whole]
        if rest is not None and len(rest):
            yield _cell_links(rest, radius)

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(run, f"first_id {id_type}, near_id {id_type}"))


def _agreement_masks(rows: int, radius: int, tile_rows: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree under at least one of them.

    With more blocks a mask covers more bits; the number of blocks follows the row count, so that a
    set of fingerprints that agree stays near one tile.
    """
    blocks = radius + 1
    while blocks < radius + 4 and rows / 2 ** (64 * (blocks - radius) / blocks) > tile_rows:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _cell_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    cells, prints, ids = rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), rows["first_id"].to_numpy()
    bounds = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
    found = [_tile_links(prints[a:b], ids[a:b], radius) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1]
    pairs = [np.concatenate(side) for side in zip(*found)] if found else [ids[:0], ids[:0]]
    return pd.DataFrame({"first_id": pairs[0], "near_id": pairs[1]})


def _tile_links(prints: np.ndarray, ids: np.ndarray, radius: int, side: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near fingerprints of one cell: each member with the representative of its group."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints, ids = prints[order], ids[order]
    population = np.bitwise_count(prints).astype(int)
    group = np.arange(len(prints))
    for a in range(0, len(prints), side):
        top = population[min(a + side, len(prints)) - 1]
        for b in range(a, len(prints), side):
            if population[b] - top > radius:
                break  # population counts rise, so all further tiles are out of reach as well
            near = np.bitwise_count(prints[a:a + side, None] ^ prints[None, b:b + side]) <= radius
            for i in np.flatnonzero(near.sum(axis=1) > (a == b)):
                met = group[b:b + side][near[i]]
                if (met != group[a + i]).any():
                    joined = np.unique(np.append(met, group[a + i]))
                    group[np.isin(group, joined)] = joined[0]
    linked = np.flatnonzero(group != np.arange(len(group)))
    return ids[group[linked]], ids[linked]


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is the smallest of its near-duplicate group, all columns kept.

    Of rows that repeat an id, one stays; rows without an id all stay.
    """
    groups = simhash_groups(documents, shingle_words, radius).where("doc_id is not null").checkpoint()
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = documents.join(dropped, "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))
