"""Language identification by nearest centroids of character n-gram vectors.

A text becomes a vector of hashed one- to three-character counts, weighted by how rare each n-gram is and scaled to length
one. Each language is learned as several centroids (clusters by cosine), since one language holds several kinds of text.
A text gets the language of the most similar centroid, and is marked as rejected if it is further from
it than nearly all training texts of that language are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

BUCKETS = 4096
UNDETERMINED = "und"
_CHUNK = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's n-grams in ``BUCKETS`` hash buckets; None if the text has no letter.

    Letter case is dropped, and everything that isn't a letter counts as one and the same gap.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (codes >= 97) & (codes <= 122)
    if (other := np.flatnonzero(codes >= 128)).size:
        kinds, of = np.unique(codes[other], return_inverse=True)
        letter[other] = np.array([chr(c).isalpha() for c in kinds])[of]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    codes = np.r_[32, codes[letter | np.r_[True, letter[:-1]]], 32].astype(np.uint64)  # a run of gaps is one gap
    counts = np.zeros(BUCKETS)
    for start in range(0, len(codes), _CHUNK):
        grams = piece = codes[start:start + _CHUNK + 2]
        for size in (1, 2, 3):
            if size > 1:
                grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + piece[size - 1:]
            mixed = (grams[:_CHUNK] ^ (grams[:_CHUNK] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            counts += np.bincount((mixed >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_similar: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """Language, cosine similarity and whether that is too low to trust."""
        vector = _unit(np.log1p(counts) * self.rarity)
        similar = self.centroids @ vector
        best = int(similar.argmax())
        return self.languages[best], float(np.clip(similar[best], 0, 1)), bool(similar[best] < self.least_similar[best])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def fit_languages(labelled: DataFrame, sample_rows: int = 2000, clusters: int = 4, rejected_share: float = 0.005,
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn centroids from at most about ``sample_rows`` texts, shared evenly among the languages.

    Rows without a language or a letter are left out; if none remain, the model finds every text undetermined. Texts are sampled by their hash, so the same table gives the same model.
    Only the fixed-size count vectors of the sample reach the driver.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample_rows).collect()}
    if not sizes:
        return LanguageModel(np.empty(0), np.empty((0, 0)), [], np.empty(0))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, sample_rows / len(sizes) / size).otherwise(share)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(lang, ngram_counts(text)) for lang, text in zip(*(c.to_pylist() for c in batch.columns))]
            pairs = [(lang, c.astype(np.float32).tobytes()) for lang, c in pairs if c is not None]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.binary())],
                                             ["lang", "counts"])

    sample = rows.where(_uniform(F.xxhash64("text")) < share).mapInArrow(vectors, "lang string, counts binary").orderBy("lang", "counts").collect()
    if not sample:
        return LanguageModel(np.empty(0), np.empty((0, 0)), [], np.empty(0))
    counts, langs = np.stack([np.frombuffer(r["counts"], np.float32) for r in sample]), np.array([r["lang"] for r in sample])
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    points = _unit(np.log1p(counts) * rarity)
    centroids, languages, least = [], [], []
    for lang in np.unique(langs):
        own = points[langs == lang]
        centres, of = _clusters(own, clusters)
        for k in np.unique(of):
            centroids.append(centres[k])
            languages.append(str(lang))
            least.append(np.quantile(own[of == k] @ centres[k], rejected_share))
    return LanguageModel(rarity, np.stack(centroids), languages, np.array(least))


def _uniform(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(1_000_003)) / 1_000_003.0


def _clusters(points: np.ndarray, clusters: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means, started from points that are far from each other."""
    centres = points[:1]
    while len(centres) < min(clusters, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        of = (points @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(points[of == k].mean(axis=0)) if (of == k).any() else centres[k] for k in range(len(centres))])
    return centres, (points @ centres.T).argmax(axis=1)


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang, score, rejected)``, one row per input row; score is the cosine similarity to the nearest centroid.

    Texts that are null or have no letter get ``und`` with score 0 and are rejected. Of rejected texts with letters, lang
    still names the nearest language. Ties go to the language that comes first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = map(ngram_counts, batch.column(1).to_pylist())
            found = [(UNDETERMINED, 0.0, True) if c is None or not shared.value.languages else shared.value.nearest(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_())))],
                ["doc_id", "lang", "score", "rejected"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang string, score double, rejected boolean")
