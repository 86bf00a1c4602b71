"""Toxicity scores from compression distance.

Two zstandard dictionaries are learned: one of what ordinary texts are made of, and one that also holds what toxic texts
use far more often. A window slides over the text from word to word. One that the second dictionary shortens by at least a
threshold's share is a hit, whatever stands around it. The number of hits is turned into a probability. Threshold and
probability are calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

WINDOW_LETTERS = 40
_WINDOW = re.compile(rf"[^\W\d_]{{1,{WINDOW_LETTERS}}}")
DICTIONARY_TERMS = 1500
LEAST_LIFT = 10.0
LEAST_CONTEXTS = 8
#: The shares of a window's size from which the least saving of a hit is chosen.
THRESHOLDS = (0.3, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.8)
#: Bytes that zstandard must find in a row to refer to a dictionary.
MIN_MATCH = 4
#: So many windows' savings are remembered, as most words come again.
KNOWN_WINDOWS = 100_000
#: Besides whole words, their beginnings of so many letters can mark toxic texts.
STEM_LETTERS = (5, 6, 7)


def text_windows(text: str | None) -> Iterator[str]:
    """Every word of the text, in small letters; those of more than ``WINDOW_LETTERS`` in pieces."""
    return map(re.Match.group, _WINDOW.finditer((text or "").lower()))


@dataclass
class ToxicityModel:
    """Two dictionaries' contents, the least saving of a hit, and the logistic curve from hits to probability."""
    ordinary: bytes
    toxic: bytes
    intercept: float = 0.0
    slope: float = 0.0
    threshold: float = THRESHOLDS[0]
    _saving: Callable[[str], float] | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_saving": None}  # it holds native memory and is rebuilt where it is used

    def hits(self, text: str | None, thresholds: tuple[float, ...]) -> list[int]:
        """For each threshold, in how many windows the toxic dictionary saves at least this share over the ordinary one."""
        if self._saving is None:
            self._saving = _window_saving(self.ordinary, self.toxic)
        saved = [s for s in map(self._saving, text_windows(text)) if s > 0]
        return [sum(s >= t for s in saved) for t in thresholds]

    def probability(self, hits):
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(hits))))


def _window_saving(ordinary: bytes, toxic: bytes) -> Callable[[str], float]:
    """The share of a window's size with the ordinary dictionary that the toxic one saves."""
    # what both dictionaries end in follows every window: zstandard stores very short input as it is, which would hide savings
    tail = ordinary[-64:]
    with_ordinary, with_toxic = (_compressor(content).compress for content in (ordinary, toxic))
    tail_size = len(with_ordinary(tail))
    marks = toxic[:len(toxic) - len(ordinary) + 1]
    shortest_matches = {marks[i:i + MIN_MATCH] for i in range(len(marks) - MIN_MATCH + 1)}

    @lru_cache(KNOWN_WINDOWS)
    def saving(window: str) -> float:
        data = f" {window} ".encode("utf-8", "replace")
        if shortest_matches.isdisjoint([data[i:i + MIN_MATCH] for i in range(len(data) - MIN_MATCH + 1)]):
            return 0.0  # nothing to match in what only the toxic dictionary holds
        data += tail
        size = len(with_ordinary(data))
        return (size - len(with_toxic(data))) / max(size - tail_size, 1)

    return saving


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=MIN_MATCH, window_log=17, hash_log=15, chain_log=16, search_log=5,
        target_length=32, write_content_size=0, write_dict_id=0, write_checksum=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 6000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most about ``sample_rows`` labelled documents, half of them toxic where there are enough.

    ``labels`` holds ids with 1 for toxic and 0 for ordinary; rows without an id or a label are left out. Ids are sampled by
    hash, so the same tables give the same model. Without labels of both kinds, every text gets the share of toxic labels,
    or 0 if there are no labels at all.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(b" ", b" ", 20.0 if 1 in sizes else -20.0)
    share = {k: min(1.0, sample_rows / 2 / n) for k, n in sizes.items()}
    place = F.pmod(F.xxhash64("of"), F.lit(1_000_003)) / 1_000_003.0
    chosen = known.where(place < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])).limit(2 * sample_rows)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("id") == F.col("of")).select("id", "text", "toxic")

    model = ToxicityModel(*_dictionaries(sample))
    measured = _measure(sample.select("toxic", "text"), model, "toxic int", THRESHOLDS).collect()
    if not measured:
        return ToxicityModel(b" ", b" ", -20.0)
    truth, hits = np.array([r["toxic"] for r in measured]), np.log1p([r["hits"] for r in measured])
    weight = np.array([1 / share[t] for t in truth.tolist()])
    curves = [_logistic(hits[:, i], truth, weight) for i in range(len(THRESHOLDS))]
    loss = [np.average(np.logaddexp(0, (1 - 2 * truth) * (b + m * hits[:, i])), weights=weight) for i, (b, m) in enumerate(curves)]
    model.threshold, (model.intercept, model.slope) = THRESHOLDS[np.argmin(loss)], curves[np.argmin(loss)]
    return model


def _dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """The dictionaries' contents: the most widespread ordinary words, and with them the words that mark toxic texts.

    To mark toxic texts a word must be in far more of them than of ordinary ones. There each text adds only the word before it
    (the first by alphabet) and equal ones count once, so copies of one toxic text mark nothing.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    pairs = sample.withColumn("words", words).select("id", "toxic", F.explode(F.arrays_zip(
        F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("after"))).alias("p")).where("p.word is not null")
    held = pairs.groupBy("id", "toxic", "p.word").agg(F.min("p.after").alias("after"))
    parts = F.array_distinct(F.array("word", *[F.left("word", F.lit(n)) for n in STEM_LETTERS]))
    begun = held.select("id", "toxic", "after", F.explode(parts).alias("word")).groupBy("id", "toxic", "word").agg(F.min("after").alias("after"))
    counts = begun.groupBy("word").agg(F.count_distinct(F.when(F.col("toxic") == 0, F.col("id"))).alias("ordinary"),
                                       F.count_distinct(F.when(F.col("toxic") == 1, F.col("after"))).alias("marked"))
    texts = {0: 1, 1: 1} | {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    common = {r["word"] for r in counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(DICTIONARY_TERMS).collect()}
    telling = (F.col("marked") >= LEAST_CONTEXTS) & (F.col("marked") / texts[1] > LEAST_LIFT * (F.col("ordinary") + 1) / texts[0])
    marked = {r["word"] for r in counts.where(telling).orderBy(F.desc("marked"), "word").limit(DICTIONARY_TERMS).collect()}
    # the shared part ends both, at the same distance from the text, so that ordinary wording costs the same with either
    ordinary = f" {' '.join(sorted(common - marked))} ".encode()
    return ordinary, f" {' '.join(sorted(marked))}".encode() + ordinary


def _logistic(x: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps, with a small penalty that keeps separable data finite."""
    points, beta = np.c_[np.ones(len(x)), x], np.zeros(2)
    weight = weight / weight.mean()
    for _ in range(30):
        p = 1 / (1 + np.exp(-points @ beta))
        gradient = points.T @ (weight * (truth - p)) - 0.01 * beta
        beta += np.linalg.solve(points.T * (weight * p * (1 - p)) @ points + 0.01 * np.eye(2), gradient)
    return float(beta[0]), float(max(beta[1], 0))


def _measure(rows: DataFrame, model: ToxicityModel, first: str, thresholds: tuple[float, ...]) -> DataFrame:
    """The first column as it is, and the hits in the second one's text for each threshold."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shared.value.hits(t, thresholds) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))],
                [first.split()[0], "hits"])

    return rows.mapInArrow(run, f"{first}, hits array<int>")


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``, one row per input row: how likely the text is to be labelled toxic.

    Null and empty texts, which have no hits, get the probability of a text without any.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    measured = _measure(rows, model, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}", (model.threshold,))
    curve = F.lit(model.intercept) + F.lit(model.slope) * F.log1p(F.col("hits")[0])
    return measured.select("doc_id", (1 / (1 + F.exp(-curve))).alias("score"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text scores below ``threshold``, all columns kept."""
    shared, position = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([shared.value.hits(t, (shared.value.threshold,))[0] for t in batch.column(position).to_pylist()])
            yield batch.filter(pa.array(shared.value.probability(found) < threshold))

    return documents.mapInArrow(run, documents.schema)
