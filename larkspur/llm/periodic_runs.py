"""Stretches of words that repeat with a period, found on a grammar of the text.

The words of many texts are compressed together by pair replacement: neighbours that occur together most often
become one symbol, again and again, until no pair repeats; what is left of every text is then joined in halves. A run is
found at the smallest symbol that holds all of it, where it crosses the border between the symbol's two parts.
So every symbol is searched once, however often it occurs, and its runs are copied to all its places. Runs that a symbol's
edge cut off lie inside the whole one and are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from larkspur.llm.word_arrays import slices, spread, text_bytes, words_of

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """Symbols made of two parts each, numbered from the first one above the word ids, with one place of each in the text."""
    first: int
    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    roots: np.ndarray
    root_starts: np.ndarray
    passes: list[int]


def pair_grammar(words: np.ndarray, bounds: np.ndarray) -> Grammar:
    """The grammar of texts that lie end to end in ``words``; text i is ``words[bounds[i]:bounds[i + 1]]``.

    All pairs that are more frequent than their neighbours are replaced in one pass over all texts.
    """
    first = next_symbol = int(words.max(initial=-1)) + 1
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    fresh, found, repeats = np.ones(len(words), bool), [], True
    while True:
        joined = np.flatnonzero(text[1:] == text[:-1])
        if not len(joined):
            break
        if repeats:
            # a pair seen once stays so until one of its sides is replaced
            joined = joined[fresh[joined] | fresh[joined + 1]]
            pairs = symbols[joined] * next_symbol + symbols[joined + 1]
            kinds, kind, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            again = counts[kind] > 1
            if not again.any():
                repeats = False
                continue
            fresh[:] = False
            fresh[joined[again]] = True
            rank = np.zeros(len(symbols) + 1, np.int64)
            order = np.empty(len(kinds), np.int64)
            order[np.lexsort((kinds.astype(np.uint64) * _MIX, counts))] = np.arange(1, len(kinds) + 1)
            rank[joined[again]] = order[kind[again]]
            chosen = _peaks(rank[:-1])
        else:
            heads = np.r_[True, text[1:] != text[:-1]]
            place = np.arange(len(symbols)) - np.flatnonzero(heads)[np.cumsum(heads) - 1]
            chosen = joined[place[joined] % 2 == 0]
        pairs = symbols[chosen] * next_symbol + symbols[chosen + 1]
        _, one, kind = np.unique(pairs, return_index=True, return_inverse=True)
        one = chosen[one]
        found.append((symbols[one], symbols[one + 1], starts[one], starts[one + 1], starts[one + 2]))
        symbols[chosen] = next_symbol + kind
        next_symbol += len(one)
        fresh[chosen] = True
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, text, fresh, starts = symbols[keep], text[keep], fresh[keep], starts[np.r_[keep, True]]
    parts = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 5
    return Grammar(first, *parts, symbols, starts[:-1], [len(f[0]) for f in found])


def _peaks(rank: np.ndarray) -> np.ndarray:
    """Places whose pair outranks the pairs that overlap it; of a pair that overlaps itself, every second one."""
    heads = np.r_[True, rank[1:] != rank[:-1]]
    first = np.flatnonzero(heads)
    value = rank[first]
    peak = (value > np.r_[0, value[:-1]]) & (value > np.r_[value[1:], 0])
    stretch = np.cumsum(heads) - 1
    return np.flatnonzero(peak[stretch] & ((np.arange(len(rank)) - first[stretch]) % 2 == 0))


def _equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, going by ``step``, at most ``room``."""
    length, open_, width = np.zeros(len(a), np.int64), np.flatnonzero(room > 0), 8
    while len(open_):
        ahead, still = np.arange(width), []
        for some in np.array_split(open_, len(open_) * width // (1 << 21) + 1):
            reach = length[some][:, None] + ahead
            inside = reach < room[some][:, None]
            at = np.where(inside, reach, 0) * step
            same = inside & (words[a[some][:, None] + at] == words[b[some][:, None] + at])
            run = np.where(same.all(axis=1), width, same.argmin(axis=1))
            length[some] += run
            still.append(some[run == width])
        open_, width = np.concatenate(still), width * 2
    return length


def border_runs(words: np.ndarray, bounds: np.ndarray, grammar: Grammar, least: int) -> np.ndarray:
    """Rows ``(symbol, start, end, period)``: runs inside each symbol's place that cross the border of its parts.

    In a run of period q, ``max(q, least - q)`` or more words in a row equal the word q further on. The longer half of them
    before or after the border, or a period away, is a string of words that occurs again at distance q. So only strings are looked at that
    recur in the text, with lengths that double with the period.
    """
    start, middle, end = grammar.start, grammar.middle, grammar.end
    size, found = (least + 3) // 4, np.empty((0, 4), np.int64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * _MIX
    mixed ^= mixed >> np.uint64(32)
    grams = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    total = len(words)
    for i in range(size):
        grams[:total - i] = (grams[:total - i] ^ mixed[i:]) * _MIX
        grams ^= grams >> np.uint64(29)
    active = np.arange(max(total - size + 1, 0))
    shortest, furthest = 1, 4 * size
    while len(active):
        order = np.argsort(grams[active], kind="stable")
        heads = np.r_[True, np.diff(grams[active][order]) != 0]
        kind = np.cumsum(heads) - 1
        recurs = np.bincount(kind)[kind] > 1
        places, kind = active[order][recurs], kind[recurs]
        ordered = kind * total + places
        kind_at = np.full(total + 1, -1)
        kind_at[places] = kind
        symbols = np.flatnonzero(end - start >= max(least, 2 * shortest))
        if not len(symbols):
            break
        pairs = []
        known = found[found[:, 3] <= size]
        for anchor in (middle, middle - size):
            inside = symbols[(anchor[symbols] >= start[symbols]) & (anchor[symbols] + size <= end[symbols])]
            own = inside[kind_at[anchor[inside]] >= 0]
            # within a known run of a short period, a string recurs at multiples of that period only
            covers = known[(known[:, 1] <= anchor[known[:, 0]]) & (anchor[known[:, 0]] + size <= known[:, 2])]
            after, before = np.zeros(len(start), np.int64), np.full(len(start), total)
            np.maximum.at(after, covers[:, 0], covers[:, 2] - size + 1)
            np.minimum.at(before, covers[:, 0], covers[:, 1])
            at, base = anchor[own], kind_at[anchor[own]] * total
            for low, high in ((np.maximum(at + shortest, after[own]), np.minimum(at + furthest, end[own] - size + 1)),
                              (np.maximum(at - furthest + 1, start[own]), np.minimum(at - shortest + 1, before[own]))):
                some, which = spread(np.searchsorted(ordered, base + low), np.searchsorted(ordered, base + np.maximum(low, high)))
                other = places[some]
                pairs.append(np.stack([own[which], np.minimum(other, at[which]), np.abs(other - at[which])]))
        symbol, place, period = np.unique(np.concatenate(pairs, axis=1), axis=1) if sum(p.shape[1] for p in pairs) else np.empty((3, 0), np.int64)
        ahead = _equal_words(words, place, place + period, end[symbol] - place - period, 1)
        back = _equal_words(words, place - 1, place + period - 1, place - start[symbol], -1)
        runs = np.stack([symbol, place - back, place + period + ahead, period], axis=1)
        length = runs[:, 2] - runs[:, 1]
        runs = runs[(length >= np.maximum(least, 2 * period)) & (runs[:, 1] < middle[symbol]) & (middle[symbol] < runs[:, 2])]
        found = np.concatenate([found, runs])
        found = found[np.lexsort(found.T[::-1])]
        found = found[np.r_[True, (found[1:, :3] != found[:-1, :3]).any(axis=1)][:len(found)]]
        # strings of twice the length recur only where both halves do
        active = np.sort(places)
        active = active[kind_at[np.minimum(active + size, total)] >= 0]
        grams[active] = (grams[active] ^ (grams[active + size] >> np.uint64(7))) * _MIX
        size, shortest, furthest = 2 * size, 4 * size, 8 * size
    return found


def all_runs(grammar: Grammar, found: np.ndarray) -> np.ndarray:
    """Rows ``(start, end, period)``: the runs of symbols at all places of the symbols, without those that an edge cut off."""
    first, holds, at = grammar.first, np.zeros(len(grammar.left), bool), 0
    holds[found[:, 0]] = True
    for size in grammar.passes:
        for part in (grammar.left, grammar.right):
            inner = part[at:at + size] - first
            holds[at:at + size] |= (inner >= 0) & holds[np.maximum(inner, 0)]
        at += size
    symbol, place, out = grammar.roots - first, grammar.root_starts, []
    while len(symbol):
        known = symbol >= 0
        known[known] = holds[symbol[known]]
        symbol, place = symbol[known], place[known]
        some, which = spread(np.searchsorted(found[:, 0], symbol), np.searchsorted(found[:, 0], symbol, "right"))
        moved = (place - grammar.start[symbol])[which]
        out.append(np.stack([found[some, 1] + moved, found[some, 2] + moved, found[some, 3]], axis=1))
        right = place + grammar.middle[symbol] - grammar.start[symbol]
        symbol, place = np.r_[grammar.left[symbol], grammar.right[symbol]] - first, np.r_[place, right]
    runs = np.concatenate(out) if out else np.empty((0, 3), np.int64)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 2] * (1 << 40) + runs[:, 1])
    whole = runs[np.r_[True, runs[1:, 2] * (1 << 40) + runs[1:, 1] > reach[:-1]][:len(runs)]]
    return whole[np.lexsort((whole[:, 2], whole[:, 0]))]


def word_runs(words: np.ndarray, bounds: np.ndarray, least: int = 12) -> np.ndarray:
    """All maximal runs ``(start, end, period)`` of the texts in ``words``, sorted by start and period.

    A run has ``least`` words or more and at least two periods; its period is the smallest one.
    """
    grammar = pair_grammar(words, bounds)
    return all_runs(grammar, border_runs(words, bounds, grammar, least))


def _collapsed(texts: pa.Array, least: int) -> list[pa.Array]:
    words, bounds = words_of(texts)
    numbers = words.dictionary_encode().indices.to_numpy()
    runs = word_runs(numbers, bounds, least)
    ends = np.zeros(len(words) + 1, np.int64)
    np.add.at(ends, runs[:, 0] + runs[:, 2], 1)
    np.add.at(ends, runs[:, 1], -1)
    kept = np.cumsum(ends[:-1]) == 0
    lines = pa.ListArray.from_arrays(np.r_[0, np.cumsum(kept)][bounds].astype(np.int32), words.filter(pa.array(kept)))
    text = np.searchsorted(bounds, runs[:, 0], "right") - 1
    columns = [runs[:, 0] - bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    found = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32),
                                     pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"]))
    return [pa.array(np.diff(bounds)), found, pc.binary_join(lines, pa.scalar(" ", pa.large_string())).cast(pa.string())]


def collapse_runs(documents: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)``, one row per input row.

    Words are what ASCII white space separates. ``runs`` lists the start, length and period of every stretch of ``least``
    words or more that repeats with a period at least twice and can't be extended, by start and period. ``collapsed`` is the text with one
    period of every run, its words joined by one space. A null text has no words.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(text_bytes(batch.column(1))):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *_collapsed(part.column(1), least)], ["doc_id", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                "runs array<struct<start: long, length: long, period: long>>, collapsed string")
