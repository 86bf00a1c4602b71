"""Secrets in text: known forms, and strings too random to be words.

Known forms are found by patterns. Beyond them, every long unbroken string of one character class is a candidate: a
window slides over it, and the Shannon entropy of the characters inside is kept up to date from the counts of the
one that leaves and the one that enters. A candidate whose best window reaches its class's threshold is reported, unless an
allow-list pattern says that such strings are harmless. All of it runs as column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class SecretForm:
    """A pattern and, if only part of what it matches decides, the group that must have ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


@dataclass(frozen=True)
class CandidateClass:
    """Unbroken strings of one character class, and the entropy in bits at which a window of them counts as random."""
    kind: str
    pattern: str
    bits: float


#: In the order in which spans with the same start are listed. Letters in the first pattern match in either case.
KNOWN_FORMS = (
    SecretForm("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretForm("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretForm("hex", "[0-9a-f]+", 0, 24),
)
WINDOW = 20
PIECE = 256
#: A string counts for the first class whose characters it keeps to. Letters alone are words, so classes ask for a digit.
#: Small letters joined by symbols are often titles with a date in them, so there a letter must follow a digit twice.
CANDIDATE_CLASSES = (
    CandidateClass("entropy_hex", r"(?<![0-9A-Za-z+/_-])(?=[0-9A-F]*[0-9])[0-9A-F]{20,}(?![0-9A-Za-z+/_-])", 2.9),
    CandidateClass("entropy_alnum", r"(?<![0-9A-Za-z+/_-])(?=[A-Za-z]*[0-9])(?=[0-9a-z]*[A-Z])(?=[0-9A-Z]*[a-z])[0-9A-Za-z]{20,}(?![0-9A-Za-z+/_-])", 3.6),
    CandidateClass("entropy_base64", r"(?<![0-9A-Za-z+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Za-z]*[+/_-])(?=[0-9a-z+/_-]*[A-Z])[0-9A-Za-z+/_-]{20,}={0,2}(?![0-9A-Za-z+/_-])", 3.8),
    CandidateClass("entropy_small_hex", r"(?<![0-9A-Za-z+/_-])(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{20,23}(?![0-9A-Za-z+/_-])", 2.9),
    CandidateClass("entropy_small", r"(?<![0-9A-Za-z+/_-])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{20,}(?![0-9A-Za-z+/_-])", 3.5),
    CandidateClass("entropy_capital", r"(?<![0-9A-Za-z+/_-])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{20,}(?![0-9A-Za-z+/_-])", 3.5),
    CandidateClass("entropy_joined", r"(?<![0-9A-Za-z+/_-])(?=[0-9a-z]*[+/_-])(?=(?:[0-9a-z+/_-]*?[0-9][a-z]){2})[0-9a-z+/_-]{20,}={0,2}(?![0-9A-Za-z+/_-])", 3.5),
)
#: Identifiers and addresses that look random but open nothing, and values that say they are examples.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[0-9]+([-_/][0-9]+)*$", r"(?i)example|sample|placeholder|dummy|redacted|xxxx|0000000|1234567")

_SPAN = "struct<start:int,order:int,end:int,kind:string>"


def _matches(text: Column, pattern: str) -> tuple[Column, Column]:
    """All matches of a pattern and the pieces of text between them, one more than there are matches."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)


def _spans(text: Column, pattern: str, order: int, kind: str, wanted) -> Column:
    """Spans, in code points, of the matches that ``wanted`` accepts; texts without a match are passed over quickly."""
    found, between = _matches(text, pattern)
    state = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.char_length(pair["between"])
        end = start + F.char_length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(wanted(pair["found"]), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, state, step, lambda s: s["spans"])).otherwise(state["spans"])


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters of a string.

    Long strings are cut into pieces that overlap by a window less one character, so every window is in one piece and the time grows
    with the length only. A string shorter than the window has entropy 0.
    """
    pieces = F.regexp_extract_all(value, F.lit(rf"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    cut = F.when(F.char_length(value) > PIECE, pieces).otherwise(F.array(value))
    return F.array_max(F.transform(cut, lambda piece: _piece_entropy(piece, window)))


def _piece_entropy(value: Column, window: int) -> Column:
    """The highest entropy of a piece's windows.

    The sum of c * log2(c) over the character counts c of the window changes only by the character that leaves and the one that enters.
    """
    def term(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)

    def count(part: Column, char: Column) -> Column:
        return F.char_length(part) - F.char_length(F.replace(part, char, F.lit("")))

    def slide(seen: Column, start: Column) -> Column:
        leaves, enters = F.substring(value, start - 1, F.lit(1)), F.substring(value, start + window - 1, F.lit(1))
        kept = F.substring(value, start, F.lit(window - 1))  # what both windows share
        out, into = count(kept, leaves), count(kept, enters)
        total = seen["sum"] + term(out) - term(out + 1) + term(into + 1) - term(into)
        return F.struct(total.alias("sum"), F.least(seen["least"], total).alias("least"))

    first = F.substring(value, F.lit(1), F.lit(window))
    chars = F.array_distinct(F.split(first, ""))
    total = F.aggregate(chars, F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(term(count(first, c))))
    starts = F.when(F.char_length(value) > window, F.sequence(F.lit(2), F.char_length(value) - window + 1)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(starts, F.struct(total.alias("sum"), total.alias("least")), slide, lambda s: s["least"])
    return F.when(F.char_length(value) >= window, math.log2(window) - least / window).otherwise(0.0)


def find_secrets(documents: DataFrame, forms: tuple[SecretForm, ...] = KNOWN_FORMS, classes: tuple[CandidateClass, ...] = CANDIDATE_CLASSES,
                 allowed: tuple[str, ...] = ALLOWED, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``documents`` with the column ``secrets``: spans (start, order, end, kind) sorted by start, then by order of kind.

    Positions count code points and ends are exclusive. Spans of one kind never overlap, those of different kinds may. The allow
    list only holds back strings found by their entropy. Null texts have no spans; a column that is already called
    ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    harmless = "|".join(f"(?:{p})" for p in allowed)

    def long_enough(form: SecretForm):
        return lambda m: F.char_length(F.regexp_extract(m, form.pattern, form.group) if form.group else m) >= form.least

    def random_enough(candidates: CandidateClass):
        return lambda m: (~m.rlike(harmless) if allowed else F.lit(True)) & (window_entropy(m) >= candidates.bits)

    found = [_spans(text, f.pattern, i, f.kind, long_enough(f)) for i, f in enumerate(forms)]
    found += [_spans(text, c.pattern, len(forms) + i, c.kind, random_enough(c)) for i, c in enumerate(classes)]
    return documents.withColumn(out_col, F.array_sort(F.concat(*found)))


def redact_secrets(documents: DataFrame, mask: str = "[REDACTED]", text_col: str = "text") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; overlapping ones are replaced as one.

    All rows and columns stay, and texts without a secret are unchanged. ``n_chars``, where there is such a column, follows the text.
    """
    text, spans = F.col(text_col), F.col("__secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        return F.when(span["start"] >= seen["at"], F.struct(span["end"].alias("at"), F.concat(seen["out"], gap, F.lit(mask)).alias("out"))).otherwise(
            F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["out"].alias("out")))

    cut = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    out = find_secrets(documents, text_col=text_col, out_col="__secrets").withColumn(
        text_col, F.when(F.size(spans) > 0, cut).otherwise(text)).drop("__secrets")
    return out.withColumn("n_chars", F.char_length(text_col).cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else out
