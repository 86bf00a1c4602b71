"""Text functions used on log lines: limited splits, fields, patterns and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(c: Column, sep_regex: str, n: int) -> Column:
    """The n-th (1-based) field of ``c`` split on ``sep_regex``, or null when there is none."""
    return F.try_element_at(F.split(c, sep_regex), F.lit(n))


def head_split(c: Column, sep_regex: str) -> tuple[Column, Column]:
    """The text before the first separator (the whole text without one) and the rest (or null)."""
    parts = F.split(c, sep_regex, 2)
    return parts[0], F.try_element_at(parts, F.lit(2))


def field_count(c: Column, sep_regex: str) -> Column:
    """Number of fields, empty ones included."""
    return F.size(F.split(c, sep_regex, -1))


def trailing_number(c: Column, prefix: str) -> Column:
    """Digits of a trailing ``<prefix><digits>``, or null."""
    pattern = f"{prefix}([0-9]+)$"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def mask_digits_after(c: Column, marker: str) -> Column:
    """Replace each run of digits directly after ``marker`` by ``*``."""
    return F.regexp_replace(c, f"({marker})[0-9]+", "$1*")
