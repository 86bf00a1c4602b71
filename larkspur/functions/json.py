"""JSON text: fields, envelopes and compact printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_field(text: Column, path: str) -> Column:
    """The value at a ``$.a.b`` path (objects and arrays as JSON text); null when invalid or absent."""
    return F.get_json_object(text, path)


def unwrap(text: Column, *paths: str) -> Column:
    """Follow a chain of paths, each applied to the JSON text found by the previous one."""
    out = text
    for p in paths:
        out = F.get_json_object(out, p)
    return out


def compact_json(*cols: Column | str) -> Column:
    """A compact JSON object of the columns; null fields are omitted."""
    return F.to_json(F.struct(*cols))
