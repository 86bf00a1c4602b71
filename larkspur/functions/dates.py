"""Date functions: formats, shifts, epoch milliseconds, fixed offsets and date ranges."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MILLIS = 86_400_000
# A day inside the first and last instant that a date can name, so that offsets stay in range.
DATED_MILLIS = (-62_135_510_400_000, 253_402_214_400_000)
DAY_START = "T00:00:00+0000"


def day_stamp(d: Column) -> Column:
    """``yyyy-MM-dd`` followed by ``T00:00:00+0000``."""
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(DAY_START))


def epoch_millis_of_day(d: Column) -> Column:
    """The date at 00:00 UTC in epoch milliseconds, whatever the session's time zone."""
    return F.unix_date(d).cast("long") * DAY_MILLIS


def date_at_offset(millis: Column, hours: int = 8) -> Column:
    """Calendar date of an epoch-millisecond instant at a fixed UTC offset, whatever the session's time zone.

    Null for instants outside the years 1 to 9999.
    """
    local = F.when(millis.between(*DATED_MILLIS), millis + hours * 3_600_000)
    return F.date_from_unix_date(((local - F.pmod(local, F.lit(DAY_MILLIS))) / DAY_MILLIS).cast("int"))


def move_range(start: Column, end: Column, new_start: Column) -> tuple[Column, Column]:
    """The range [start, end] moved to begin at ``new_start``, its length kept."""
    return new_start, F.date_add(new_start, F.datediff(end, start))


def days_between(start: Column, end: Column) -> Column:
    """Every date from start to end inclusive (empty when end < start)."""
    return F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(F.array())


def chunks(start: Column, end: Column, days: int) -> Column:
    """Adjacent [s, e] chunks of ``days`` days from start, the last one cut at end."""
    starts = F.when(end >= start, F.sequence(start, end, F.expr(f"INTERVAL {days} DAY"))).otherwise(F.array())
    return F.transform(starts, lambda s: F.struct(s.alias("start_dt"),
                                                  F.least(F.date_add(s, days - 1), end).alias("end_dt")))


def hours_before(start_ts: Column, end_ts: Column) -> Column:
    """Whole hours from start truncated to the hour while before end."""
    h0 = F.date_trunc("hour", start_ts)
    hours = F.when(end_ts > h0, F.sequence(h0, end_ts, F.expr("INTERVAL 1 HOUR"))).otherwise(F.array())
    return F.filter(hours, lambda h: h < end_ts)


# Placeholders of time-named file templates and the date patterns they stand for.
TEMPLATE_FIELDS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}


def fill_time_template(template: str, ts: Column) -> Column:
    """A file name from a template whose ``{year}``, ``{month}``, ``{day}`` and ``{hour}`` hold the
    zero-padded fields of ``ts``."""
    parts = []
    for piece in re.split(r"(\{[a-z]+\})", template):
        field = TEMPLATE_FIELDS.get(piece[1:-1]) if piece.startswith("{") else None
        if field:
            parts.append(F.date_format(ts, field))
        elif piece:
            parts.append(F.lit(piece))
    return F.concat(*parts)


def fill_time_template_py(template: str, when) -> str:
    """The same file name for a Python datetime."""
    py = {"year": "%Y", "month": "%m", "day": "%d", "hour": "%H"}
    return re.sub(r"\{([a-z]+)\}", lambda m: when.strftime(py[m.group(1)]) if m.group(1) in py else m.group(0),
                  template)


def template_topic(template: str, prefix: str = "log-") -> str:
    """Topic named from a file template: the prefix and the template's file name, braces removed."""
    return prefix + template.rsplit("/", 1)[-1].replace("{", "").replace("}", "")
