"""The rolling window calendar: train cuts, one test cut, a label window and look-backs each.

The calendar is a parameter table. Its size depends only on the number of cuts and look-backs,
never on the data, so it is built on the driver and shipped to executors as a broadcast table or
as literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALENDAR_SCHEMA = T.StructType([
    T.StructField("ds_kind", T.StringType()),
    T.StructField("cut_no", T.IntegerType()),
    T.StructField("anchor_dt", T.DateType()),
    T.StructField("window", T.StringType()),
    T.StructField("lookback", T.IntegerType()),
    T.StructField("start_dt", T.DateType()),
    T.StructField("end_dt", T.DateType()),
])


@dataclass(frozen=True)
class CalendarSpec:
    """History ``[lo, hi]``, target ``[s, e]``, number of train cuts, step in days, look-backs."""

    history: tuple[dt.date, dt.date]
    target: tuple[dt.date, dt.date]
    n: int
    step: int
    lookbacks: tuple[int, ...]


# The shop's standard calendar: a year of history, an August-September target, 30 cuts three
# days apart and seven look-backs.
SHOP_CALENDAR = CalendarSpec(
    history=(dt.date(2015, 7, 1), dt.date(2016, 6, 30)),
    target=(dt.date(2016, 8, 1), dt.date(2016, 10, 1)),
    n=30, step=3, lookbacks=(3, 6, 13, 20, 27, 29, 59),
)


@dataclass
class Cut:
    ds_kind: str
    cut_no: int
    anchor: dt.date
    label: tuple[dt.date, dt.date]
    lookbacks: list[tuple[int, dt.date, dt.date]] = field(default_factory=list)


@dataclass
class Calendar:
    spec: CalendarSpec
    cuts: list[Cut]

    def rows(self) -> list[tuple]:
        out = []
        for c in self.cuts:
            out.append((c.ds_kind, c.cut_no, c.anchor, "label", None, c.label[0], c.label[1]))
            for k, s, e in c.lookbacks:
                out.append((c.ds_kind, c.cut_no, c.anchor, "lookback", k, s, e))
        return out

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), CALENDAR_SCHEMA)

    def positions(self) -> int:
        """Window positions per cut: 0 is the label window, j is the j-th look-back of the spec."""
        return 1 + len(self.spec.lookbacks)

    def window_positions(self) -> list[tuple[int, int]]:
        """(cut index, position) of every window of the calendar."""
        return [(ci, 0) for ci in range(len(self.cuts))] + [
            (ci, 1 + self.spec.lookbacks.index(k)) for ci, c in enumerate(self.cuts) for k, _, _ in c.lookbacks]

    def day_rows(self) -> list[tuple]:
        """(day, cut index, position, window start) for every day of every window."""
        out = []
        for ci, c in enumerate(self.cuts):
            wins = [(0, c.label[0], c.label[1])]
            for k, s, e in c.lookbacks:
                wins.append((1 + self.spec.lookbacks.index(k), s, e))
            for pos, s, e in wins:
                d = s
                while d <= e:
                    out.append((d, ci, pos, s))
                    d += dt.timedelta(days=1)
        return out

    def days_frame(self, spark: SparkSession) -> DataFrame:
        """``day_rows`` as (pay_dt, _cut, _pos, _start)."""
        schema = T.StructType([T.StructField("pay_dt", T.DateType()), T.StructField("_cut", T.IntegerType()),
                               T.StructField("_pos", T.IntegerType()), T.StructField("_start", T.DateType())])
        return spark.createDataFrame(self.day_rows(), schema)

    def windows_frame(self, spark: SparkSession) -> DataFrame:
        """One row per window: (_cut, _pos, ds_kind, cut_no, anchor_dt, window, lookback, start_dt, end_dt)."""
        rows = []
        for ci, c in enumerate(self.cuts):
            rows.append((ci, 0, c.ds_kind, c.cut_no, c.anchor, "label", None, c.label[0], c.label[1]))
            for k, s, e in c.lookbacks:
                rows.append((ci, 1 + self.spec.lookbacks.index(k), c.ds_kind, c.cut_no, c.anchor, "lookback", k, s, e))
        schema = T.StructType([T.StructField("_cut", T.IntegerType()), T.StructField("_pos", T.IntegerType()),
                               *CALENDAR_SCHEMA.fields])
        return spark.createDataFrame(rows, schema)


def build_calendar(spec: CalendarSpec, data_range: tuple[dt.date, dt.date] | None = None) -> Calendar:
    """Cuts for ``spec``, with the history clipped to ``data_range`` when given.

    H = min(hi, s - 1), L = e - s and G = e - H. An anchor ``a`` has the label window
    ``[a - L, a]`` and look-back k ``[a - G - k, a - G]``. Look-backs starting before ``lo`` are
    dropped and a cut with none left ends the series. More than ``n`` candidates: the first
    ``n``; otherwise only the cuts that kept every look-back. The test anchor is ``e``.
    """
    lo, hi = spec.history
    if data_range is not None and data_range[0] is not None:
        lo, hi = max(lo, data_range[0]), min(hi, data_range[1])
    s, e = spec.target
    day = dt.timedelta(days=1)
    h = min(hi, s - day)
    big_l = (e - s).days
    big_g = (e - h).days

    def windows(a: dt.date) -> list[tuple[int, dt.date, dt.date]]:
        end = a - dt.timedelta(days=big_g)
        return [(k, end - dt.timedelta(days=k), end) for k in spec.lookbacks if end - dt.timedelta(days=k) >= lo]

    candidates = []
    i = 0
    while True:
        a = h - dt.timedelta(days=i * spec.step)
        lbs = windows(a)
        if not lbs:
            break
        candidates.append((a, lbs))
        i += 1
    if len(candidates) > spec.n:
        chosen = candidates[: spec.n]
    else:
        chosen = [c for c in candidates if len(c[1]) == len(spec.lookbacks)]
    cuts = [Cut("train", no, a, (a - dt.timedelta(days=big_l), a), lbs) for no, (a, lbs) in enumerate(chosen, 1)]
    cuts.append(Cut("test", 1, e, (e - dt.timedelta(days=big_l), e), windows(e)))
    return Calendar(spec, cuts)


def pay_date_range(order_items: DataFrame) -> tuple[dt.date, dt.date]:
    """The first and last pay_dt (a one-row aggregate)."""
    row = order_items.agg(F.min("pay_dt").alias("lo"), F.max("pay_dt").alias("hi")).first()
    return row["lo"], row["hi"]
