"""Window calendar and feature tables against independent statements and hand-derived values."""

from __future__ import annotations

import datetime as dt

from compare import assert_same, duck_rows
from larkspur.plans import features
from larkspur.plans.calendar import SHOP_CALENDAR, CalendarSpec, build_calendar
from larkspur.plans.sql_text import statement
from larkspur.workspace import read_table


def test_calendar_counts_and_edges():
    base = dict(history=(dt.date(2015, 7, 1), dt.date(2016, 6, 30)),
                target=(dt.date(2016, 8, 1), dt.date(2016, 10, 1)), step=3,
                lookbacks=(3, 6, 13, 20, 27, 29, 59))
    for n, want in [(30, 30), (89, 89), (90, 72)]:
        cal = build_calendar(CalendarSpec(n=n, **base))
        assert sum(c.ds_kind == "train" for c in cal.cuts) == want
    cal = build_calendar(SHOP_CALENDAR)
    first, second, last = cal.cuts[0], cal.cuts[1], cal.cuts[29]
    assert first.label == (dt.date(2016, 4, 30), dt.date(2016, 6, 30))
    assert first.lookbacks[0][2] == dt.date(2016, 3, 29)
    assert second.label == (dt.date(2016, 4, 27), dt.date(2016, 6, 27))
    assert last.label == (dt.date(2016, 2, 3), dt.date(2016, 4, 4))
    assert last.lookbacks[0][2] == dt.date(2016, 1, 2)
    test = cal.cuts[-1]
    assert test.ds_kind == "test" and test.label == (dt.date(2016, 8, 1), dt.date(2016, 10, 1))
    lbs = {k: (s, e) for k, s, e in test.lookbacks}
    assert lbs[3] == (dt.date(2016, 6, 27), dt.date(2016, 6, 30))
    assert lbs[59] == (dt.date(2016, 5, 2), dt.date(2016, 6, 30))


def test_customer_window_spend_matches_statement(spark, sf01):
    got = features.customer_window_spend_job(spark, sf01)
    cols, rows = duck_rows(statement("customer_window_spend"), sf01, ["order_items"])
    assert_same(got, cols, rows, digits=4)
