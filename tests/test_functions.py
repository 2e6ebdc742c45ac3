"""Column expressions: strict time parsing, calendar month durations and rounding."""

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderlog.functions import (
    duration_months,
    normalize_region,
    parse_event_time,
    recode_contract_type,
    round_half_even,
)


def test_parse_event_time_accepts_only_real_iso_times(spark):
    texts = [
        ("2019-02-28", dt.datetime(2019, 2, 28)),
        ("2019-02-28 12:30:01", dt.datetime(2019, 2, 28, 12, 30, 1)),
        ("2020-02-29", dt.datetime(2020, 2, 29)),
        ("2019-02-30", None),
        ("0000-00-00", None),
        ("31/12/2019", None),
        ("20200115", None),
        ("n.d.", None),
        (" 2019-01-01", None),
        ("2019-01-01 ", None),
        ("2019-1-01", None),
        ("2019-02-28 24:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [e for _, e in texts]


MONTH_EXAMPLES = [
    ("2020-01-31 00:00:00", "2020-02-29 00:00:00", 1.0),
    ("2020-02-29 00:00:00", "2021-02-28 00:00:00", 12.0),
    ("2021-01-31 00:00:00", "2021-03-01 00:00:00", 1 + 1 / 30),
    ("2021-02-28 00:00:00", "2021-03-31 00:00:00", 1.1),
    ("2021-01-01 00:00:00", "2021-01-31 00:00:00", 1.0),
    ("2021-01-15 00:00:00", "2021-03-10 00:00:00", 1 + 23 / 30),
    ("2021-01-01 12:00:00", "2021-01-02 11:00:00", 0.0),
    ("2021-03-05 08:00:00", "2021-03-05 08:00:00", 0.0),
]


def _months_by_calendar(s: dt.datetime, e: dt.datetime) -> float:
    """Whole calendar months (day clipped to month end) plus whole remaining days / 30."""

    def add_months(t, m):
        y, mo = divmod(t.month - 1 + m, 12)
        y += t.year
        mo += 1
        last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][mo - 1]
        return t.replace(year=y, month=mo, day=min(t.day, last))

    m = (e.year - s.year) * 12 + e.month - s.month
    while m > 0 and add_months(s, m) > e:
        m -= 1
    return m + ((e - add_months(s, m)) // dt.timedelta(days=1)) / 30


def test_duration_months_examples(spark):
    df = spark.createDataFrame(MONTH_EXAMPLES, "s string, e string, x double")
    out = df.select(
        duration_months(F.col("s").cast("timestamp_ntz"), F.col("e").cast("timestamp_ntz")).alias("d"), "x"
    ).collect()
    for row in out:
        assert math.isclose(row.d, row.x, rel_tol=0, abs_tol=1e-12)


@settings(max_examples=25, deadline=None)
@given(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
    st.integers(min_value=0, max_value=4000 * 24 * 3600),
)
def test_duration_months_matches_calendar_rule(spark, start, seconds):
    start = start.replace(microsecond=0)
    end = start + dt.timedelta(seconds=seconds)
    df = spark.createDataFrame([(start, end)], "s timestamp_ntz, e timestamp_ntz")
    got = df.select(duration_months("s", "e")).first()[0]
    assert math.isclose(got, _months_by_calendar(start, end), abs_tol=1e-12)


def test_round_half_even_matches_numpy(spark):
    values = [i / 1000 for i in range(0, 20000, 7)] + [0.125, 0.375, 2.675, 1.005, -0.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_literal_cleaning_is_ordered_and_case_sensitive(spark):
    rows = [
        ("SERVIZI E LAVORI", "SEZIONE REGIONALE  PIEMONTE"),
        ("FORNITURE", "SEZIONE REGIONALE PROVINCIA AUTONOMA DI TRENTO"),
        ("lavori", "sezione regionale lazio"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, r string")
    got = df.select(recode_contract_type("t"), normalize_region("r")).collect()
    assert [tuple(r) for r in got] == [
        ("S E W", "PIEMONTE"),
        ("U", "PA TRENTO"),
        ("lavori", "sezione regionale lazio"),
        (None, None),
    ]
