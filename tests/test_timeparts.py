"""UTC calendar parts against Python's own datetime arithmetic, on generated instants."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from trackside.functions import timeparts

UTC = dt.timezone.utc
INSTANTS = st.datetimes(
    min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31, 23, 59, 59, 999999)
).map(lambda d: d.replace(tzinfo=UTC))


@settings(max_examples=1, deadline=None)
@given(st.lists(INSTANTS, min_size=50, max_size=50))
def test_parts_match_python(spark, instants):
    instants += [
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        dt.datetime(1970, 1, 1, tzinfo=UTC),
        dt.datetime(2024, 2, 29, 23, 0, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(t,) for t in instants] + [(None,)], "ts timestamp")
    got = df.select(
        "ts",
        timeparts.utc_date("ts").alias("d"),
        timeparts.utc_hour_bucket("ts").alias("h"),
        timeparts.utc_time_of_day("ts").alias("t"),
        timeparts.utc_day_text("ts").alias("x"),
        timeparts.utc_partition_label("ts").alias("p"),
        timeparts.utc_timestamp_text("ts").alias("s"),
    ).collect()
    for row in got:
        if row.ts is None:
            assert (row.d, row.h, row.t, row.x, row.p, row.s) == (None,) * 6
            continue
        u = row.ts.replace(tzinfo=UTC) if row.ts.tzinfo is None else row.ts.astimezone(UTC)
        assert row.d == u.date()
        assert row.h == u.strftime("%H:00:00")
        assert row.t == u.strftime("%H:%M:%S.%f")
        assert row.x == u.strftime("%Y-%m-%d")
        assert row.p == u.strftime("%Y%m%d")
        frac = f".{u.microsecond:06d}" if u.microsecond else ""
        assert row.s == u.strftime("%Y-%m-%d %H:%M:%S") + frac + "+00:00"
