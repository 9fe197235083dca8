"""Time helpers give the same answer in any session zone (the test session
runs in America/Los_Angeles, whose spring gap is 2026-03-08 02:00-03:00)."""

import datetime as dt

from pyspark.sql import functions as F

from eventmart.functions import time as tm

EPOCH = dt.datetime(1970, 1, 1)
TIMES = [dt.datetime(2026, 3, 8, 2, 41, 22, 310503), dt.datetime(2026, 3, 8, 2, 0),
         dt.datetime(2026, 11, 1, 1, 30, 0, 5), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
         dt.datetime(1970, 1, 21, 12, 0), dt.datetime(2026, 4, 30, 23, 59, 59)]


def frame(spark):
    return spark.createDataFrame([(t.isoformat(sep=" "),) for t in TIMES], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("ts"))


def micros(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def test_round_trips_and_fields(spark):
    out = frame(spark).select(
        "ts", tm.ntz_to_micros(F.col("ts")).alias("us"),
        tm.micros_to_ntz(tm.ntz_to_micros(F.col("ts"))).alias("back"),
        tm.truncate_hour(F.col("ts")).alias("hour"),
        tm.format_micros_text(F.col("ts")).alias("text"),
        tm.minute_bucket(F.col("ts")).alias("minute")).collect()
    for r in out:
        assert r.us == micros(r.ts)
        assert r.back == r.ts
        assert r.hour == r.ts.replace(minute=0, second=0, microsecond=0)
        assert r.text == r.ts.strftime("%Y-%m-%d %H:%M:%S.%f")
        assert r.minute == micros(r.ts) // 60_000_000


def test_epoch_units_and_range(spark):
    df = spark.createDataFrame([(1772937682310,), (-1,), (9_223_372_036_854_775_807,), (None,)], "v bigint")
    got = [r.t for r in df.select(tm.epoch_to_timestamp(F.col("v"), "ms").alias("t")).collect()]
    assert got[0] == EPOCH + dt.timedelta(milliseconds=1772937682310)
    assert got[1] == EPOCH - dt.timedelta(milliseconds=1)
    assert got[2] is None and got[3] is None


def test_utc_wall_clock_of_instants(spark):
    df = spark.createDataFrame([("2026-03-08T02:41:22.310503+00:00",), ("2026-03-08T10:00:00-05:00",)], "s string")
    got = [r.t for r in df.select(tm.utc_wall_clock(F.to_timestamp("s")).alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 8, 2, 41, 22, 310503), dt.datetime(2026, 3, 8, 15, 0)]
