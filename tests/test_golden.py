"""Hand-made scenarios: late arrivals, a row at the mark, and clock changes."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from eventmart.functions.time import local_date
from eventmart.operators import incremental as inc
from eventmart.plans import engagement
from test_streaming import BATCHES, EVENTS, raw_frame


def stored_rows(spark, path):
    return {(r.user_id, r.product_id, r.date): r
            for r in inc.read_stored(spark, path, engagement.MART_SCHEMA).collect()}


def refresh(spark, path, rows):
    pipeline = engagement.daily_pipeline()
    source = engagement.mart_source(raw_frame(spark, rows), EVENTS, pipeline)
    return inc.refresh_mart(spark, path, source, pipeline, engagement.MART_SCHEMA)


def test_batches_with_a_strict_mark(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mart"
    seen = list(BATCHES[0])
    refresh(spark, path, seen)
    after_one = stored_rows(spark, path)
    first = after_one[("u1", "p1", dt.date(2024, 1, 15))]
    assert (first.impressions, first.avg_dwell_time) == (2, 3.0)
    assert first._ingested_at == dt.datetime(2024, 1, 16, 5, 0, 0)
    # The view at 04:59:59 UTC is still the 15th in Toronto; 05:00:00 is the 16th.
    assert after_one[("u1", "p1", dt.date(2024, 1, 16))].impressions == 1
    cart = after_one[("u2", "p1", dt.date(2024, 1, 16))]
    assert (cart.impressions, cart.avg_dwell_time, cart.add_to_carts, cart.orders) == (0, None, 1, 1)

    seen += BATCHES[1]
    refresh(spark, path, seen)
    after_two = stored_rows(spark, path)
    late = after_two[("u1", "p1", dt.date(2024, 1, 15))]
    assert (late.impressions, late.avg_dwell_time, late.clicks) == (3, 5.0, 1)
    assert late._ingested_at == dt.datetime(2024, 1, 18)
    assert len(after_two) == 4

    # Batch three holds a click arriving exactly at the stored mark: a strict
    # mark misses it, although a full build counts it.
    seen_with_click = seen + [BATCHES[2][0]]
    refresh(spark, path, seen_with_click)
    assert ("u4", "p2", dt.date(2024, 1, 18)) not in stored_rows(spark, path)
    full = engagement.engagement_mart(raw_frame(spark, seen_with_click), EVENTS)
    assert full.count() == 5


def test_reporting_day_across_clock_changes(spark):
    cases = [("2024-03-10 05:00:00", dt.date(2024, 3, 10)), ("2024-03-10 04:59:59", dt.date(2024, 3, 9)),
             ("2024-03-11 04:00:00", dt.date(2024, 3, 11)), ("2024-03-11 03:59:59", dt.date(2024, 3, 10)),
             ("2024-11-03 04:00:00", dt.date(2024, 11, 3)), ("2024-11-03 03:59:59", dt.date(2024, 11, 2)),
             ("2024-11-04 05:00:00", dt.date(2024, 11, 4)), ("2024-11-04 04:59:59", dt.date(2024, 11, 3))]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.d for r in df.select(local_date(F.col("t").cast("timestamp_ntz"), "America/Toronto").alias("d"))
           .collect()]
    assert got == [d for _, d in cases]
