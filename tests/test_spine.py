import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmart.functions.time import minute_bucket
from eventmart.plans import engagement
from helpers import assert_same_rows


def naive_sequence(df, session):
    """Single-window numbering: the brute-force statement of event_seq."""
    w = Window.partitionBy(session).orderBy(F.col("ts").asc_nulls_first(),
                                            F.col("event_type").asc_nulls_first(),
                                            F.col("event_id").asc_nulls_first())
    return df.withColumn("event_seq", F.row_number().over(w))


def test_spine_matches_single_window(spark, sf_dir):
    spine = engagement.build_impressions_spine(spark, sf_dir)
    assert spine.columns == ["event_type", "event_id", "user_id", "request_id", "product_id",
                             "ts", "_ingested_at", "event_seq"]
    base = spine.drop("event_seq")
    expected = [tuple(r) for r in naive_sequence(base, "request_id").collect()]
    assert_same_rows(spine, expected)
    assert spark.table("int_product_impressions").count() == spine.count()


def test_visit_spine_matches_single_window(spark, odd_dir):
    spine = engagement.visit_spine(spark, odd_dir)
    expected = [tuple(r) for r in naive_sequence(spine.drop("event_seq"), "visit_id").collect()]
    assert_same_rows(spine, expected)
