from eventmart.plans import engagement as e
from helpers import assert_same_rows, duck_rows


def test_daily_mart_matches_reference(spark, sf_dir, duck):
    got = e.build_engagement_mart(spark, sf_dir)
    assert got.columns == ["_ingested_at", "user_id", "product_id", "date", "impressions",
                           "avg_dwell_time", "clicks", "add_to_carts", "orders"]
    assert_same_rows(got, duck_rows(duck, e.DAILY_ENGAGEMENT_SQL))


def test_daily_mart_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(e.build_engagement_mart(spark, odd_dir), duck_rows(duck_odd, e.DAILY_ENGAGEMENT_SQL))


def test_weekly_hourly_user_marts(spark, sf_dir, duck):
    assert_same_rows(e.engagement_weekly(spark, sf_dir), duck_rows(duck, e.WEEKLY_ENGAGEMENT_SQL))
    assert_same_rows(e.engagement_hourly_by_product(spark, sf_dir),
                     duck_rows(duck, e.HOURLY_PRODUCT_ENGAGEMENT_SQL))
    assert_same_rows(e.user_engagement_daily(spark, sf_dir), duck_rows(duck, e.USER_DAILY_ENGAGEMENT_SQL))


def test_null_key_groups(spark, sf_dir, duck):
    assert_same_rows(e.null_key_groups(spark, sf_dir), duck_rows(duck, e.NULL_KEY_GROUPS_SQL))
