from pyspark.sql import functions as F

from eventmart.plans import engagement, models
from eventmart.sources import tables
from helpers import assert_same_rows, duck_rows


def test_declarative_mart(spark, sf_dir, duck):
    assert_same_rows(models.declarative_mart_from_spec(spark, sf_dir), duck_rows(duck, models.PRODUCT_DAILY_SQL))


def test_model_views_count_each_model(spark, odd_dir):
    got = {r.view_name: r.row_count for r in models.model_views(spark, odd_dir).collect()}
    catalog = tables.read_catalog(spark, odd_dir)
    raw = tables.read_raw_events(spark, odd_dir)
    assert got["raw_events"] == raw.count()
    for event in catalog:
        assert got[f"stg_{event}"] == raw.where(F.col("event_name") == event).count()
        assert spark.sql(f"SELECT count(*) FROM stg_{event}").first()[0] == got[f"stg_{event}"]
    assert got["int_product_impressions"] == raw.where(F.col("event_name").isin(
        "product_view", "product_click", "product_add_to_cart", "product_order")).count()
    assert got["mart_product_engagement_daily"] == engagement.engagement_mart(raw, catalog).count()


def test_stage_all_events(spark, odd_dir):
    got = {r.event_name: r for r in engagement.stage_all_events(spark, odd_dir).collect()}
    for event in tables.read_catalog(spark, odd_dir):
        staged = engagement.stage_declared(spark, odd_dir, event)
        rows = staged.collect()
        assert got[event].staged_rows == len(rows)
        assert got[event].distinct_event_ids == len({r.event_id for r in rows if r.event_id is not None})
        assert got[event].null_ts == sum(1 for r in rows if r.ts is None)
        assert spark.table(f"stg_{event}").count() == len(rows)


def test_audit_counts_nulls_per_column(spark, odd_dir):
    got = {(r.model, r.column_name): r.failures for r in models.audit_not_null_layers(spark, odd_dir).collect()}
    catalog = tables.read_catalog(spark, odd_dir)
    for event, spec in catalog.items():
        rows = engagement.stage_declared(spark, odd_dir, event).collect()
        for c in ["event_id", *spec.field_names]:
            assert got[(f"stg_{event}", c)] == sum(1 for r in rows if r[c] is None)
    raw = tables.read_raw_events(spark, odd_dir)
    mart = engagement.engagement_mart(raw, catalog).collect()
    for c in ["user_id", "product_id", "date", "impressions", "avg_dwell_time", "clicks", "add_to_carts", "orders"]:
        assert got[("mart_product_engagement_daily", c)] == sum(1 for r in mart if r[c] is None)
    assert ("mart_product_engagement_daily", "_ingested_at") not in got
    assert ("int_product_impressions", "event_seq") not in got
