import datetime as dt

from pyspark.sql import functions as F

from eventmart.operators import incremental as inc
from eventmart.plans import engagement, refresh
from helpers import assert_same_rows, duck_rows


def test_refresh_equals_full_build(spark, sf_dir, duck):
    assert_same_rows(refresh.refresh_engagement_mart(spark, sf_dir), duck_rows(duck, refresh.REFRESHED_MART_SQL))


def test_refresh_on_odd_rows_and_second_refresh_changes_nothing(spark, odd_dir, duck_odd):
    raw, catalog = refresh._inputs(spark, odd_dir)
    path = refresh.store_initial_mart(spark, raw, catalog, "odd_refresh")
    refresh.refresh_stored(spark, path, raw, catalog)
    first = inc.read_stored(spark, path, refresh.SCHEMA)
    assert_same_rows(first, duck_rows(duck_odd, refresh.REFRESHED_MART_SQL))
    before = sorted(map(tuple, first.collect()), key=str)
    report = refresh.refresh_stored(spark, path, raw, catalog)
    assert report["mark"] == report["new_mark"]
    assert sorted(map(tuple, inc.read_stored(spark, path, refresh.SCHEMA).collect()), key=str) == before


def test_interrupted_refresh_reruns_to_full_build(spark, odd_dir, duck_odd):
    raw, catalog = refresh._inputs(spark, odd_dir)
    path = refresh.store_initial_mart(spark, raw, catalog, "odd_interrupted")
    pipeline = engagement.daily_pipeline()
    # Simulate a refresh that rewrote some partitions but died before committing its mark.
    mark = inc.stored_mark(spark, path)
    keyed = engagement.mart_ops.derive_group_keys(engagement.mart_source(raw, catalog, pipeline),
                                                  pipeline.group_keys)
    delta = engagement.mart_ops.aggregate_groups(
        inc.affected_group_rows(keyed, refresh.KEYS, "_ingested_at", mark), pipeline)
    first_dates = delta.where(F.col("date") < F.lit(dt.date(2026, 4, 5)))
    scratch = f"{path}/_partial"
    first_dates.write.parquet(scratch)
    inc.upsert_by_key(spark, path, inc.read_stored(spark, scratch, refresh.SCHEMA), refresh.KEYS, "date",
                      refresh.SCHEMA, refresh.KEYS)
    assert inc.stored_mark(spark, path) == mark
    refresh.refresh_stored(spark, path, raw, catalog)
    assert_same_rows(inc.read_stored(spark, path, refresh.SCHEMA), duck_rows(duck_odd, refresh.REFRESHED_MART_SQL))


def test_high_water_mark(spark, sf_dir, duck):
    assert_same_rows(refresh.high_water_mark(spark, sf_dir), duck_rows(duck, refresh.HIGH_WATER_MARK_SQL))


def test_empty_mart_mark_is_floor(spark):
    empty = spark.createDataFrame([], refresh.SCHEMA)
    assert inc.high_water_mark(empty).first().mark == dt.datetime(1900, 1, 1)


def test_upsert_by_key(spark, sf_dir, duck):
    assert_same_rows(refresh.upsert_by_key(spark, sf_dir), duck_rows(duck, refresh.UPSERT_BY_KEY_SQL))


def test_upsert_rewrites_only_delta_partitions(spark, odd_dir):
    raw, catalog = refresh._inputs(spark, odd_dir)
    path = refresh.store_initial_mart(spark, raw, catalog, "odd_partitions")
    import glob
    import os
    local = path.replace("file:", "")
    before = {d: sorted(os.listdir(d)) for d in glob.glob(f"{local}/date=*")}
    delta = inc.read_stored(spark, path, refresh.SCHEMA).where(F.col("date") == F.lit(dt.date(2026, 3, 9)))
    delta_path = f"{path}/_d"
    delta.withColumn("orders", F.col("orders") + 1).write.parquet(delta_path)
    inc.upsert_by_key(spark, path, inc.read_stored(spark, delta_path, refresh.SCHEMA), refresh.KEYS, "date",
                      refresh.SCHEMA, refresh.KEYS)
    after = {d: sorted(os.listdir(d)) for d in glob.glob(f"{local}/date=*")}
    changed = [d for d in before if before[d] != after.get(d)]
    assert changed == [f"{local}/date=2026-03-09"]


def test_backfill(spark, sf_dir, duck):
    assert_same_rows(refresh.backfill_mart_dates(spark, sf_dir), duck_rows(duck, refresh.BACKFILL_MART_DATES_SQL))


def test_touched_groups(spark, sf_dir, duck):
    assert_same_rows(refresh.refresh_touched_groups(spark, sf_dir),
                     duck_rows(duck, refresh.REFRESH_TOUCHED_GROUPS_SQL))


def test_strict_mark_misses(spark, sf_dir, duck):
    assert_same_rows(refresh.strict_mark_misses(spark, sf_dir), duck_rows(duck, refresh.STRICT_MARK_MISSES_SQL))


def test_replay_equals_full_build(spark, odd_dir, duck_odd):
    assert_same_rows(refresh.replay_daily_refreshes(spark, odd_dir), duck_rows(duck_odd, refresh.REFRESHED_MART_SQL))


def test_stage_new_rows_equals_full_staging(spark, sf_dir):
    got = refresh.stage_new_rows(spark, sf_dir)
    want = engagement.stage_product_view(spark, sf_dir)
    assert_same_rows(got, [tuple(r) for r in want.collect()], places=9)


def test_affected_group_rows(spark, sf_dir):
    spine = refresh.keyed_spine(spark, sf_dir).collect()
    touched = {(r.user_id, r.product_id, r.date) for r in spine if r._ingested_at > refresh.AUDIT_MARK}
    expected = [tuple(r)[:-1] for r in spine if (r.user_id, r.product_id, r.date) in touched]
    assert_same_rows(refresh.affected_group_rows(spark, sf_dir), expected)


def test_touched_days_are_picked_without_a_join(spark):
    # Made-up rows: a and b have late rows, on one of two days.
    days, late = (dt.date(2026, 3, 1), dt.date(2026, 3, 2)), refresh.AUDIT_MARK + dt.timedelta(days=1)
    rows = [(u, d, refresh.CUT) for u in ("a", "b", "c", None) for d in (*days, None)] + [("a", days[0], late), ("b", None, late), (None, None, late)]
    source = spark.createDataFrame(rows, "u string, date date, t timestamp_ntz")
    found = inc.affected_group_rows(source, ["u", "date"], "t", refresh.AUDIT_MARK, prune_key="date")
    touched = {r[:2] for r in rows if r[2] == late}
    assert_same_rows(found, [r for r in rows if r[:2] in touched])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") == 1
