"""Tables kept current from stored totals, on the given tables and on small made-up rows."""

import datetime as dt
import json

import pytest

from eventmart.operators import incremental, totals
from eventmart.plans import declared, engagement
from eventmart.sources import landing, loads, tables, workspace
from helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("job, sql", [
    (declared.refresh_declared_group, declared.VISIT_ACTIVITY_DAILY_SQL), (declared.expire_raw_log, engagement.DAILY_ENGAGEMENT_SQL)])
def test_matches_reference_sql(spark, sf_dir, odd_dir, duck, duck_odd, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_rows(duck, sql))
    assert_same_rows(job(spark, odd_dir), duck_rows(duck_odd, sql))


def test_declared_group_has_a_spine_and_an_audit(spark, odd_dir):
    stored = declared.refresh_declared_group(spark, odd_dir)
    spine = spark.table("int_visit_activity")
    assert {r[0] for r in spine.select("event_type").distinct().collect()} == {"product_search", "product_view", "product_order"}
    assert spine.groupBy("visit_id").agg({"event_seq": "max", "*": "count"}).where("`max(event_seq)` <> `count(1)`").isEmpty()
    nulls = {(r.model, r.column_name): r.failures for r in spark.table("audit_visit_activity_daily").collect()}
    assert nulls["int_visit_activity", "visit_id"] == spine.where("visit_id is null").count()
    assert nulls["mart_visit_activity_daily", "avg_results"] == stored.where("avg_results is null").count()


# Made-up events.
def raw_rows(spark, rows):
    data = [(name, at, json.dumps({"user_id": user, "product_id": "p", "dwell_time": dwell, "ts": ts})) for name, at, user, dwell, ts in rows]
    return spark.createDataFrame(data, "event_name string, ingested_at timestamp_ntz, data string")


MARCH, APRIL = dt.datetime(2026, 3, 30), dt.datetime(2026, 4, 2)
DAY = 1_774_800_000_000
OLD = [("product_view", MARCH, "u", 1.0, DAY), ("product_view", MARCH, "u", 2.0, DAY), ("product_click", MARCH, None, None, None), ("product_view", MARCH, "w", None, DAY)]
NEW = [("product_view", APRIL, "u", 6.0, DAY), ("product_order", APRIL, None, None, None), ("product_view", APRIL, "x", 1.0, DAY + 10**9)]


@pytest.fixture
def table():
    return declared.DeclaredTable.of(engagement.PRODUCT_IMPRESSIONS, engagement.PRODUCT_ENGAGEMENT_DAILY)


def test_a_refresh_that_broke_off_counts_nothing_twice(spark, odd_dir, table, monkeypatch):
    catalog, path = tables.read_catalog(spark, odd_dir), f"{workspace.new_run_dir(spark, 'totals')}/mart"
    expected = engagement.engagement_mart(raw_rows(spark, OLD + NEW), catalog).collect()
    declared.take_in(spark, path, table, raw_rows(spark, OLD), catalog, "old")
    untouched = declared.read_table(spark, path, table).where("user_id = 'w'").collect()
    with monkeypatch.context() as broken:
        broken.setattr(totals.loads, "tick_off", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            declared.take_in(spark, path, table, raw_rows(spark, NEW), catalog, "new")
    declared.take_in(spark, path, table, raw_rows(spark, NEW), catalog, "new")
    assert_same_rows(declared.read_table(spark, path, table), expected)
    assert declared.read_table(spark, path, table).where("user_id = 'w'").collect() == untouched
    files = loads.folder_names(spark, path)
    declared.take_in(spark, path, table, raw_rows(spark, NEW), catalog, "new")
    assert loads.folder_names(spark, path) == files
    assert_same_rows(declared.read_table(spark, path, table), expected)


def test_months_are_deleted_once_they_are_in_the_table(spark, odd_dir, table, monkeypatch):
    catalog, path = tables.read_catalog(spark, odd_dir), f"{workspace.new_run_dir(spark, 'months')}/mart"
    log = declared.MonthlyLog(spark, raw_rows(spark, OLD + NEW))
    with monkeypatch.context() as broken:
        broken.setattr(declared.MonthlyLog, "delete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            declared.expire_months(spark, log, path, table, catalog)
    assert log.months() == ["2026-03", "2026-04"]
    declared.expire_months(spark, log, path, table, catalog)
    assert log.months() == []
    assert_same_rows(declared.read_table(spark, path, table), engagement.engagement_mart(raw_rows(spark, OLD + NEW), catalog).collect())


def test_a_second_load_opens_only_new_landed_files(spark):
    run = workspace.new_run_dir(spark, "landing")
    records = spark.sql("""SELECT id AS body_id, 'product_view' AS event_name, timestamp_seconds(1772452800 + id) AS received_at, '{"a": 1}' AS data FROM range(5)""")
    landing.write_landing(records.where("body_id < 3"), f"{run}/landing")
    assert landing.load_raw_from_landing(spark, f"{run}/landing", f"{run}/raw").count() == 3
    # Old files now hold another event, which only a load that opens them again would see.
    folder = f"{run}/landing/event_name=product_view/date=2026-03-02"
    fs, where = incremental._fs(spark, folder)
    for status in fs.listStatus(where):
        name = status.getPath()
        if name.getName().endswith(".json"):
            out = fs.create(name, True)
            out.write(bytearray(b'{"body_id": 77, "ingested_at": "2026-03-02T12:00:00.000000+00:00", "data": {"b": 2}}'))
            out.close()
    landing.write_landing(records, f"{run}/landing")
    log = landing.load_raw_from_landing(spark, f"{run}/landing", f"{run}/raw")
    assert log.where("data like '%b%'").isEmpty() and log.count() == 5
    assert landing.load_raw_from_landing(spark, f"{run}/landing", f"{run}/raw").count() == 5
