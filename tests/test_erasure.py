"""Erased users leave no row in any table, and the metric tables equal full builds of what remains."""

import datetime as dt
from collections import defaultdict

import pytest

from eventmart.operators import incremental as inc
from eventmart.operators import mart as mart_ops
from eventmart.plans import engagement, erasure
from eventmart.sources import tables, workspace
from eventmart.specs import pipeline_from_dict
from helpers import assert_same_rows, parses
from reference_validator import parse_single

CUT = dt.datetime(2026, 4, 1)


def owner_of(text, inner):
    value = parse_single(text)[1]
    value = value.get("data") if inner and isinstance(value, dict) else value
    user = value.get("user_id") if isinstance(value, dict) else None
    return user if isinstance(user, str) else None


def read_all(spark, folder):
    return {"raw_events": tables.read_raw_events(spark, folder), "landed_objects": tables.read_landed_objects(spark, folder), "request_bodies": tables.read_request_bodies(spark, folder)}


def expected_receipt(rows):
    seen, counts = {}, defaultdict(lambda: [0, 0, 0])
    for k, (name, (column, inner, arrival)) in enumerate(erasure.OWNED.items()):
        for row in rows[name].selectExpr(column, f"date_format({arrival}, 'yyyy-MM-dd HH:mm:ss.SSSSSS') AS at").collect():
            user = owner_of(row[0], inner)
            if user is not None:
                counts[user][k] += 1
                seen[user] = max(seen.get(user, ""), row.at)
    return [(u, dt.datetime.fromisoformat(at), *counts[u]) for u, at in seen.items() if at < str(CUT)]


def test_receipt_matches_brute_force(spark, sf_dir, odd_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    for folder in (sf_dir, odd_dir):
        found = erasure.erase_inactive_users(spark, folder)
        spark.conf.set("spark.sql.session.timeZone", "UTC")  # for the instants that the plain version reads
        try:
            expected = expected_receipt(read_all(spark, folder))
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
        assert expected
        assert_same_rows(found, expected)


def test_a_run_that_broke_off_ends_the_same_and_leaves_nobody_to_erase(spark, odd_dir, monkeypatch):
    rows, catalog, root = read_all(spark, odd_dir), tables.read_catalog(spark, odd_dir), workspace.new_run_dir(spark, "erase")
    pipelines = {name: (pipeline_from_dict(spec), partition) for name, (spec, partition) in erasure.METRIC_TABLES.items()}
    full = lambda log, pipeline: mart_ops.aggregate_groups(erasure.metric_rows(log, catalog, pipeline), pipeline)
    for name, (pipeline, partition) in pipelines.items():
        inc.write_partitioned(full(rows["raw_events"], pipeline), f"{root}/marts/{name}", partition)
    with monkeypatch.context() as broken:
        broken.setattr(erasure, "forget_groups", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_users(spark, rows, catalog, root)
    receipt = erasure.erase_users(spark, rows, catalog, root)
    stored = {name: spark.read.parquet(path) for name, path in erasure.loads.finished_loads(spark, f"{root}/tables").items()}
    for name, count in erasure.COUNTS.items():
        assert stored[name].count() == rows[name].count() - receipt.agg({count: "sum"}).first()[0]
    for name, (pipeline, _) in pipelines.items():
        assert_same_rows(inc.read_stored(spark, f"{root}/marts/{name}", engagement.mart_schema(pipeline)), full(stored["raw_events"], pipeline).collect())
    assert erasure.inactive_users(erasure.with_owner(stored), erasure.LAST_SEEN_BEFORE).isEmpty()


def test_choosing_rows_by_owner_parses_no_text_again(spark, odd_dir):
    # One parse for the value, two that show whether the text holds anything else.
    for owned in erasure.with_owner(read_all(spark, odd_dir)).values():
        assert parses(owned.where("__owner is not null and __owner > 'u'")) == 3
