"""Sessions from pauses, anonymous visitors and experiments, against reference SQL and made-up rows."""

import datetime as dt

import pytest

from eventmart.plans import visitors
from eventmart.sources import workspace
from helpers import assert_same_rows, duck_rows, parses, reads

JOBS = [(visitors.inactivity_sessions, visitors.INACTIVITY_SESSIONS_SQL), (visitors.resolve_anonymous_users, visitors.RESOLVED_ENGAGEMENT_SQL),
        (visitors.experiment_results, visitors.EXPERIMENT_RESULTS_SQL)]
AT = dt.datetime(2026, 3, 1, 12)


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, sf_dir, odd_dir, duck, duck_odd, job, sql):
    for folder, con in ((sf_dir, duck), (odd_dir, duck_odd)):
        found = job(spark, folder)
        columns = [c[0] for c in con.execute(sql).description]
        assert_same_rows(found.select(*columns), duck_rows(con, sql))
        assert not found.isEmpty()


def test_a_pause_of_half_an_hour_ends_no_session(spark):
    # Made-up events: minutes and microseconds after the start.
    times = [(0, 0), (30, 0), (59, 999_999), (60, 0), (90, 1), (90, 1), (200, 5)]
    rows = [(user, AT + dt.timedelta(minutes=m, microseconds=us)) for user in ("u", None) for m, us in times]
    found = visitors.with_session_start(spark.createDataFrame(rows, "who string, ts timestamp_ntz"), ["who"]).collect()
    assert len(found) == len(rows)
    late, last = AT + dt.timedelta(minutes=90, microseconds=1), AT + dt.timedelta(minutes=200, microseconds=5)
    assert all(r.started_at == (last if r.ts >= last else late if r.ts >= late else AT) for r in found)


def test_only_visits_with_one_known_user_resolve(spark):
    # Made-up visits.
    rows = [("anonymous", "a"), (None, "a"), ("u", "a"), ("u", "a"), ("anonymous", "b"), ("u", "b"), ("w", "b"), ("anonymous", None), ("u", None), (None, "c"), ("anonymous", "c")]
    found = visitors.resolve_users(spark.createDataFrame(rows, "user_id string, visit_id string")).collect()
    assert sorted(map(str, ((r.visit_id, r.user_id, r.resolved) for r in found))) == sorted(map(str, [
        ("a", "u", True), ("a", "u", True), ("a", "u", False), ("a", "u", False), ("b", "anonymous", False), ("b", "u", False), ("b", "w", False),
        (None, "anonymous", False), (None, "u", False), ("c", None, False), ("c", "anonymous", False)]))


@pytest.mark.parametrize("job, texts", [(visitors.inactivity_sessions, 1), (visitors.experiment_results, 2)])
def test_stored_events_parse_each_text_once(spark, small_dir, monkeypatch, job, texts):
    stored, cut = [], workspace.cut_lineage
    monkeypatch.setattr(workspace, "cut_lineage", lambda df: stored.append(parses(df)) or cut(df))
    job(spark, small_dir)
    assert stored == [texts]


def test_stored_events_read_each_time_once(spark, small_dir, monkeypatch):
    stored, cut = [], workspace.cut_lineage
    monkeypatch.setattr(workspace, "cut_lineage", lambda df: stored.append(reads(df, "ts")) or cut(df))
    visitors.inactivity_sessions(spark, small_dir)
    assert stored == [1]
