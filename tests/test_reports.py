import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from eventmart.plans import hygiene, reports
from eventmart.sources import workspace
from helpers import assert_same_rows, duck_rows, parses, reads

EXACT = [
    ("product_funnel_daily", reports.product_funnel_daily, reports.PRODUCT_FUNNEL_DAILY_SQL),
    ("weekly_retention", reports.weekly_retention, reports.WEEKLY_RETENTION_SQL),
    ("related_products", reports.related_products, reports.RELATED_PRODUCTS_SQL),
    ("search_attribution", reports.search_attribution, reports.SEARCH_ATTRIBUTION_SQL),
    ("daily_active_users", reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    ("dwell_time_median_by_product", reports.dwell_time_median_by_product, reports.DWELL_TIME_MEDIAN_SQL),
    ("arrival_lag_histogram", reports.arrival_lag_histogram, reports.ARRIVAL_LAG_HISTOGRAM_SQL),
    ("late_events_by_day", reports.late_events_by_day, reports.LATE_EVENTS_BY_DAY_SQL),
    ("missing_dwell_views", reports.missing_dwell_views, reports.MISSING_DWELL_VIEWS_SQL),
    ("clock_skew_events", reports.clock_skew_events, reports.CLOCK_SKEW_EVENTS_SQL),
    ("search_query_counts", reports.search_query_counts, reports.SEARCH_QUERY_COUNTS_SQL),
    ("top_products_daily", reports.top_products_daily, reports.TOP_PRODUCTS_DAILY_SQL),
    ("session_funnel", reports.session_funnel, reports.SESSION_FUNNEL_SQL),
    ("session_transitions", reports.session_transitions, reports.SESSION_TRANSITIONS_SQL),
    ("event_volume_hourly", hygiene.event_volume_hourly, hygiene.EVENT_VOLUME_HOURLY_SQL),
    ("duplicate_raw_rows", hygiene.duplicate_raw_rows, hygiene.DUPLICATE_RAW_ROWS_SQL),
    ("retried_payloads", hygiene.retried_payloads, hygiene.RETRIED_PAYLOADS_SQL),
    ("dedup_raw_events", hygiene.dedup_raw_events, hygiene.DEDUP_RAW_EVENTS_SQL),
    ("unknown_event_types", hygiene.unknown_event_types, hygiene.UNKNOWN_EVENT_TYPES_SQL),
    ("payload_key_inventory", hygiene.payload_key_inventory, hygiene.PAYLOAD_KEY_INVENTORY_SQL),
    ("epoch_to_timestamp", hygiene.epoch_to_timestamp, hygiene.EPOCH_TO_TIMESTAMP_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_rows(duck, sql))


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_rows(duck_odd, sql))


def test_approx_users_within_tolerance(spark, sf_dir, duck):
    exact = {(p, d): n for p, d, n in duck_rows(duck, f"""
        WITH {reports._STAGED}
        SELECT product_id, {reports._DAY}, count(DISTINCT user_id) FROM staged GROUP BY 1, 2""")}
    got = reports.approx_daily_active_users(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.product_id, r.date)]
        assert abs(r.approx_users - want) <= max(1 if want < 20 else 0, 0.05 * want), (r, want)


def test_approx_quantiles_within_rank_tolerance(spark, sf_dir, duck):
    values = {}
    for p, d in duck_rows(duck, f"""WITH {reports._STAGED}
            SELECT product_id, dwell_time FROM staged
            WHERE event_type = 'product_view' AND dwell_time IS NOT NULL"""):
        values.setdefault(p, []).append(d)
    got = reports.approx_dwell_time_quantiles(spark, sf_dir).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[r.product_id])
        n = len(vs)
        assert r.views == n
        slack = max(1, int(0.01 * n))
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, int(-(-q * n // 1)))  # ceil(q * n), 1-based
            ranks = [i + 1 for i, x in enumerate(vs) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.product_id, q, val)


def test_exact_median_handles_hot_keys(spark):
    from eventmart.plans.reports import exact_median
    rows = [("hot", float(i % 7)) for i in range(1001)] + [("even", 1.0), ("even", 4.0)] + [(None, 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_median(df, "k", "v").collect()}
    import statistics
    assert got["hot"] == (1001, statistics.median([float(i % 7) for i in range(1001)]))
    assert got["even"] == (2, 2.5)
    assert got[None] == (1, 2.0)


def test_view_to_order_latency(spark, sf_dir, duck):
    got = reports.view_to_order_latency(spark, sf_dir)
    exact = got.select("date", "sessions", "converted_sessions", "avg_latency_s")
    assert_same_rows(exact, duck_rows(duck, reports.VIEW_TO_ORDER_LATENCY_EXACT_SQL))
    for r in got.collect():
        if r.converted_sessions:
            assert r.p50_latency_s <= r.p90_latency_s
        else:
            assert r.p50_latency_s is None


def test_exact_median_across_many_pieces(spark):
    import random
    import statistics
    from eventmart.plans.reports import exact_median
    rng = random.Random(7)
    hot = [rng.uniform(0, 100) for _ in range(6001)]
    rows = [("hot", v) for v in hot] + [("hot", hot[0])] * 50 + [("cold", 1.0), ("cold", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_median(df, "k", "v").collect()}
    assert got["hot"] == (len(hot) + 50, statistics.median(hot + [hot[0]] * 50))
    assert got["cold"] == (2, 2.0)


def test_engagement_by_app_version(spark, sf_dir, duck):
    assert_same_rows(reports.engagement_by_app_version(spark, sf_dir),
                     duck_rows(duck, reports.ENGAGEMENT_BY_APP_VERSION_SQL))


def test_product_pairs_of_large_visits_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(reports, "PAIRED_PRODUCTS", 4)
    rng = random.Random(5)
    visits = {f"v{k}": {f"p{rng.randrange(40)}" for _ in range(rng.choice([1, 2, 6, 60]))} for k in range(30)}
    expected = Counter(pair for products in visits.values() for pair in permutations(products, 2))
    seen = spark.createDataFrame([(v, p) for v, products in visits.items() for p in products], "visit_id string, product_id string")
    assert {(r.product_id, r.related_id): r.visits for r in reports.product_pairs(seen).collect()} == expected


def test_one_large_visit_keeps_many_tasks_busy(spark):
    seen = spark.range(3000).select(F.lit("v").alias("visit_id"), F.col("id").cast("string").alias("product_id"))
    dealt = Counter(r.part for r in reports.paired_groups(seen).select(F.pmod(F.hash("visit_id", "low", "high"), F.lit(8)).alias("part")).collect())
    assert len(dealt) == 8
    assert reports.paired_groups(seen).agg(F.max(F.size("a") + F.size("b"))).first()[0] < 1000


def test_search_attribution_parses_each_payload_once(spark, small_dir, monkeypatch):
    stored, cut = [], workspace.cut_lineage
    monkeypatch.setattr(workspace, "cut_lineage", lambda df: stored.append(parses(df)) or cut(df))
    assert [parses(reports.search_attribution(spark, small_dir)), *stored] == [0, 1]


@pytest.mark.parametrize("job", [reports.view_to_order_latency, reports.weekly_retention, reports.late_events_by_day])
def test_report_parses_each_payload_once(spark, small_dir, job):
    assert parses(job(spark, small_dir)) == 1


@pytest.mark.parametrize("job", [
    reports.view_to_order_latency,
    reports.weekly_retention,
    reports.late_events_by_day, reports.missing_dwell_views,
])
def test_report_reads_the_time_of_each_payload_once(spark, small_dir, job):
    assert reads(job(spark, small_dir), "ts") == 1


def made_up_events(spark, monkeypatch, rows, schema):
    monkeypatch.setattr(reports, "product_events", lambda *_: spark.createDataFrame(rows, schema))


def test_latency_passes_over_events_without_a_time(spark, monkeypatch):
    at = dt.datetime(2026, 3, 2, 12)
    made_up_events(spark, monkeypatch, [
        ("a", "product_view", None), ("a", "product_view", at), ("a", "product_order", None), ("a", "product_order", at + dt.timedelta(seconds=9)),
        ("b", "product_view", at), ("b", "product_order", None), ("c", "product_view", None), ("c", "product_order", at),
    ], "request_id string, event_type string, ts timestamp_ntz")
    assert [tuple(r) for r in reports.view_to_order_latency(spark, "").collect()] == [(at.date(), 1, 1, 9.0, 9.0, 9.0)]


def test_retention_leaves_out_events_without_user_or_usable_time(spark, monkeypatch):
    # The last days of 1999 are in the same week as the first of 2000.
    old, new, week = dt.datetime(1999, 12, 31, 23), dt.datetime(2000, 1, 1), dt.timedelta(days=7)
    made_up_events(spark, monkeypatch, [
        ("a", old), ("b", old), ("b", new), ("b", new + 2 * week), ("c", None), ("c", new), (None, new), (None, None), ("d", None),
    ], "user_id string, ts timestamp_ntz")
    monday = dt.date(1999, 12, 27)
    assert sorted(map(tuple, reports.weekly_retention(spark, "").collect())) == [(monday, 0, 2, 2, 1.0), (monday, 2, 2, 1, 0.5)]


def test_late_events_leave_out_events_without_a_time(spark, monkeypatch):
    at, day, tick = dt.datetime(2026, 3, 2, 12), dt.timedelta(days=1), dt.timedelta(microseconds=1)
    made_up_events(spark, monkeypatch, [(None, at), (at, at + day), (at, at + day - tick), (at + day, at)], "ts timestamp_ntz, _ingested_at timestamp_ntz")
    assert sorted(map(tuple, reports.late_events_by_day(spark, "").collect())) == [
        (at.date(), 2, 1, 0.5, 24.0), ((at + day).date(), 1, 0, 0.0, -24.0)]
