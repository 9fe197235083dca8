"""Incremental maintenance of the daily engagement mart, and its audits.

The scenario these jobs run: a mart is stored from the raw rows that arrived
before a cut, then kept current as more rows arrive. Refreshing recomputes
only groups that received rows after the stored high-water mark, from the
full history, and upserts them by key with NULL keys matching NULL keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.time import ntz_lit
from eventmart.operators import incremental as inc
from eventmart.operators import mart as mart_ops
from eventmart.operators import staging
from eventmart.plans import declared, engagement
from eventmart.sources import tables, workspace

# The arrival time that separates the stored history from later rows.
CUT = dt.datetime(2026, 4, 1)
# A mark for the affected-rows audit.
AUDIT_MARK = dt.datetime(2026, 4, 15)
# Local dates rebuilt by the backfill job (the spring clock change).
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2026, 3, 8), dt.date(2026, 3, 9)

SCHEMA = engagement.MART_SCHEMA
KEYS = ["user_id", "product_id", "date"]


def _inputs(spark: SparkSession, base: str):
    return tables.read_raw_events(spark, base), tables.read_catalog(spark, base)


def arrived_before(raw: DataFrame, when) -> DataFrame:
    return raw.where(F.col("ingested_at") < ntz_lit(when))


def store_initial_mart(spark: SparkSession, raw: DataFrame, catalog, name: str) -> str:
    """Full build over the rows that arrived before the cut, stored with its mark."""
    path = workspace.new_run_dir(spark, name)
    mart = engagement.engagement_mart(arrived_before(raw, CUT), catalog)
    inc.build_and_store(spark, path, mart, engagement.daily_pipeline(), SCHEMA)
    return path


def refresh_stored(spark: SparkSession, path: str, raw: DataFrame, catalog) -> dict:
    """One incremental refresh of the stored daily mart from ``raw``."""
    pipeline = engagement.daily_pipeline()
    source = engagement.mart_source(raw, catalog, pipeline)
    return inc.refresh_mart(spark, path, source, pipeline, SCHEMA)


def refresh_engagement_mart(spark: SparkSession, base: str) -> DataFrame:
    """Store the mart from rows before the cut, refresh it with the rows after its mark, return the table.

    The refresh adds the new rows' sums and counts to those stored for the same groups,
    so it parses no row of the history again.
    """
    raw, catalog = _inputs(spark, base)
    table = declared.DeclaredTable.of(engagement.PRODUCT_IMPRESSIONS, engagement.PRODUCT_ENGAGEMENT_DAILY)
    path = f"{workspace.new_run_dir(spark, 'mart_refresh')}/{table.pipeline.table_name}"
    declared.take_in(spark, path, table, arrived_before(raw, CUT), catalog, "history")
    mark = inc.high_water_mark(declared.read_table(spark, path, table)).first()[0]
    declared.take_in(spark, path, table, raw.where(F.col("ingested_at") > ntz_lit(mark)), catalog, "since")
    return declared.read_table(spark, path, table)


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """The stored mart's largest arrival time (1900-01-01 when empty)."""
    raw, catalog = _inputs(spark, base)
    path = store_initial_mart(spark, raw, catalog, "mart_mark")
    return inc.high_water_mark(inc.read_stored(spark, path, SCHEMA))


def upsert_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Merge the mart of later rows (no history) into the stored mart by key."""
    raw, catalog = _inputs(spark, base)
    path = store_initial_mart(spark, raw, catalog, "mart_upsert")
    later = raw.where(F.col("ingested_at") >= ntz_lit(CUT))
    delta_path = workspace.new_run_dir(spark, "mart_delta")
    engagement.engagement_mart(later, catalog).select(*SCHEMA.fieldNames()).write.parquet(delta_path)
    delta = inc.read_stored(spark, delta_path, SCHEMA)
    inc.upsert_by_key(spark, path, delta, KEYS, "date", SCHEMA, KEYS)
    return inc.read_stored(spark, path, SCHEMA)


def keyed_spine(spark: SparkSession, base: str) -> DataFrame:
    raw, catalog = _inputs(spark, base)
    spine = engagement.impressions_spine(raw, catalog)
    return spine.withColumn("date", engagement.local_day())


def affected_group_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every spine row of each mart group that has a row after the audit mark.

    The numbered spine is stored once; the groups are found in it, and their rows taken from it.
    """
    raw, catalog = _inputs(spark, base)
    group = engagement.impressions_group()
    spine = workspace.cut_lineage(engagement.spine_ops.build_spine(engagement.staged_group(raw, catalog, group), group))
    keyed = spine.withColumn("date", engagement.local_day())
    return inc.affected_group_rows(keyed, KEYS, "_ingested_at", AUDIT_MARK).select(*spine.columns)


def refresh_touched_groups(spark: SparkSession, base: str) -> DataFrame:
    """The groups a refresh recomputes, and whether each replaced a stored row."""
    raw, catalog = _inputs(spark, base)
    path = store_initial_mart(spark, raw, catalog, "mart_touched")
    mark = inc.stored_mark(spark, path)
    pipeline = engagement.daily_pipeline()
    keyed = mart_ops.derive_group_keys(engagement.mart_source(raw, catalog, pipeline),
                                       pipeline.group_keys)
    touched = inc.touched_groups(keyed, KEYS, "_ingested_at", mark)
    stored = inc.read_stored(spark, path, SCHEMA).select(*KEYS).withColumn("_hit", F.lit(True))
    joined = touched.alias("l").join(stored.alias("r"), inc.null_safe_match(KEYS), "left")
    return joined.select(*[F.col(f"l.{k}").alias(k) for k in KEYS],
                         F.coalesce(F.col("r._hit"), F.lit(False)).alias("replaced"),
                         F.col("l.new_rows").alias("new_rows"))


def differing_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer comparison of two marts by key (NULLs equal); keeps keys whose
    rows differ in any column or exist on one side only."""
    metrics = [c for c in SCHEMA.fieldNames() if c not in KEYS]
    joined = left.alias("l").join(right.alias("r"), inc.null_safe_match(KEYS), "full")
    differs = F.lit(False)
    for c in metrics:
        lc, rc = F.col(f"l.{c}"), F.col(f"r.{c}")
        if c == "avg_dwell_time":
            same = (lc.isNull() & rc.isNull()) | (F.abs(lc - rc) <= F.lit(1e-9) * F.greatest(F.abs(rc), F.lit(1.0)))
            differs = differs | ~F.coalesce(same, F.lit(False))
        else:
            differs = differs | ~lc.eqNullSafe(rc)
    one_side = F.col("l._present").isNull() | F.col("r._present").isNull()
    key_cols = [F.when(F.col("l._present").isNotNull(), F.col(f"l.{k}")).otherwise(F.col(f"r.{k}")).alias(k)
                for k in KEYS]
    return joined.where(one_side | differs).select(*key_cols, F.col("l.clicks").alias("left_clicks"),
                                                   F.col("r.clicks").alias("right_clicks"))


def strict_mark_misses(spark: SparkSession, base: str) -> DataFrame:
    """Groups a strict global mark fails to refresh when rows land out of order.

    The stored history is missing the clicks that arrived before the cut; the
    refresh then only sees rows after the stored mark, so groups whose only
    change is such a click keep their stale row.
    """
    raw, catalog = _inputs(spark, base)
    path = workspace.new_run_dir(spark, "mart_strict")
    batch_a = arrived_before(raw, CUT).where(F.col("event_name") != "product_click")
    inc.build_and_store(spark, path, engagement.engagement_mart(batch_a, catalog),
                        engagement.daily_pipeline(), SCHEMA)
    refresh_stored(spark, path, raw, catalog)
    refreshed = inc.read_stored(spark, path, SCHEMA).withColumn("_present", F.lit(True))
    full = engagement.engagement_mart(raw, catalog).withColumn("_present", F.lit(True))
    diff = differing_groups(refreshed, full)
    return diff.select(*KEYS, F.col("left_clicks").alias("refreshed_clicks"),
                       F.col("right_clicks").alias("full_clicks"))


def backfill_mart_dates(spark: SparkSession, base: str) -> DataFrame:
    """Recompute a range of local dates from full history and merge them in."""
    raw, catalog = _inputs(spark, base)
    path = store_initial_mart(spark, raw, catalog, "mart_backfill")
    # The filter is on a grouping key, so Spark applies it before aggregating.
    rebuilt = engagement.engagement_mart(raw, catalog).where(
        F.col("date").between(F.lit(BACKFILL_FIRST), F.lit(BACKFILL_LAST)))
    delta_path = workspace.new_run_dir(spark, "mart_backfill_delta")
    rebuilt.select(*SCHEMA.fieldNames()).write.parquet(delta_path)
    inc.upsert_by_key(spark, path, inc.read_stored(spark, delta_path, SCHEMA), KEYS, "date", SCHEMA, KEYS)
    return inc.read_stored(spark, path, SCHEMA)


def replay_daily_refreshes(spark: SparkSession, base: str) -> DataFrame:
    """Replay history as one refresh per UTC arrival day, starting from nothing.

    The raw log is parsed once into the mart's source rows (stored in the
    shared folder); each day's refresh then filters those typed rows by
    arrival time instead of parsing all JSON history again.
    """
    raw, catalog = _inputs(spark, base)
    days = sorted(r[0] for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().collect()
                  if r[0] is not None)
    pipeline = engagement.daily_pipeline()
    parsed, source_path = engagement.mart_source(raw, catalog, pipeline), workspace.new_run_dir(spark, "mart_source")
    parsed.write.parquet(source_path)
    source = spark.read.schema(parsed.schema).parquet(source_path)
    path = workspace.new_run_dir(spark, "mart_replay")
    for day in days:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        seen = source.where(F.col(pipeline.incremental_time_field) < ntz_lit(end))
        inc.refresh_mart(spark, path, seen, pipeline, SCHEMA)
    return inc.read_stored(spark, path, SCHEMA)


VIEW_STAGING_COLUMNS = ["event_id", "user_id", "visit_id", "product_id", "request_id",
                        "dwell_time", "ts", "_ingested_at"]


def append_new_staged(spark: SparkSession, path: str, raw: DataFrame, spec) -> int:
    """Append to a stored staging table the raw rows after its newest row; returns the mark used."""
    mark = inc.FLOOR_MARK
    if inc.path_exists(spark, path):
        newest = spark.read.parquet(path).agg(F.max("_ingested_at")).first()[0]
        mark = newest or inc.FLOOR_MARK
    staging.stage_event(staging.filter_new_rows(raw, mark), spec).write.mode("append").parquet(path)
    return mark


def stage_new_rows(spark: SparkSession, base: str) -> DataFrame:
    """Incremental view staging: a first run before the cut, then two appending runs."""
    raw, catalog = _inputs(spark, base)
    spec = catalog["product_view"]
    path = workspace.new_run_dir(spark, "stg_product_view")
    staging.stage_event(arrived_before(raw, CUT), spec).write.parquet(path)
    append_new_staged(spark, path, raw, spec)
    append_new_staged(spark, path, raw, spec)
    return spark.read.parquet(path).select(*VIEW_STAGING_COLUMNS)


# ------------------------------------------------- reference SQL (DuckDB)

_CUT_SQL = "TIMESTAMP '2026-04-01 00:00:00'"
_ALL = engagement.staged_product_events_sql("staged_all")
_BEFORE = engagement.staged_product_events_sql("staged_before", f"ingested_at < {_CUT_SQL}")
_SINCE = engagement.staged_product_events_sql("staged_since", f"ingested_at >= {_CUT_SQL}")
_KEY_MATCH = ("{a}.user_id IS NOT DISTINCT FROM {b}.user_id AND {a}.product_id IS NOT DISTINCT FROM "
              "{b}.product_id AND {a}.date IS NOT DISTINCT FROM {b}.date")

REFRESHED_MART_SQL = engagement.DAILY_ENGAGEMENT_SQL

HIGH_WATER_MARK_SQL = f"""
WITH {_BEFORE}, stored AS ({engagement.daily_engagement_sql("staged_before")})
SELECT coalesce(max(_ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS mark FROM stored
"""

UPSERT_BY_KEY_SQL = f"""
WITH {_BEFORE}, {_SINCE},
stored AS ({engagement.daily_engagement_sql("staged_before")}),
delta AS ({engagement.daily_engagement_sql("staged_since")})
SELECT * FROM delta
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE {_KEY_MATCH.format(a="s", b="d")})
"""

BACKFILL_MART_DATES_SQL = f"""
WITH {_BEFORE}, {_ALL},
stored AS ({engagement.daily_engagement_sql("staged_before")}),
full_build AS ({engagement.daily_engagement_sql("staged_all")})
SELECT * FROM stored WHERE date IS NULL OR date NOT BETWEEN DATE '2026-03-08' AND DATE '2026-03-09'
UNION ALL
SELECT * FROM full_build WHERE date BETWEEN DATE '2026-03-08' AND DATE '2026-03-09'
"""

REFRESH_TOUCHED_GROUPS_SQL = f"""
WITH {_BEFORE}, {_ALL},
stored AS ({engagement.daily_engagement_sql("staged_before")}),
mark AS (SELECT coalesce(max(_ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS m FROM stored),
touched AS (
  SELECT user_id, product_id, {engagement.LOCAL_DAY_SQL} AS date, count(*) AS new_rows
  FROM staged_all WHERE _ingested_at > (SELECT m FROM mark) GROUP BY 1, 2, 3)
SELECT t.user_id, t.product_id, t.date,
       EXISTS (SELECT 1 FROM stored s WHERE {_KEY_MATCH.format(a="s", b="t")}) AS replaced, t.new_rows
FROM touched t
"""

_NO_CLICKS_BEFORE = engagement.staged_product_events_sql(
    "staged_a", f"ingested_at < {_CUT_SQL} AND event_name <> 'product_click'")

STRICT_MARK_MISSES_SQL = f"""
WITH {_NO_CLICKS_BEFORE}, {_ALL},
stored AS ({engagement.daily_engagement_sql("staged_a")}),
full_build AS ({engagement.daily_engagement_sql("staged_all")}),
mark AS (SELECT coalesce(max(_ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS m FROM stored),
touched AS (
  SELECT DISTINCT user_id, product_id, {engagement.LOCAL_DAY_SQL} AS date
  FROM staged_all WHERE _ingested_at > (SELECT m FROM mark)),
refreshed AS (
  SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE {_KEY_MATCH.format(a="s", b="t")})
  UNION ALL
  SELECT * FROM full_build f WHERE EXISTS (SELECT 1 FROM touched t WHERE {_KEY_MATCH.format(a="f", b="t")}))
SELECT f.user_id, f.product_id, f.date, r.clicks AS refreshed_clicks, f.clicks AS full_clicks
FROM full_build f LEFT JOIN refreshed r ON {_KEY_MATCH.format(a="f", b="r")}
WHERE r._ingested_at IS NULL
   OR r._ingested_at IS DISTINCT FROM f._ingested_at OR r.impressions <> f.impressions
   OR r.clicks <> f.clicks OR r.add_to_carts <> f.add_to_carts OR r.orders <> f.orders
   OR (r.avg_dwell_time IS NULL) <> (f.avg_dwell_time IS NULL)
   OR abs(r.avg_dwell_time - f.avg_dwell_time) > 1e-9 * greatest(abs(f.avg_dwell_time), 1)
"""
