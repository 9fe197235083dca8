"""Questions about who did what: sessions from pauses, anonymous visitors, and experiments.

Each job parses the log once. Visits and users of any size spread over tasks: sums are taken before
rows are shuffled, and sequences are cut into minutes with a summary row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.functions import json as js
from eventmart.functions.time import minute_bucket, ntz_to_micros
from eventmart.operators import incremental as inc
from eventmart.operators import mart as mart_ops
from eventmart.operators import staging
from eventmart.plans import engagement
from eventmart.sources import tables, workspace

ANONYMOUS = "anonymous"
#: A longer pause between two events starts a new session.
PAUSE_MICROS = 30 * 60 * 1_000_000
#: Standard errors on both sides of a 95 % interval.
Z = 1.96


def _count(event: str) -> Column:
    return F.count_if(F.col("event_type") == event)


def with_session_start(events: DataFrame, who: list[str]) -> DataFrame:
    """Add started_at, the time of the first event of each event's session.

    A session of the same ``who`` columns (NULL is a value) goes on until a pause of more than PAUSE_MICROS.
    Within a minute there is no such pause, so only its first event can start a session. Whether it does
    is decided among minutes, of which there is one row each.
    """
    minutes = events.withColumn("minute", minute_bucket(F.col("ts"))).groupBy(*who, "minute").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = Window.partitionBy(*who).orderBy("minute")
    pause = ntz_to_micros(F.col("first")) - ntz_to_micros(F.lag("last").over(before))
    starts = minutes.withColumn("start", F.when(F.coalesce(pause > PAUSE_MICROS, F.lit(True)), F.col("first")))
    starts = starts.select(*who, "minute", F.last("start", ignorenulls=True).over(before).alias("started_at"))
    rows = events.withColumn("minute", minute_bucket(F.col("ts")))
    return rows.alias("l").join(starts.alias("r"), inc.null_safe_match([*who, "minute"])).select(*(f"l.{c}" for c in events.columns), "started_at")


def inactivity_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions rebuilt from pauses, one row each, for clients that send no usable session id.

    Every event is stored with the start of its session, and the summary is read from there.
    """
    raw, catalog = tables.read_raw_events(spark, base), tables.read_catalog(spark, base)
    events = engagement.staged_group(raw, catalog, engagement.impressions_group(), with_id=False)
    # Only stored events are filtered by time: a filter before would read the time from each payload again.
    events = workspace.cut_lineage(events.select("event_type", "user_id", "visit_id", "product_id", "ts")).where("ts is not null")
    path = workspace.new_run_dir(spark, "inactivity_sessions")
    with_session_start(events, ["user_id", "visit_id"]).write.parquet(path)
    return spark.read.parquet(path).groupBy("user_id", "visit_id", "started_at").agg(
        F.max("ts").alias("ended_at"), _count("product_view").alias("views"), _count("product_click").alias("clicks"),
        _count("product_add_to_cart").alias("add_to_carts"), _count("product_order").alias("orders"), F.count_distinct("product_id").alias("products"))


def resolve_users(events: DataFrame) -> DataFrame:
    """Give anonymous events the user of their visit, if the visit knows exactly one; add resolved, whether it did."""
    unknown = F.col("user_id").isNull() | (F.col("user_id") == ANONYMOUS)
    known = events.where(~unknown & F.col("visit_id").isNotNull()).groupBy(F.col("visit_id").alias("known_visit")).agg(
        F.min("user_id").alias("known_user"), F.max("user_id").alias("other_user")).where("known_user = other_user")
    joined = events.join(known, (F.col("visit_id") == F.col("known_visit")) & unknown, "left")
    return joined.withColumn("resolved", F.col("known_user").isNotNull()).withColumn("user_id", F.coalesce("known_user", "user_id")).drop(*known.columns)


def resolve_anonymous_users(spark: SparkSession, base: str) -> DataFrame:
    """The daily engagement table with anonymous events credited to the user known from the same visit."""
    raw, catalog, pipeline = tables.read_raw_events(spark, base), tables.read_catalog(spark, base), engagement.daily_pipeline()
    source = workspace.cut_lineage(engagement.mart_source(raw, catalog, pipeline))
    keyed = mart_ops.derive_group_keys(resolve_users(source), pipeline.group_keys)
    metrics = [mart_ops.metric_column(pipeline.source_row_differentiator, m) for m in pipeline.metrics]
    return keyed.groupBy(*pipeline.key_names).agg(F.max("_ingested_at").alias("_ingested_at"), *metrics, F.count_if("resolved").alias("resolved")).select(
        "_ingested_at", *pipeline.key_names, *(m.name for m in pipeline.metrics), "resolved")


def wilson_bounds(hits: Column, n: Column) -> tuple[Column, Column]:
    """The 95 % Wilson score interval of a share, without continuity correction."""
    p, z2 = hits / n, Z * Z
    middle, half = p + z2 / (2 * n), Z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    return F.when(hits == 0, 0.0).otherwise((middle - half) / (1 + z2 / n)), F.when(hits == n, 1.0).otherwise((middle + half) / (1 + z2 / n))


def experiment_results(spark: SparkSession, base: str) -> DataFrame:
    """For each arm of each experiment, how many exposed users ordered at or after their first exposure.

    Users who saw several arms of an experiment are left out of it.
    """
    # Nearly all payloads lack the key, and are not parsed again; it may be written with escapes.
    may_have = F.col("data").contains("experiment") | F.col("data").contains("\\u")
    events = staging.stage_events(tables.read_raw_events(spark, base), tables.read_catalog(spark, base), with_id=False, keep=["data"])
    events = events.where("user_id is not null and ts is not null").select("event_type", "user_id", "ts", "data")
    events = js.compute_once(events, shown=js.member(js.parse(F.when(may_have, F.col("data"))), "experiment"))
    events = events.select("event_type", "user_id", "ts", *(js.as_string(js.member(F.col("shown"), c)).alias(n) for c, n in (("id", "experiment"), ("arm", "arm"))))
    events = workspace.cut_lineage(events.where("event_type = 'product_order' or (experiment is not null and arm is not null)"))

    exposed = events.where("experiment is not null and arm is not null").groupBy("experiment", "user_id").agg(
        F.min("arm").alias("arm"), F.max("arm").alias("other_arm"), F.min("ts").alias("first_seen")).where("arm = other_arm")
    ordered = events.where("event_type = 'product_order'").groupBy("user_id").agg(F.max("ts").alias("last_order"))
    counted = exposed.join(ordered, "user_id", "left").groupBy("experiment", "arm").agg(
        F.count("*").alias("users"), F.count_if(F.col("last_order") >= F.col("first_seen")).alias("converted"))
    low, high = wilson_bounds(F.col("converted"), F.col("users"))
    return counted.withColumn("conversion", F.col("converted") / F.col("users")).withColumns({"low": low, "high": high})


# ------------------------------------------------- reference SQL (DuckDB)

_STAGED = engagement.STAGED_PRODUCT_EVENTS_SQL

INACTIVITY_SESSIONS_SQL = f"""
WITH {_STAGED},
marked AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id, visit_id ORDER BY ts)) > {PAUSE_MICROS}, true) AS starts
  FROM staged WHERE ts IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id, visit_id ORDER BY ts) AS session FROM marked)
SELECT user_id, visit_id, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) FILTER (WHERE event_type = 'product_view') AS views, count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'product_add_to_cart') AS add_to_carts, count(*) FILTER (WHERE event_type = 'product_order') AS orders,
       count(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, visit_id, session
"""

RESOLVED_ENGAGEMENT_SQL = f"""
WITH {_STAGED},
known AS (
  SELECT visit_id, min(user_id) AS known_user FROM staged WHERE user_id <> '{ANONYMOUS}' AND visit_id IS NOT NULL
  GROUP BY visit_id HAVING count(DISTINCT user_id) = 1),
credited AS (
  SELECT s.* REPLACE (coalesce(k.known_user, s.user_id) AS user_id), k.known_user IS NOT NULL AS resolved
  FROM staged s LEFT JOIN known k ON s.visit_id = k.visit_id AND coalesce(s.user_id, '{ANONYMOUS}') = '{ANONYMOUS}')
SELECT m.*, n.resolved FROM ({engagement.daily_engagement_sql('credited')}) m
JOIN (SELECT user_id, product_id, {engagement.LOCAL_DAY_SQL} AS date, count(*) FILTER (WHERE resolved) AS resolved FROM credited GROUP BY 1, 2, 3) n
  ON m.user_id IS NOT DISTINCT FROM n.user_id AND m.product_id IS NOT DISTINCT FROM n.product_id AND m.date IS NOT DISTINCT FROM n.date
"""

EXPERIMENT_RESULTS_SQL = f"""
WITH {engagement.staged_product_events_sql().replace("'product_order')", "'product_order', 'product_search')")},
usable AS (SELECT * FROM staged WHERE user_id IS NOT NULL AND ts IS NOT NULL),
shown AS (
  SELECT user_id, ts, json_extract_string(data, '$.experiment.id') AS experiment, json_extract_string(data, '$.experiment.arm') AS arm
  FROM usable WHERE json_type(data, '$.experiment.id') = 'VARCHAR' AND json_type(data, '$.experiment.arm') = 'VARCHAR'),
exposed AS (SELECT experiment, user_id, min(arm) AS arm, min(ts) AS seen FROM shown GROUP BY 1, 2 HAVING count(DISTINCT arm) = 1),
counted AS (
  SELECT experiment, arm, count(*) AS n, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM usable o WHERE o.event_type = 'product_order' AND o.user_id = e.user_id AND o.ts >= e.seen)) AS x
  FROM exposed e GROUP BY 1, 2)
SELECT experiment, arm, n AS users, x AS converted, x / n AS conversion,
       CASE WHEN x = 0 THEN 0 ELSE (x + {Z * Z / 2} - {Z} * sqrt(x * (n - x) / n + {Z * Z / 4})) / (n + {Z * Z}) END AS low,
       CASE WHEN x = n THEN 1 ELSE (x + {Z * Z / 2} + {Z} * sqrt(x * (n - x) / n + {Z * Z / 4})) / (n + {Z * Z}) END AS high
FROM counted
"""
