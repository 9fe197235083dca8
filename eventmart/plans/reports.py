"""Product analytics over the staged product events and the spine.

All reports read the raw log once through the one-pass staging of the four
product events (repeats kept) and aggregate with built-in functions; hot keys
(the anonymous user, the ``undefined`` session, popular products) are absorbed
by map-side partial aggregation. Local days are America/Toronto dates of the
event time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.functions.time import lag_micros, local_date, ntz_lit, ntz_to_micros, week_start
from eventmart.operators import staging
from eventmart.functions.time import minute_bucket
from eventmart.operators import spine as spine_ops
from eventmart.plans import engagement
from eventmart.sources import tables, workspace
from eventmart.specs import EventSpec, FieldSpec

VIEW, CLICK, CART, ORDER = "product_view", "product_click", "product_add_to_cart", "product_order"

_MICROS_PER_SECOND = 1_000_000
# Arrival-lag bands: (label, lower bound inclusive, upper bound exclusive), in seconds.
LAG_BANDS = [
    ("under_1s", 0, 1),
    ("1s_1m", 1, 60),
    ("1m_1h", 60, 3600),
    ("1h_1d", 3600, 86400),
    ("1d_7d", 86400, 7 * 86400),
    ("7d_plus", 7 * 86400, None),
]

# Event times before this are implausible for this service's clients.
ANCIENT_BEFORE = "2000-01-01 00:00:00"

# Quantile sketches keep rank error below 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Bits that choose a register of the distinct-count sketch: a standard error below 1 %.
SKETCH_BITS = 14


def product_events(spark: SparkSession, base: str, with_id: bool = False) -> DataFrame:
    """The four product events staged in one pass, repeats kept."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    return engagement.staged_group(raw, catalog, engagement.impressions_group(), with_id=with_id)


def _day() -> Column:
    return local_date(F.col("ts"), engagement.REPORTING_ZONE)


def _count_of(event: str) -> Column:
    return F.count(F.when(F.col("event_type") == event, F.lit(1)))


def product_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Views, clicks, carts and orders per product and local day, with conversion rates."""
    ev = product_events(spark, base)
    agg = ev.groupBy("product_id", _day().alias("date")).agg(
        _count_of(VIEW).alias("views"), _count_of(CLICK).alias("clicks"),
        _count_of(CART).alias("add_to_carts"), _count_of(ORDER).alias("orders"))
    return agg.select("*", _per_view("clicks").alias("click_rate"),
                      _per_view("orders").alias("order_rate"))


def _per_view(c: str) -> Column:
    return F.when(F.col("views") > 0, F.col(c) / F.col("views"))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users and sessions per local day."""
    ev = product_events(spark, base)
    return ev.groupBy(_day().alias("date")).agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("request_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"))


def weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first seen in a local week, how many are active in it and in each later week.

    Events without a user or time are left out, as are those before 2000, whose
    clients sent seconds: they have no week, and sets hold no NULL. A filter would
    read the fields from each payload again. A user's weeks meet in one row,
    whatever their events.
    """
    counts = F.col("user_id").isNotNull() & (F.col("ts") >= ntz_lit(ANCIENT_BEFORE))
    weeks = product_events(spark, base).select("user_id", F.when(counts, week_start(_day())).alias("week")).distinct()
    users = weeks.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    active = (users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_users", cohort)
            .select("cohort_week", "weeks_later", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct users per product and local day.

    The sketches are merged map-side and stay as small as the group: one of few
    users holds little more than their hashes.
    """
    user = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return product_events(spark, base).groupBy("product_id", _day().alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user, SKETCH_BITS)).alias("approx_users"),
        F.count(F.lit(1)).alias("events"))


def _views_with_dwell(spark: SparkSession, base: str) -> DataFrame:
    return product_events(spark, base).where(
        (F.col("event_type") == VIEW) & F.col("dwell_time").isNotNull())


def approx_dwell_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90, p99 of view dwell time per product (mergeable sketches)."""
    views = _views_with_dwell(spark, base)
    q = F.percentile_approx("dwell_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"), q.alias("_q"))
            .select("product_id", "views", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` without gathering a key's rows.

    1. rows are counted per (key, value), combined map-side;
    2. the counts are range-partitioned on (key, value) and checkpointed: each
       partition holds a contiguous value range, and a key with many distinct
       values spans several partitions;
    3. running counts are taken within each (key, partition) piece, and each
       piece is offset by the counts of the key's earlier pieces (a small
       table, one row per piece), giving every value its global rank range;
    4. the median averages the values holding ranks floor((n+1)/2) and
       floor(n/2)+1.
    """
    counted = (values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
               .withColumns({"_k_null": F.col(key).isNull(),
                             "_k": F.coalesce(F.col(key).cast("string"), F.lit(""))}))
    # Checkpointed so both uses below see the same piece of every row: a second
    # evaluation of the range partitioning could sample different bounds.
    ranged = workspace.cut_lineage(counted.repartitionByRange("_k_null", "_k", value)
                                   .withColumn("_p", F.spark_partition_id()))
    piece = Window.partitionBy("_k_null", "_k", "_p").orderBy(value)
    local = ranged.withColumn("_in", F.sum("_c").over(piece.rowsBetween(Window.unboundedPreceding, 0)))
    sizes = local.groupBy("_k_null", "_k", "_p").agg(F.max("_in").alias("_size"))
    earlier = Window.partitionBy("_k_null", "_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_k_null", "_k", "_p",
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off"),
                           F.sum("_size").over(Window.partitionBy("_k_null", "_k")).alias("_n"))
    ranked = (local.join(offsets, ["_k_null", "_k", "_p"])
              .withColumn("_upto", F.col("_in") + F.col("_off")))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy("_k_null", "_k").agg(
        F.first(key).alias(key),
        F.first("_n").alias("n"),
        ((F.max(F.when(_holds_rank(lo), F.col(value)))
          + F.max(F.when(_holds_rank(hi), F.col(value)))) / 2).alias("median")).drop("_k_null", "_k")


def _holds_rank(r: Column) -> Column:
    """The (key, value) row whose rank range (running count) covers rank ``r``."""
    return (F.col("_upto") - F.col("_c") < r) & (r <= F.col("_upto"))


def dwell_time_median_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Exact median view dwell time per product."""
    med = exact_median(_views_with_dwell(spark, base), "product_id", "dwell_time")
    return med.select("product_id", F.col("n").alias("views"), F.col("median").alias("median_dwell"))


def lag_band(lag: Column, ts: Column) -> Column:
    """Band of an arrival lag in microseconds ('unknown' without an event time)."""
    expr = F.when(ts.isNull(), F.lit("unknown")).when(lag < 0, F.lit("negative"))
    for label, low, high in LAG_BANDS:
        cond = lag >= low * _MICROS_PER_SECOND
        if high is not None:
            cond = cond & (lag < high * _MICROS_PER_SECOND)
        expr = expr.when(cond, F.lit(label))
    return expr


def arrival_lag_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Product events per type and arrival-lag band."""
    ev = product_events(spark, base)
    lag = lag_micros(F.col("ts"), F.col("_ingested_at"))
    return ev.groupBy("event_type", lag_band(lag, F.col("ts")).alias("band")).agg(
        F.count(F.lit(1)).alias("events"))


def late_events_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Share of each local day's events that arrived 24 hours or more after they happened.

    Events without a time share a group that counts none of them, and is dropped: a
    filter on the time would read it from each payload again.
    """
    ev = product_events(spark, base)
    lag = F.col("_ingested_at") - F.col("ts")
    epoch = ntz_lit("1970-01-01")
    return (ev.groupBy(_day().alias("date")).agg(
        F.count("ts").alias("events"),
        F.count(F.when(lag >= F.lit(dt.timedelta(days=1)), F.lit(1))).alias("late_events"),
        F.max(lag).alias("_max_lag"))
        .where(F.col("events") > 0)
        .select("date", "events", "late_events",
                (F.col("late_events") / F.col("events")).alias("late_share"),
                (lag_micros(epoch, epoch + F.col("_max_lag")) / F.lit(3600.0 * _MICROS_PER_SECOND)).alias("max_lag_hours")))


def missing_dwell_views(spark: SparkSession, base: str) -> DataFrame:
    """Views per local day that carry no usable dwell time."""
    views = product_events(spark, base).where(F.col("event_type") == VIEW)
    return (views.groupBy(_day().alias("date")).agg(
        F.count("ts").alias("views"),
        F.count(F.when(F.col("dwell_time").isNull(), F.lit(1))).alias("no_dwell"))
        .where(F.col("views") > 0)
        .withColumn("no_dwell_share", F.col("no_dwell") / F.col("views")))


def clock_skew_events(spark: SparkSession, base: str) -> DataFrame:
    """Users whose clients report event times after arrival or before 2000."""
    ev = product_events(spark, base)
    return (ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("ts") > F.col("_ingested_at"), F.lit(1))).alias("future_ts"),
        F.count(F.when(F.col("ts") < ntz_lit(ANCIENT_BEFORE), F.lit(1))).alias("ancient_ts"))
        .where(F.col("future_ts") + F.col("ancient_ts") > 0))


def search_query_counts(spark: SparkSession, base: str) -> DataFrame:
    """Searches, distinct users and mean result count per search text."""
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    searches = staging.stage_event(raw, catalog["product_search"], with_id=False)
    return searches.groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"),
        F.countDistinct("user_id").alias("users"),
        F.avg("result_count").alias("avg_results"))


TOP_PRODUCTS = 10


def top_products_daily(spark: SparkSession, base: str) -> DataFrame:
    """The ten most ordered products of each local day (ties by product id).

    The ``row_number() <= 10`` filter lets Spark keep only each day's top ten
    per partition before the shuffle (window group limit), so no day's full
    product list meets in one task.
    """
    orders = (product_events(spark, base)
              .where((F.col("event_type") == ORDER) & F.col("product_id").isNotNull())
              .groupBy(_day().alias("date"), "product_id").agg(F.count(F.lit(1)).alias("orders")))
    w = Window.partitionBy("date").orderBy(F.col("orders").desc(), F.col("product_id").asc())
    return (orders.withColumn("ranking", F.row_number().over(w))
            .where(F.col("ranking") <= TOP_PRODUCTS)
            .select("date", "ranking", "product_id", "orders"))


def session_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per-session size, time span, funnel counts, users and view-before-order conversion.

    A session converts when some view comes before some order in session
    order (event time, NULLs first, then event type). ``product_order`` sorts
    before ``product_view``, so a view precedes an order exactly when its
    time is strictly earlier: comparing the earliest view with the latest
    order decides it in one aggregate, without numbering the session.
    """
    ev = product_events(spark, base)
    position = F.coalesce(ntz_to_micros(F.col("ts")), F.lit(-(2 ** 63)))
    return (ev.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        _count_of(VIEW).alias("views"), _count_of(CLICK).alias("clicks"),
        _count_of(CART).alias("add_to_carts"), _count_of(ORDER).alias("orders"),
        F.countDistinct("user_id").alias("users"),
        F.min(F.when(F.col("event_type") == VIEW, position)).alias("_first_view"),
        F.max(F.when(F.col("event_type") == ORDER, position)).alias("_last_order"))
        .withColumn("converted", F.coalesce(F.col("_first_view") < F.col("_last_order"), F.lit(False)))
        .drop("_first_view", "_last_order"))


def session_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often one event type directly follows another within a session.

    Adjacent rows in session order (the order of ``event_seq``) are paired
    without materialising the numbering: see
    :func:`eventmart.operators.spine.consecutive_pairs`. Event ids only order
    rows of one time and type, which changes no transition, so none are made.
    """
    group = engagement.impressions_group()
    pairs = spine_ops.consecutive_pairs(product_events(spark, base), group.session_key,
                                        [group.timestamp_field, "event_type"],
                                        minute_bucket(F.col(group.timestamp_field)), "event_type")
    return pairs.groupBy(F.col("from_value").alias("from_type"), F.col("to_value").alias("to_type")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("_s_null", "_s").alias("sessions"))


def view_to_order_latency(spark: SparkSession, base: str) -> DataFrame:
    """How fast sessions convert: per local day of a session's first view, the
    sessions with a view and an order, those whose first order came at or
    after the first view, and the seconds between the two (mean, approximate
    median and 90th percentile).

    One aggregate per session (partial aggregation absorbs hot sessions), then
    one per day with mergeable quantile sketches. The earliest times pass over
    events without one, so no filter reads the time from each payload again.
    """
    ev = product_events(spark, base)
    per_session = ev.groupBy("request_id").agg(
        F.min(F.when(F.col("event_type") == VIEW, F.col("ts"))).alias("first_view"),
        F.min(F.when(F.col("event_type") == ORDER, F.col("ts"))).alias("first_order"))
    both = per_session.where(F.col("first_view").isNotNull() & F.col("first_order").isNotNull())
    latency = lag_micros(F.col("first_view"), F.col("first_order")) / F.lit(float(_MICROS_PER_SECOND))
    converted = F.col("first_order") >= F.col("first_view")
    return (both.groupBy(local_date(F.col("first_view"), engagement.REPORTING_ZONE).alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(converted, F.lit(1))).alias("converted_sessions"),
        F.avg(F.when(converted, latency)).alias("avg_latency_s"),
        F.percentile_approx(F.when(converted, latency), [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
        .select("date", "sessions", "converted_sessions", "avg_latency_s",
                F.col("_q")[0].alias("p50_latency_s"), F.col("_q")[1].alias("p90_latency_s")))


def engagement_by_app_version(spark: SparkSession, base: str) -> DataFrame:
    """Product events per client release (the optional ``app_version`` payload
    key, NULL when absent) and local day, with views lacking a usable dwell
    time: a release that stops sending a field shows up here first.

    The key is read in the same one-pass staging as the declared fields, by
    declaring it as an extra string field of every product event.
    """
    raw = tables.read_raw_events(spark, base)
    catalog = tables.read_catalog(spark, base)
    group = engagement.impressions_group()
    extra = FieldSpec("app_version", "string")
    specs = [EventSpec(s.name, (*s.fields, extra), s.version)
             for s in engagement.group_specs(catalog, group)]
    ev = staging.stage_events(raw, specs, with_id=False)
    return ev.groupBy("app_version", _day().alias("date")).agg(
        _count_of(VIEW).alias("views"), _count_of(CLICK).alias("clicks"),
        _count_of(CART).alias("add_to_carts"), _count_of(ORDER).alias("orders"),
        F.count(F.when((F.col("event_type") == VIEW) & F.col("dwell_time").isNull(), F.lit(1)))
        .alias("views_without_dwell"))


def search_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Product events credited to the search they followed, per search text.

    An event is credited to the latest search of its user and session, of several at that time
    to the one whose text is last. Sessions are cut into minutes: the last search before a minute
    comes from a summary with one row per minute, so a session of any size spreads over tasks.
    """
    catalog = tables.read_catalog(spark, base)
    names = [*engagement.PRODUCT_IMPRESSIONS["events"], "product_search"]
    staged = staging.stage_events(tables.read_raw_events(spark, base), [catalog[n] for n in names], with_id=False)
    is_search, session = F.col("event_type") == "product_search", ["user_id", "request_id"]
    # Stored, as the searches, the events and the summary are all read from these rows.
    rows = workspace.cut_lineage(staged.select("event_type", *session, "ts", "query")).withColumn("minute", minute_bucket(F.col("ts")))
    usable = rows.where("user_id is not null and request_id is not null and ts is not null")
    search = F.when(is_search, F.struct("ts", "query"))
    in_minute = Window.partitionBy(*session, "minute").orderBy("ts", (~is_search).cast("int"), F.col("query").asc_nulls_first())
    near = usable.withColumn("near", F.last(search, ignorenulls=True).over(in_minute.rowsBetween(Window.unboundedPreceding, 0)))
    minutes = usable.groupBy(*session, "minute").agg(F.max(search).alias("latest"))
    earlier = Window.partitionBy(*session).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.select(*session, "minute", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    credited = near.where(~is_search).join(before, [*session, "minute"]).select("event_type", F.coalesce("near", "before").alias("search"))
    credited = credited.where("search is not null").select("event_type", "search.query")
    counts = {"searches": "product_search", "views": "product_view", "clicks": "product_click", "add_to_carts": "product_add_to_cart", "orders": "product_order"}
    return rows.where(is_search).select("event_type", "query").unionByName(credited).groupBy("query").agg(
        *(F.count_if(F.col("event_type") == event).alias(name) for name, event in counts.items()))


#: Products of a visit that are paired with each other in one task.
PAIRED_PRODUCTS = 256


def paired_groups(seen: DataFrame) -> DataFrame:
    """Products to pair, from distinct (visit_id, product_id).

    The products of a large visit are dealt out to blocks. Each pair of blocks is a group with the lists a
    and b, and each block a group with the list a alone, so one visit with thousands of
    products becomes many groups of bounded size.
    """
    large = seen.groupBy("visit_id").count().where(F.col("count") > PAIRED_PRODUCTS).select(
        "visit_id", F.ceil(F.col("count") / PAIRED_PRODUCTS).alias("blocks"))
    dealt = seen.join(large, "visit_id", "left").fillna(1, ["blocks"]).withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    # A text key, so that the join's dealing by visit does not stand in for dealing by group.
    group = F.concat_ws(":", F.least("own", "other"), F.greatest("own", "other"), "visit_id")
    dealt = dealt.select("visit_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "product_id", group.alias("group"))
    return dealt.groupBy("group").agg(
        F.first("visit_id").alias("visit_id"), F.first("low").alias("low"), F.first("high").alias("high"),
        F.collect_list(F.when(F.col("own") == F.col("low"), F.col("product_id"))).alias("a"),
        F.collect_list(F.when(F.col("own") > F.col("low"), F.col("product_id"))).alias("b"))


def product_pairs(seen: DataFrame) -> DataFrame:
    """How many visits two products share: (product_id, related_id, visits), each pair both ways.

    ``seen``: distinct (visit_id, product_id). Pairs are counted in the task where they arise, before
    the counts are shuffled.
    """
    within = F.filter("a", lambda p: p > F.col("first"))
    pairs = paired_groups(seen).select("low", "high", "a", "b", F.explode("a").alias("first")).select(
        "first", F.explode(F.when(F.col("low") == F.col("high"), within).otherwise(F.col("b"))).alias("second"))
    counted = pairs.groupBy(F.least("first", "second").alias("p"), F.greatest("first", "second").alias("q")).agg(F.count(F.lit(1)).alias("visits"))
    both = F.array(*(F.struct(F.col(x).alias("product_id"), F.col(y).alias("related_id")) for x, y in ("pq", "qp")))
    return counted.select("visits", F.inline(both)).select("product_id", "related_id", "visits")


def related_products(spark: SparkSession, base: str) -> DataFrame:
    """For every product, the ten products most often viewed in the same visit."""
    view = tables.read_catalog(spark, base)[VIEW]
    viewed = EventSpec(view.name, tuple(f for f in view.fields if f.name in ("visit_id", "product_id")))
    seen = staging.stage_event(tables.read_raw_events(spark, base), viewed, with_id=False).where(
        "visit_id is not null and product_id is not null").select("visit_id", "product_id").distinct()
    best = Window.partitionBy("product_id").orderBy(F.desc("visits"), "related_id")
    return product_pairs(seen).withColumn("ranking", F.row_number().over(best)).where("ranking <= 10").select(
        "product_id", "ranking", "related_id", "visits")


# ------------------------------------------------- reference SQL (DuckDB)

_STAGED = engagement.STAGED_PRODUCT_EVENTS_SQL
_DAY = engagement.LOCAL_DAY_SQL

PRODUCT_FUNNEL_DAILY_SQL = f"""
WITH {_STAGED},
counts AS (
  SELECT product_id, {_DAY} AS date,
         count(*) FILTER (WHERE event_type = 'product_view') AS views,
         count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
         count(*) FILTER (WHERE event_type = 'product_add_to_cart') AS add_to_carts,
         count(*) FILTER (WHERE event_type = 'product_order') AS orders
  FROM staged GROUP BY 1, 2)
SELECT *, CASE WHEN views > 0 THEN clicks / views END AS click_rate,
          CASE WHEN views > 0 THEN orders / views END AS order_rate
FROM counts
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_STAGED}
SELECT {_DAY} AS date, count(DISTINCT user_id) AS users, count(DISTINCT request_id) AS sessions,
       count(*) AS events
FROM staged GROUP BY 1
"""

WEEKLY_RETENTION_SQL = f"""
WITH {_STAGED},
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
  FROM staged WHERE user_id IS NOT NULL AND ts >= TIMESTAMP '2000-01-01'),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""

DWELL_TIME_MEDIAN_SQL = f"""
WITH {_STAGED}
SELECT product_id, count(*) AS views, median(dwell_time) AS median_dwell
FROM staged WHERE event_type = 'product_view' AND dwell_time IS NOT NULL GROUP BY 1
"""

_LAG_US = "(epoch_us(_ingested_at) - epoch_us(ts))"

ARRIVAL_LAG_HISTOGRAM_SQL = f"""
WITH {_STAGED}
SELECT event_type,
  CASE WHEN ts IS NULL THEN 'unknown'
       WHEN {_LAG_US} < 0 THEN 'negative'
       WHEN {_LAG_US} < 1000000 THEN 'under_1s'
       WHEN {_LAG_US} < 60000000 THEN '1s_1m'
       WHEN {_LAG_US} < 3600000000 THEN '1m_1h'
       WHEN {_LAG_US} < 86400000000 THEN '1h_1d'
       WHEN {_LAG_US} < 604800000000 THEN '1d_7d'
       ELSE '7d_plus' END AS band,
  count(*) AS events
FROM staged GROUP BY 1, 2
"""

LATE_EVENTS_BY_DAY_SQL = f"""
WITH {_STAGED}
SELECT {_DAY} AS date, count(*) AS events,
       count(*) FILTER (WHERE {_LAG_US} >= 86400000000) AS late_events,
       count(*) FILTER (WHERE {_LAG_US} >= 86400000000) / count(*) AS late_share,
       max({_LAG_US}) / 3600000000.0 AS max_lag_hours
FROM staged WHERE ts IS NOT NULL GROUP BY 1
"""

MISSING_DWELL_VIEWS_SQL = f"""
WITH {_STAGED}
SELECT {_DAY} AS date, count(*) AS views, count(*) FILTER (WHERE dwell_time IS NULL) AS no_dwell,
       count(*) FILTER (WHERE dwell_time IS NULL) / count(*) AS no_dwell_share
FROM staged WHERE event_type = 'product_view' AND ts IS NOT NULL GROUP BY 1
"""

CLOCK_SKEW_EVENTS_SQL = f"""
WITH {_STAGED}
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE ts > _ingested_at) AS future_ts,
       count(*) FILTER (WHERE ts < TIMESTAMP '2000-01-01 00:00:00') AS ancient_ts
FROM staged GROUP BY 1
HAVING count(*) FILTER (WHERE ts > _ingested_at) + count(*) FILTER (WHERE ts < TIMESTAMP '2000-01-01 00:00:00') > 0
"""

SEARCH_QUERY_COUNTS_SQL = """
WITH searches AS (
  SELECT
    CASE WHEN json_type(data, '$.query') = 'VARCHAR' THEN json_extract_string(data, '$.query') END AS query,
    CASE WHEN json_type(data, '$.user_id') = 'VARCHAR' THEN json_extract_string(data, '$.user_id') END AS user_id,
    CASE WHEN json_type(data, '$.result_count') = 'BIGINT'
              OR (json_type(data, '$.result_count') = 'UBIGINT'
                  AND CAST(json_extract(data, '$.result_count') AS UBIGINT) <= 9223372036854775807)
         THEN CAST(json_extract(data, '$.result_count') AS BIGINT)
         WHEN json_type(data, '$.result_count') = 'BOOLEAN'
         THEN CASE WHEN CAST(json_extract(data, '$.result_count') AS BOOLEAN) THEN 1 ELSE 0 END
    END AS result_count
  FROM raw_events WHERE event_name = 'product_search')
SELECT query, count(*) AS searches, count(DISTINCT user_id) AS users, avg(result_count) AS avg_results
FROM searches GROUP BY 1
"""

TOP_PRODUCTS_DAILY_SQL = f"""
WITH {_STAGED},
orders AS (
  SELECT {_DAY} AS date, product_id, count(*) AS orders
  FROM staged WHERE event_type = 'product_order' AND product_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY orders DESC, product_id ASC) AS INTEGER) AS ranking,
         product_id, orders FROM orders)
SELECT * FROM ranked WHERE ranking <= 10
"""

# Consecutive event types within a session depend only on the (ts, event_type)
# order: rows tied on both have the same type, so the event-id tie break
# cannot change any transition or the view-before-order test.
_SEQUENCED = f"""
{_STAGED},
seq AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts ASC NULLS FIRST, event_type) AS event_seq
  FROM staged)"""

SESSION_FUNNEL_SQL = f"""
WITH {_SEQUENCED}
SELECT request_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'product_add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'product_order') AS orders,
       count(DISTINCT user_id) AS users,
       coalesce(min(event_seq) FILTER (WHERE event_type = 'product_view')
                < max(event_seq) FILTER (WHERE event_type = 'product_order'), false) AS converted
FROM seq GROUP BY request_id
"""

SESSION_TRANSITIONS_SQL = f"""
WITH {_SEQUENCED}
SELECT a.event_type AS from_type, b.event_type AS to_type, count(*) AS transitions,
       count(DISTINCT coalesce(a.request_id, '') || CASE WHEN a.request_id IS NULL THEN '#' ELSE '' END) AS sessions
FROM seq a JOIN seq b
  ON a.request_id IS NOT DISTINCT FROM b.request_id AND b.event_seq = a.event_seq + 1
GROUP BY 1, 2
"""

VIEW_TO_ORDER_LATENCY_EXACT_SQL = f"""
WITH {_STAGED},
per_session AS (
  SELECT request_id,
         min(ts) FILTER (WHERE event_type = 'product_view') AS first_view,
         min(ts) FILTER (WHERE event_type = 'product_order') AS first_order
  FROM staged WHERE ts IS NOT NULL GROUP BY request_id)
SELECT CAST((first_view AT TIME ZONE 'UTC') AT TIME ZONE 'America/Toronto' AS DATE) AS date,
       count(*) AS sessions,
       count(*) FILTER (WHERE first_order >= first_view) AS converted_sessions,
       avg((epoch_us(first_order) - epoch_us(first_view)) / 1000000.0)
         FILTER (WHERE first_order >= first_view) AS avg_latency_s
FROM per_session WHERE first_view IS NOT NULL AND first_order IS NOT NULL GROUP BY 1
"""

ENGAGEMENT_BY_APP_VERSION_SQL = f"""
WITH {_STAGED}
SELECT CASE WHEN json_type(s.data, '$.app_version') = 'VARCHAR' THEN json_extract_string(s.data, '$.app_version') END
         AS app_version,
       {_DAY} AS date,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'product_add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'product_order') AS orders,
       count(*) FILTER (WHERE event_type = 'product_view' AND dwell_time IS NULL) AS views_without_dwell
FROM staged s GROUP BY 1, 2
"""

SEARCH_ATTRIBUTION_SQL = f"""
WITH {engagement.staged_product_events_sql().replace("'product_order')", "'product_order', 'product_search')")},
search AS (SELECT *, CASE WHEN json_type(data, '$.query') = 'VARCHAR' THEN json_extract_string(data, '$.query') END AS query
           FROM staged WHERE event_type = 'product_search'),
event AS (SELECT *, row_number() OVER () AS n FROM staged WHERE event_type <> 'product_search'),
followed AS (
  SELECT e.event_type, s.query, row_number() OVER (PARTITION BY e.n ORDER BY s.ts DESC, s.query DESC NULLS LAST) AS place
  FROM event e JOIN search s ON e.user_id = s.user_id AND e.request_id = s.request_id AND s.ts <= e.ts),
counted AS (SELECT event_type, query FROM search UNION ALL SELECT event_type, query FROM followed WHERE place = 1)
SELECT query, count(*) FILTER (WHERE event_type = 'product_search') AS searches,
       count(*) FILTER (WHERE event_type = 'product_view') AS views,
       count(*) FILTER (WHERE event_type = 'product_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'product_add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'product_order') AS orders
FROM counted GROUP BY query
"""

RELATED_PRODUCTS_SQL = f"""
WITH {_STAGED},
seen AS (SELECT DISTINCT visit_id, product_id FROM staged WHERE event_type = 'product_view' AND product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS visits
  FROM seen a JOIN seen b ON a.visit_id = b.visit_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY visits DESC, related_id) AS INTEGER) AS ranking, related_id, visits
FROM pairs QUALIFY ranking <= 10
"""
