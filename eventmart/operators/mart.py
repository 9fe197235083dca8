"""Metric tables: conditional aggregates of a source by declared group keys.

A pipeline names a source (a spine or any table with a row-type column), its
group keys, and ``count``/``avg`` metrics per event type. All metrics come
from one ``GROUP BY`` with conditional aggregates, so the build is one scan and
one shuffle of partial aggregates (Spark combines map-side, which also absorbs
hot keys such as an anonymous user). Each group also keeps ``MAX`` of the
incremental time field, the arrival high-water mark used by refreshes.

``avg`` metrics need a measure field. A spine built here carries it as
``<event>__<field>``; a stored or foreign source that lacks it gets it by a
left join to the staged table of that event (:func:`join_event_fields`).
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.specs import GroupKey, Metric, Pipeline, Transform


def transform_with_args(operand: Column, t: Transform) -> Column:
    """Apply one named SQL function; the operand sits at ``field_pos`` and the
    other arguments are string literals."""
    args = [F.lit(a) for a in t.args]
    args.insert(t.field_pos, operand)
    return F.call_function(t.name, *args)


def group_key_column(key: GroupKey) -> Column:
    """The key's expression. The first transform listed is outermost:
    ``[f, g]`` gives ``f(g(field))``. Without transforms the key is the
    same-named column."""
    if not key.transforms:
        return F.col(key.name)
    expr = F.col(key.field)
    for t in reversed(key.transforms):
        expr = transform_with_args(expr, t)
    return expr.alias(key.name)


def derive_group_keys(df: DataFrame, keys: tuple[GroupKey, ...] | list[GroupKey]) -> DataFrame:
    """Add (or replace) one column per group key."""
    return df.withColumns({k.name: group_key_column(k) for k in keys if k.transforms})


def is_event(differentiator: str, event: str) -> Column:
    return F.col(differentiator) == F.lit(event)


def measure_column(m: Metric) -> str:
    return m.carried_column


def metric_count(differentiator: str, m: Metric) -> Column:
    """Rows of one event type in the group; 0 when none."""
    return F.count(F.when(is_event(differentiator, m.event), F.lit(1))).alias(m.name)


def metric_avg(differentiator: str, m: Metric) -> Column:
    """Mean of the event's measure, NULLs skipped; NULL when none."""
    return F.avg(F.when(is_event(differentiator, m.event),
                        F.col(measure_column(m)).cast("double"))).alias(m.name)


def metric_column(differentiator: str, m: Metric) -> Column:
    return metric_count(differentiator, m) if m.agg == "count" else metric_avg(differentiator, m)


def aggregate_groups(df: DataFrame, pipeline: Pipeline) -> DataFrame:
    """One GROUP BY for all metrics plus each group's latest incremental time."""
    t = pipeline.incremental_time_field
    aggs = [F.max(t).alias(t)] + [metric_column(pipeline.source_row_differentiator, m)
                                  for m in pipeline.metrics]
    return df.groupBy(*pipeline.key_names).agg(*aggs).select(
        t, *pipeline.key_names, *[m.name for m in pipeline.metrics])


def carry_measures(staged: DataFrame, pipeline: Pipeline) -> DataFrame:
    """Expose each ``avg`` measure of a one-pass staged frame as ``<event>__<field>``."""
    diff = pipeline.source_row_differentiator
    cols = {}
    for m in pipeline.metrics:
        if m.agg == "avg" and m.carried_column not in staged.columns:
            cols[m.carried_column] = F.when(is_event(diff, m.event), F.col(m.fields[0]))
    return staged.withColumns(cols) if cols else staged


def missing_measures(source: DataFrame, pipeline: Pipeline) -> list[Metric]:
    return [m for m in pipeline.metrics
            if m.agg == "avg" and m.carried_column not in source.columns]


def join_event_fields(source: DataFrame, staged: Mapping[str, DataFrame],
                      pipeline: Pipeline) -> DataFrame:
    """Fetch measure fields a source dropped, one left join per event type.

    The join matches ``event_id`` **and** the row type, so only that event's
    rows get the field. The staged side is made unique on ``event_id`` first:
    identical raw rows share an id, and without that each of n copies would
    match n times.
    """
    diff = pipeline.source_row_differentiator
    needed: dict[str, list[Metric]] = {}
    for m in missing_measures(source, pipeline):
        needed.setdefault(m.event, []).append(m)
    out = source
    for event, metrics in needed.items():
        if event not in staged:
            raise ValueError(f"no staged table for event {event}")
        fields = sorted({m.fields[0] for m in metrics})
        right = (staged[event]
                 .select("event_id", *[F.col(f).alias(f"{event}__{f}") for f in fields])
                 .dropDuplicates(["event_id"])
                 .withColumnRenamed("event_id", "_fetch_id"))
        cond = (F.col("event_id") == F.col("_fetch_id")) & is_event(diff, event)
        out = out.join(right, cond, "left").drop("_fetch_id")
    return out


def build_mart(source: DataFrame, pipeline: Pipeline,
               staged: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Full build of a metric table: keys, measures (carried or fetched), aggregate."""
    src = source
    if missing_measures(src, pipeline):
        src = join_event_fields(src, staged or {}, pipeline)
    return aggregate_groups(derive_group_keys(src, pipeline.group_keys), pipeline)
