"""Metric tables kept current from stored sums and counts, without their history.

Counts, means and latest times of a group can be put together from those of its parts. For every
load of source rows, the totals of its groups are stored: row counts, and sum and count for each mean.
A refresh adds up the stored totals of the groups that the new loads touch. It reads no earlier source
rows, so these may be deleted, and it costs the same for tables with and without a time key.

A load is in the table once it is ticked off, which comes last. A refresh that was broken off is
repeated from the same totals, so no row counts twice. Totals of many loads are added up into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.operators import incremental as inc
from eventmart.operators.mart import is_event, measure_column, metric_count
from eventmart.sources import loads
from eventmart.specs import Metric, Pipeline


def _sum_and_count(m: Metric) -> tuple[str, str]:
    return f"{m.name}__sum", f"{m.name}__count"


def group_totals(keyed: DataFrame, pipeline: Pipeline) -> DataFrame:
    """Latest time, row counts, and sum and count of each averaged measure, by group."""
    diff, t = pipeline.source_row_differentiator, pipeline.incremental_time_field
    sums: list[Column] = [F.max(t).alias(t)]
    for m in pipeline.metrics:
        if m.agg == "count":
            sums.append(metric_count(diff, m))
        else:
            value = F.when(is_event(diff, m.event), F.col(measure_column(m)).cast("double"))
            sums += [f(value).alias(name) for f, name in zip((F.sum, F.count), _sum_and_count(m))]
    return keyed.groupBy(*pipeline.key_names).agg(*sums)


def add_totals(totals: DataFrame, pipeline: Pipeline) -> DataFrame:
    """Totals of whole groups from those of their parts."""
    t = pipeline.incremental_time_field
    names = [n for m in pipeline.metrics for n in ([m.name] if m.agg == "count" else _sum_and_count(m))]
    return totals.groupBy(*pipeline.key_names).agg(F.max(t).alias(t), *(F.sum(n).alias(n) for n in names))


def metrics_of(totals: DataFrame, pipeline: Pipeline) -> DataFrame:
    """The metric table that totals stand for; a mean over nothing is NULL."""
    def metric(m: Metric) -> Column:
        if m.agg == "count":
            return F.col(m.name)
        total, count = _sum_and_count(m)
        return F.when(F.col(count) > 0, F.col(total) / F.col(count)).alias(m.name)
    return totals.select(pipeline.incremental_time_field, *pipeline.key_names, *map(metric, pipeline.metrics))


def _totals_schema(pipeline: Pipeline, schema: StructType) -> str:
    """Stored columns of totals, for a metric table with this schema."""
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name in (pipeline.incremental_time_field, *pipeline.key_names)]
    for m in pipeline.metrics:
        columns += [f"`{m.name}` bigint"] if m.agg == "count" else [f"`{n}` {kind}" for n, kind in zip(_sum_and_count(m), ("double", "bigint"))]
    return ", ".join([*columns, "load string"])


def store_totals(spark: SparkSession, path: str, load: str, keyed: DataFrame, pipeline: Pipeline, partition: str | None) -> None:
    """Store the totals of one load of source rows beside the table at ``path``, unless they are there."""
    if load not in loads.known_loads(spark, f"{path}-totals"):
        loads.write_load(group_totals(keyed, pipeline), f"{path}-totals", load, partition)


def refresh_from_totals(spark: SparkSession, path: str, pipeline: Pipeline, schema: StructType, partition: str | None) -> None:
    """Bring the table at ``path`` up to date with all loads whose totals are stored.

    Only groups of loads that are not in the table yet are computed, and only their partitions rewritten.
    """
    keys, folder = pipeline.key_names, f"{path}-totals"
    pending = sorted(loads.finished_loads(spark, folder).keys() - loads.ticked(spark, f"{path}-taken"))
    if not pending:
        return
    columns = _totals_schema(pipeline, schema)
    stored = loads.read_loads(spark, folder, columns)
    new = stored.where(F.substring_index("load", ".", 1).isin(pending))
    touched = None
    if partition:
        touched = inc.distinct_days(new, partition)
        stored = stored.where(inc.on_days(partition, touched))
    changed = new.select(*keys).distinct()
    parts = stored.alias("l").join(changed.alias("r"), inc.null_safe_match(keys), "left_semi")
    scratch = inc.scratch_folder(path, "delta")
    metrics_of(add_totals(parts, pipeline), pipeline).write.parquet(scratch)
    inc.upsert_by_key(spark, path, inc.read_stored(spark, scratch, schema), keys, partition, schema, keys, touched)
    inc.remove_scratch(spark, scratch)
    loads.tick_off(spark, f"{path}-taken", pending)
    loads.merge_loads(spark, folder, f"{path}-taken", columns, partition, lambda rows: add_totals(rows, pipeline))
