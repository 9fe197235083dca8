"""Stored metric tables and their incremental maintenance.

A stored mart is a Parquet folder partitioned by its date key. Next to the
data sits a small state file (``_mart_state``, ignored by Spark's partition
discovery) holding the **committed** arrival high-water mark: the largest
arrival time in the table after the last refresh that finished.

A refresh:

1. reads the committed mark (a floor of 1900-01-01 when there is none);
2. finds the groups that have a source row arriving strictly after it;
3. recomputes those groups from the **full** history (a late event of any age
   corrects its own day), via a null-safe semi-join on the derived keys;
4. upserts them by key: only the date partitions holding touched groups are
   rewritten, untouched groups keep their stored rows, nothing is deleted;
5. commits the new mark last.

If a refresh dies before step 5 the committed mark is still the old one, so
running it again recomputes every group the failed run meant to. If it dies
inside step 4, old files of a partition may be gone and new ones missing. The
merged partitions are therefore first written whole to a folder beside the
table, and the next change to the table puts them in place before it starts.
Either way the rerun ends equal to a full build.

The mark is global and the comparison strict, matching the declared design:
a row that arrives at or below the mark (out of arrival order) is missed until
its group is touched again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.functions.time import ntz_lit
from eventmart.operators.mart import aggregate_groups, derive_group_keys
from eventmart.specs import Pipeline

FLOOR_MARK = dt.datetime(1900, 1, 1)
STATE_DIR = "_mart_state"


def null_safe_match(keys: Sequence[str], left: str = "l", right: str = "r") -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def rebalanced(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    A REBALANCE exchange: rows of one output folder meet in few tasks (few
    files per folder instead of one per task), and adaptive execution splits
    an oversized folder over several tasks and merges small ones.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def write_partitioned(df: DataFrame, path: str, partition_col: str | None,
                      order: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``partition_col`` (rebalanced first), rows
    sorted by ``order`` within each file so row-group statistics can skip
    data on key lookups and similar rows compress together."""
    writer_df = rebalanced(df, partition_col) if partition_col else df
    if order:
        writer_df = writer_df.sortWithinPartitions(*order)
    w = writer_df.write.mode(mode)
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


_MARK_NAME = "%Y%m%dT%H%M%S%f"
_NO_MARK = "none"


def read_committed_mark(spark: SparkSession, path: str) -> dt.datetime | None:
    """The last committed mark, or None when no refresh has committed yet.

    Commits are empty marker files named by their mark; marks only grow, so
    the largest name is the latest commit and no file is ever rewritten.
    """
    fs, state = _fs(spark, f"{path}/{STATE_DIR}")
    if not fs.exists(state):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(state)]
    marks = [dt.datetime.strptime(n[5:], _MARK_NAME) for n in names
             if n.startswith("mark-") and n[5:] != _NO_MARK]
    return max(marks) if marks else None


def commit_mark(spark: SparkSession, path: str, mark: dt.datetime | None) -> None:
    """Record a new committed mark as an empty marker file (atomic create)."""
    name = _NO_MARK if mark is None else mark.strftime(_MARK_NAME)
    fs, marker = _fs(spark, f"{path}/{STATE_DIR}/mark-{name}")
    fs.create(marker, True).close()


def scratch_folder(path: str, kind: str) -> str:
    """A fresh folder beside the table at ``path`` for one run's intermediate rows."""
    return f"{path.rstrip('/')}-{kind}/{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run got from :func:`scratch_folder` and is done with."""
    fs, where = _fs(spark, folder)
    fs.delete(where, True)


def distinct_days(rows: DataFrame, column: str) -> list[int | None]:
    """The days in a date column as numbers. Client clocks can name any day, also
    ones that Python's dates cannot hold."""
    return [r[0] for r in rows.select(F.unix_date(column)).distinct().collect()]


def on_days(column: str, days: Sequence[int | None]) -> Column:
    """Whether a date column is one of ``days`` (None: NULL); prunes partitions."""
    named = F.coalesce(F.unix_date(column).isin([d for d in days if d is not None]), F.lit(False))
    return named | F.col(column).isNull() if None in days else named


_REPLACED = "_replaced"
_WHOLE = "-whole"


def _replace_partitions(spark: SparkSession, merged: str, path: str, partition_col: str | None,
                        schema: StructType, order: Sequence[str]) -> None:
    """Overwrite the partitions of the table at ``path`` that occur in the finished folder ``merged``,
    or all of them if its name says that it holds the whole table."""
    rows = read_stored(spark, merged, schema)
    if partition_col:
        rows = rebalanced(rows, partition_col)
    if order:
        rows = rows.sortWithinPartitions(*order)
    writer = rows.write.mode("overwrite")
    if partition_col:
        writer = writer.option("partitionOverwriteMode", "static" if merged.endswith(_WHOLE) else "dynamic").partitionBy(partition_col)
    writer.parquet(path)
    fs, marker = _fs(spark, f"{merged}/{_REPLACED}")
    fs.create(marker, True).close()


def finish_interrupted(spark: SparkSession, path: str, partition_col: str | None,
                       schema: StructType, order: Sequence[str] = ()) -> None:
    """Put in place the merged partitions of a run that died while it replaced them.

    Folders that were never finished are passed over: their run had not yet
    touched the table. Those of other runs are marked, not deleted.
    """
    fs, root = _fs(spark, f"{path.rstrip('/')}-merged")
    if not fs.exists(root):
        return
    for status in sorted(fs.listStatus(root), key=lambda s: s.getModificationTime()):
        folder = status.getPath().toString()
        if path_exists(spark, f"{folder}/_SUCCESS") and not path_exists(spark, f"{folder}/{_REPLACED}"):
            _replace_partitions(spark, folder, path, partition_col, schema, order)


def high_water_mark(mart: DataFrame, time_field: str = "_ingested_at") -> DataFrame:
    """One row: the table's largest arrival time, or 1900-01-01 when it is empty."""
    return mart.agg(F.coalesce(F.max(time_field), ntz_lit(FLOOR_MARK)).alias("mark"))


def stored_mark(spark: SparkSession, path: str, time_field: str = "_ingested_at",
                schema: StructType | None = None) -> dt.datetime:
    """The mark a refresh starts from.

    The committed mark when there is one. A table that one finished write has
    stored starts from its largest arrival time. A missing or empty table, and one
    whose first write broke off while files were put in place, start from the
    1900-01-01 floor, so that every group is computed.
    """
    mark = read_committed_mark(spark, path)
    if mark is not None:
        return mark
    if path_exists(spark, f"{path}/_SUCCESS"):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        top = reader.parquet(path).agg(F.max(time_field)).first()[0]
        if top is not None:
            return top
    return FLOOR_MARK


def affected_group_rows(source: DataFrame, keys: Sequence[str], time_field: str,
                        mark, prune_key: str | None = None,
                        key_source: DataFrame | None = None) -> DataFrame:
    """All rows, old and new, of every group that has a row after ``mark``.

    Null-safe semi-join of the source with the keys of its new rows. Spark
    turns this into a hash join on the coalesced keys; AQE broadcasts the key
    side when its measured size allows and splits skewed partitions otherwise.

    ``prune_key`` names a date among the keys: the touched days are read first,
    and only history of these days reaches the join. No row is shuffled for this.

    ``key_source`` supplies the new rows' keys when ``source`` is costly to
    compute and a cheaper frame with the same keys exists. If it is read from
    files, Spark knows its size, and sends few keys to the history instead of
    shuffling both.
    """
    new_rows = (key_source if key_source is not None else source).where(F.col(time_field) > ntz_lit(mark))
    new_keys = new_rows.select(*keys).distinct()
    history = source
    if prune_key is not None:
        history = source.where(on_days(prune_key, distinct_days(new_rows, prune_key)))
    return history.alias("l").join(new_keys.alias("r"), null_safe_match(keys), "left_semi")


def touched_groups(source: DataFrame, keys: Sequence[str], time_field: str, mark) -> DataFrame:
    return source.where(F.col(time_field) > ntz_lit(mark)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("new_rows"))


def upsert_by_key(spark: SparkSession, path: str, delta: DataFrame, keys: Sequence[str],
                  partition_col: str | None, schema: StructType,
                  order: Sequence[str] = (), touched: Sequence | None = None) -> None:
    """Merge ``delta`` into the table at ``path``: matching keys are replaced,
    new keys inserted, nothing deleted. NULL keys match NULL keys.

    Only partitions whose date occurs in ``delta`` are read and rewritten; a
    table without a partition column is rewritten whole. The merged rows are
    stored beside the table first, so a run that dies while it replaces files
    loses nothing: the next call finishes its work. ``delta`` should be
    materialised; pass ``touched``, its days as numbers, when they are known.
    """
    cols = schema.fieldNames()
    finish_interrupted(spark, path, partition_col, schema, order)
    if not path_exists(spark, path):
        write_partitioned(delta.select(*cols), path, partition_col, order)
        return
    stored = read_stored(spark, path, schema)
    if partition_col:
        stored = stored.where(on_days(partition_col, distinct_days(delta, partition_col) if touched is None else touched))
    kept = stored.alias("l").join(delta.select(*keys).alias("r"), null_safe_match(keys), "left_anti")
    merged = kept.select(*cols).unionByName(delta.select(*cols))
    staging = scratch_folder(path, "merged")
    merged.write.parquet(staging)
    _replace_partitions(spark, staging, path, partition_col, schema, order)
    remove_scratch(spark, staging)


def replace_table(spark: SparkSession, path: str, rows: DataFrame, partition_col: str | None, schema: StructType) -> None:
    """Store ``rows``, which may be read from the table at ``path``, in place of all its rows.

    As with :func:`upsert_by_key`, they are stored beside the table first, and
    :func:`finish_interrupted` completes a run that dies while it replaces files.
    """
    staging = scratch_folder(path, "merged") + _WHOLE
    rows.select(*schema.fieldNames()).write.parquet(staging)
    _replace_partitions(spark, staging, path, partition_col, schema, ())
    remove_scratch(spark, staging)


def refresh_mart(spark: SparkSession, path: str, source: DataFrame, pipeline: Pipeline,
                 schema: StructType, partition_col: str | None = "date") -> dict:
    """Incremental refresh of a stored mart from its full-history ``source``.

    ``source`` must carry the pipeline's measures (see
    :func:`eventmart.operators.mart.carry_measures`). Returns a small report:
    the mark used and the new mark.
    """
    t = pipeline.incremental_time_field
    keys = pipeline.key_names
    finish_interrupted(spark, path, partition_col, schema, keys)
    mark = stored_mark(spark, path, t, schema)
    keyed = derive_group_keys(source, pipeline.group_keys)
    keys_dir = scratch_folder(path, "keys")
    keyed.where(F.col(t) > ntz_lit(mark)).groupBy(*keys).agg(F.max(t).alias(t)).write.parquet(keys_dir)
    changed = spark.read.schema(StructType([f for f in schema if f.name in (t, *keys)])).parquet(keys_dir)
    affected = affected_group_rows(keyed, keys, t, mark, partition_col, changed)
    delta = aggregate_groups(affected, pipeline)
    # Materialise the recomputed groups once: they feed the partition list,
    # the merge and the new mark.
    delta_dir = scratch_folder(path, "delta")
    delta.write.parquet(delta_dir)
    delta_df = read_stored(spark, delta_dir, schema)
    if partition_col:
        stats = delta_df.groupBy(F.unix_date(partition_col)).agg(F.max(t).alias("m")).collect()
        touched = [r[0] for r in stats]
        new_max = max((r.m for r in stats if r.m is not None), default=None)
    else:
        touched, new_max = None, delta_df.agg(F.max(t)).first()[0]
    if not path_exists(spark, path):
        write_partitioned(delta_df, path, partition_col, keys)
    elif touched or new_max is not None:
        upsert_by_key(spark, path, delta_df, keys, partition_col, schema, keys, touched)
    previous = mark if mark != FLOOR_MARK else None
    committed = max([m for m in (previous, new_max) if m is not None], default=None)
    if committed != previous or read_committed_mark(spark, path) is None:
        commit_mark(spark, path, committed)
    remove_scratch(spark, keys_dir)
    remove_scratch(spark, delta_dir)
    return {"mark": mark, "new_mark": committed}


def build_and_store(spark: SparkSession, path: str, mart: DataFrame, pipeline: Pipeline,
                    schema: StructType, partition_col: str | None = "date") -> None:
    """Full build written to ``path`` with its committed mark."""
    write_partitioned(mart.select(*schema.fieldNames()), path, partition_col, pipeline.key_names)
    stored = read_stored(spark, path, schema)
    commit_mark(spark, path, stored.agg(F.max(pipeline.incremental_time_field)).first()[0])
