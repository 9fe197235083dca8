"""Tables that arrive load by load, each load in a folder of its own.

A folder ``load=<id>.<attempt>`` counts once Spark has finished writing it. A load that was broken off
is written again under another attempt, so nothing is counted twice and no
folder of an earlier run is ever deleted. What has been done with a load is recorded
by an empty file with its id.

Loads that are done with are merged, MERGED_AT_ONCE of them into one and as many of those into the next,
so the folders to read grow with the logarithm of the loads. Before a merged load is written, empty files
``<folder>-replaced/<id>.<merged id>`` name the loads that it stands for; they hold once it is finished. The folders
of replaced loads are no longer read, and :func:`replaced_folders` lists them for whoever clears the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.incremental import _fs, rebalanced

MERGED_AT_ONCE = 16


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    fs, where = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def _complete(spark: SparkSession, folder: str) -> dict[str, str]:
    """The folder of each load that was written to its end, replaced or not."""
    fs, pattern = _fs(spark, f"{folder}/load=*/_SUCCESS")
    found: dict[str, str] = {}
    for name in sorted(s.getPath().getParent().getName() for s in fs.globStatus(pattern) or ()):
        found.setdefault(name.removeprefix("load=").split(".")[0], f"{folder}/{name}")
    return found


def _replaced(spark: SparkSession, folder: str, complete: Iterable[str]) -> set[str]:
    """Loads whose rows stand in a finished merged load, or in one that was merged in turn."""
    pairs = [name.split(".") for name in folder_names(spark, f"{folder}-replaced")]
    standing, gone = set(complete), set()
    while more := {load for load, merged in pairs if merged in standing | gone} - gone:
        gone |= more
    return gone


def finished_loads(spark: SparkSession, folder: str) -> dict[str, str]:
    """The folder of each finished load, by load id; a merged load instead of those that it replaces."""
    complete = _complete(spark, folder)
    gone = _replaced(spark, folder, complete)
    return {load: path for load, path in complete.items() if load not in gone}


def known_loads(spark: SparkSession, folder: str) -> set[str]:
    """The ids of all loads whose rows are stored, under their own id or merged."""
    complete = _complete(spark, folder)
    return complete.keys() | _replaced(spark, folder, complete)


def replaced_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders that no reader opens any more, as a merged load holds their rows."""
    complete = _complete(spark, folder)
    return [complete[load] for load in sorted(_replaced(spark, folder, complete) & complete.keys())]


def read_loads(spark: SparkSession, folder: str, schema: str, only: Iterable[str] | None = None) -> DataFrame:
    """Rows of all finished loads, or of those in ``only``; ``schema`` ends with ``load STRING``, which holds ``<id>.<attempt>``."""
    finished = finished_loads(spark, folder)
    paths = [finished[load] for load in (finished if only is None else only)]
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_load(rows: DataFrame, folder: str, load: str, partition: str | None = None) -> None:
    """Store the rows of one load, in folders by ``partition`` if it is given."""
    writer = rebalanced(rows, partition).write.partitionBy(partition) if partition else rows.write
    writer.parquet(f"{folder}/load={load}.{uuid.uuid4().hex[:8]}")


def ticked(spark: SparkSession, folder: str) -> set[str]:
    """Loads that have been ticked off in ``folder``."""
    return set(folder_names(spark, folder))


def tick_off(spark: SparkSession, folder: str, loads: Iterable[str]) -> None:
    for load in loads:
        fs, marker = _fs(spark, f"{folder}/{load}")
        fs.create(marker, True).close()


def _level(load: str) -> int:
    """How often the rows of a load have been merged."""
    return int(load.split("-")[1]) if load.startswith("merged-") else 0


def merge_loads(spark: SparkSession, folder: str, done: str, schema: str, partition: str | None = None,
                combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge loads that are ticked off in ``done``, wherever MERGED_AT_ONCE of one level have come together.

    ``combine`` may add up rows of different loads. Only one job at a time may change a table.
    """
    level = 0
    while True:
        finished = finished_loads(spark, folder).keys() & ticked(spark, done)
        if not any(_level(load) >= level for load in finished):
            return
        group = sorted(load for load in finished if _level(load) == level)
        level += 1
        if len(group) < MERGED_AT_ONCE:
            continue
        merged = f"merged-{level}-{uuid.uuid4().hex[:12]}"
        rows = read_loads(spark, folder, schema).where(F.substring_index("load", ".", 1).isin(group)).drop("load")
        tick_off(spark, f"{folder}-replaced", [f"{load}.{merged}" for load in group])
        tick_off(spark, done, [merged])
        write_load(combine(rows), folder, merged, partition)
