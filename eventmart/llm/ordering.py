"""Number the rows of a table in a total order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.sources.workspace import cut_lineage


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add each row's place in the given order, from 1.

    Rows are dealt out by ranges and sorted there; a row's place is its place in its range plus
    the sizes of the ranges before, of which there is one number for each partition. Rows that are
    equal in all of `order` get neighbouring places.
    """
    spark = df.sparkSession
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id())
    placed = cut_lineage(placed)
    part = F.shiftright("__place", 33).alias("__part")
    before, total = [], 1
    for row in placed.groupBy(part).count().orderBy("__part").collect():
        before.append((row[0], total))
        total += row[1]
    starts = spark.createDataFrame(before, "__part long, __start long")
    place = F.col("__start") + F.col("__place").bitwiseAND((1 << 33) - 1)
    return placed.select("*", part).join(F.broadcast(starts), "__part").select(*df.columns, place.alias(name))
