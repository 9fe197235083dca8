"""Staging: the raw event log to typed per-event tables.

The raw log is ``(event_name STRING, ingested_at TIMESTAMP_NTZ, data STRING)``
with ``data`` a JSON object. A staged row holds ``event_id``, each declared
field typed by its declaration, and ``_ingested_at``. A declared field takes
the value under its exact key; an absent key, JSON null or a value of another
JSON type gives NULL. Strings are kept verbatim.

``stage_events`` stages several event types in **one pass** over the log: one
scan with the name filter pushed into Parquet, one parse per row, and one
projection whose columns switch on the event name. Catalyst cannot turn a
union of per-event scans into this by itself, and at scale the per-event form
would read the log once per event type.

Each payload member and its JSON type are computed once per row in their own
projection; Catalyst keeps such projections apart because collapsing them
would repeat a costly expression, so typed columns only read attributes. A filter
on typed columns moves below these projections, but not below the parse.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import hashing
from eventmart.functions import json as js
from eventmart.functions.time import micros_to_ntz, ntz_lit
from eventmart.specs import EPOCH_UNITS, EventSpec, FieldSpec

PARSED = "_payload"
SPARK_TYPES = {"string": "string", "float": "double", "int": "bigint",
               "boolean": "boolean", "timestamp": "timestamp_ntz"}


def filter_event(raw: DataFrame, name: str | Iterable[str]) -> DataFrame:
    """Rows of one (or several) event types, matched exactly; pushed into the scan."""
    names = [name] if isinstance(name, str) else list(name)
    cond = F.col("event_name") == names[0] if len(names) == 1 else F.col("event_name").isin(*names)
    return raw.where(cond)


def typed_member(m: Column, t: Column, f: FieldSpec) -> Column:
    """A payload member typed by its declaration, given the member ``m`` and its
    JSON type ``t``. Timestamps come out as epoch microseconds (BIGINT)."""
    if f.type == "string":
        return F.when(t == F.lit("STRING"), F.try_variant_get(m, "$", "string"))
    if f.type == "float":
        number = t.isin(*js.INTEGER_TYPES) | t.startswith("DECIMAL") | (t == F.lit("DOUBLE"))
        return F.when(number, F.try_variant_get(m, "$", "double"))
    if f.type in ("int", "timestamp"):
        value = F.when(t.isin(*js.INTEGER_TYPES, "BOOLEAN"), F.try_variant_get(m, "$", "bigint"))
        return value if f.type == "int" else F.try_multiply(value, F.lit(EPOCH_UNITS[f.unit or "s"]).cast("bigint"))
    if f.type == "boolean":
        return F.when(t == F.lit("BOOLEAN"), F.try_variant_get(m, "$", "boolean"))
    return F.when(t == F.lit("STRING"), F.try_variant_get(m, "$", "string")).otherwise(F.to_json(m))


def union_fields(specs: Iterable[EventSpec]) -> list[tuple[str, str]]:
    """Field names across specs in first-declared order, with their Spark type.

    A field declared with different types by different events is refused:
    one column cannot hold both.
    """
    seen: dict[str, str] = {}
    for spec in specs:
        for f in spec.fields:
            t = SPARK_TYPES.get(f.type, "string")
            if seen.setdefault(f.name, t) != t:
                raise ValueError(f"field {f.name} is declared with different types")
    return list(seen.items())


def compatible_specs(specs: Iterable[EventSpec]) -> list[list[EventSpec]]:
    """Specs in as few groups as their order allows, so that within a group a shared
    field name always has the same type and one frame can hold all its events."""
    groups: list[tuple[dict[str, str], list[EventSpec]]] = []
    for spec in specs:
        types = {f.name: SPARK_TYPES.get(f.type, "string") for f in spec.fields}
        for known, members in groups:
            if all(known.get(name, t) == t for name, t in types.items()):
                known.update(types)
                members.append(spec)
                break
        else:
            groups.append((dict(types), [spec]))
    return [members for _, members in groups]


def stage_events(raw: DataFrame, specs: Mapping[str, EventSpec] | Iterable[EventSpec],
                 with_id: bool = True, event_col: str = "event_type", keep: Iterable[str] = ()) -> DataFrame:
    """Several event types staged in one pass, as if unioned by name.

    Columns: ``event_type`` (named by ``event_col``; None drops it),
    ``event_id``, the union of declared fields (NULL for an event that does
    not declare one), ``_ingested_at``, and the columns of ``raw`` named in ``keep``.
    """
    spec_list = list(specs.values()) if isinstance(specs, Mapping) else list(specs)
    names = [s.name for s in spec_list]
    fields = union_fields(spec_list)
    member_of = {name: f"_m{i}" for i, (name, _) in enumerate(fields)}
    type_of = {name: f"_t{i}" for i, (name, _) in enumerate(fields)}
    name = F.col("event_name")

    rows = filter_event(raw, names).select("event_name", "ingested_at", "data", *keep)
    parsed = js.compute_once(rows, **{PARSED: js.parse(F.col("data"))})
    members = parsed.select("*", *[js.member(F.col(PARSED), n).alias(member_of[n]) for n, _ in fields])
    typed_in = members.select(
        "*", *[js.json_type(F.col(member_of[n])).alias(type_of[n]) for n, _ in fields],
        *([F.to_json(F.col(PARSED)).alias(hashing.SPARK_TEXT)] if with_id else []))

    cols = [] if event_col is None else [name.alias(event_col)]
    if with_id:
        cols.append(hashing.event_id_from(F.col("data"), F.col("ingested_at"),
                                          F.col(hashing.SPARK_TEXT)).alias("event_id"))
    timestamp_fields = []
    for field_name, spark_type in fields:
        by_expr: list[tuple[FieldSpec, list[str]]] = []
        for spec in spec_list:
            f = spec.field(field_name)
            if f is None:
                continue
            for known, events in by_expr:
                if known == f:
                    events.append(spec.name)
                    break
            else:
                by_expr.append((f, [spec.name]))
        expr = None
        for f, events in by_expr:
            typed = typed_member(F.col(member_of[field_name]), F.col(type_of[field_name]), f)
            if len(by_expr) == 1 and len(events) == len(spec_list):
                expr = typed
                break
            cond = name == events[0] if len(events) == 1 else name.isin(*events)
            expr = F.when(cond, typed) if expr is None else expr.when(cond, typed)
        if spark_type == "timestamp_ntz":
            timestamp_fields.append(field_name)
            cols.append(expr.cast("bigint").alias(field_name))
        else:
            cols.append(expr.cast(spark_type).alias(field_name))
    cols += [F.col("ingested_at").alias("_ingested_at"), *keep]
    staged = typed_in.select(*cols)
    if timestamp_fields:
        staged = staged.withColumns({f: micros_to_ntz(F.col(f)) for f in timestamp_fields})
    return staged


def stage_event(raw: DataFrame, spec: EventSpec, with_id: bool = True) -> DataFrame:
    """Typed staging table of one event type: ``event_id``, declared fields, ``_ingested_at``."""
    return stage_events(raw, [spec], with_id=with_id, event_col=None)


def filter_new_rows(raw: DataFrame, mark) -> DataFrame:
    """Raw rows that arrived strictly after ``mark`` (pushed into the scan)."""
    return raw.where(F.col("ingested_at") > ntz_lit(mark))
