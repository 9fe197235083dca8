"""Validation of received request bodies, as column expressions.

A body is meant to be ``{"event_name": ..., "data": {...}}``. Every check is a
JVM-side expression over one parse of the body, so validating a table costs a
few projections and no shuffle. The first failing rule wins:

1. ``Invalid JSON``: NULL body, not exactly one JSON value, not an object, an
   empty object, or a member name repeated at any depth.
2. ``event_name and data required``: ``event_name`` absent, not a string or
   empty; ``data`` absent, not an object or empty.
3. ``Unknown event: <name>``: the name matches no declared event exactly. A
   name that is ``true`` or a number other than zero, beside a usable payload,
   counts as an unknown name (``True``, ``5``), not as an absent one.
4. For each declared field in order: ``Missing field: <f>`` when its key is
   absent, else ``<f> must be <type>`` when the JSON type does not fit.
   ``string`` takes a string; ``float`` a number written with a fraction or
   exponent; ``int`` and ``timestamp`` an integer literal or ``true``/``false``;
   ``boolean`` ``true``/``false``. JSON null fits no type. Extra keys pass.

The body, its members and their JSON types are computed once per row in
layered projections (:func:`with_envelope`); the rules then only compare
columns.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import json as js
from eventmart.specs import EventSpec

INVALID_JSON = "Invalid JSON"
ENVELOPE_REQUIRED = "event_name and data required"

_V, _SINGLE, _VT, _NAME_M, _NAME_T, _DATA, _DATA_T = (
    "_v", "_single", "_vt", "_name_m", "_name_t", "_data", "_data_t")
ENVELOPE_COLUMNS = [_V, _SINGLE, _VT, _NAME_M, _NAME_T, _DATA, _DATA_T]


def _field_names(events: Mapping[str, EventSpec]) -> list[str]:
    names: list[str] = []
    for spec in events.values():
        for f in spec.fields:
            if f.name not in names:
                names.append(f.name)
    return names


def _m(i: int) -> str:
    return f"_fm{i}"


def _t(i: int) -> str:
    return f"_ft{i}"


def with_envelope(bodies: DataFrame, events: Mapping[str, EventSpec] | None = None,
                  body_col: str = "body") -> DataFrame:
    """Add the parsed body, its envelope members, the declared payload members
    and all their JSON types as columns (dropped again by the callers)."""
    b = F.col(body_col)
    step1 = bodies.select("*", js.parse(b).alias(_V), js.is_single_value(b).alias(_SINGLE))
    step2 = step1.select("*", js.json_type(F.col(_V)).alias(_VT),
                         js.member(F.col(_V), "event_name").alias(_NAME_M),
                         js.member(F.col(_V), "data").alias(_DATA))
    fields = _field_names(events or {})
    step3 = step2.select("*", js.json_type(F.col(_NAME_M)).alias(_NAME_T),
                         js.json_type(F.col(_DATA)).alias(_DATA_T),
                         *[js.member(F.col(_DATA), f).alias(_m(i)) for i, f in enumerate(fields)])
    step4 = step3.select("*", *[js.json_type(F.col(_m(i))).alias(_t(i)) for i in range(len(fields))])
    return step4.withColumns({_t(i): _written_type(F.col(_t(i)), b, f) for i, f in enumerate(fields)})


def _written_type(t: Column, body: Column, field: str) -> Column:
    """The JSON type ``t`` of a payload field, with numbers told apart by how they were written.

    Very long numbers are parsed into the same types with and without a
    fraction, so for these few the form is read from the body's text.
    """
    unclear = t.rlike(r"^DECIMAL\((19|[23]\d),0\)$") | (t == F.lit("DOUBLE"))
    digits = F.get_json_object(body, f"$['data']['{field}']").rlike(r"^-?\d+$")
    return F.when(unclear, F.when(digits, F.lit("BIGINT")).otherwise(F.lit("DOUBLE"))).otherwise(t)


def _drop_work(df: DataFrame, events: Mapping[str, EventSpec] | None) -> DataFrame:
    n = len(_field_names(events or {}))
    return df.drop(*ENVELOPE_COLUMNS, *[_m(i) for i in range(n)], *[_t(i) for i in range(n)])


def is_object_body() -> Column:
    """Exactly one valid JSON object, no repeated member names."""
    return F.coalesce(F.col(_SINGLE) & F.col(_VT).startswith("OBJECT"), F.lit(False))


def envelope_name() -> Column:
    """Top-level ``event_name`` when it is a JSON string, else NULL."""
    return F.when(F.col(_NAME_T) == F.lit("STRING"), F.try_variant_get(F.col(_NAME_M), "$", "string"))


def envelope_data() -> Column:
    """Top-level ``data`` member as JSON text (any JSON type), NULL when absent."""
    return F.to_json(F.col(_DATA))


def _has_payload() -> Column:
    return F.coalesce(F.col(_DATA_T).startswith("OBJECT") & (F.col(_DATA_T) != F.lit("OBJECT<>")), F.lit(False))


def _other_name(body: Column) -> Column:
    """The text of an ``event_name`` that is ``true`` or a number other than zero, else NULL."""
    number = F.col(_NAME_T).isin(*js.INTEGER_TYPES, "DOUBLE") | F.col(_NAME_T).startswith("DECIMAL")
    return (F.when((F.col(_NAME_T) == F.lit("BOOLEAN")) & F.try_variant_get(F.col(_NAME_M), "$", "boolean"), F.lit("True"))
            .when(number & (F.try_variant_get(F.col(_NAME_M), "$", "double") != 0), F.get_json_object(body, "$.event_name")))


def envelope_error() -> Column:
    """Rules 1 and 2 only: 'Invalid JSON', 'event_name and data required' or NULL."""
    invalid = ~is_object_body() | F.coalesce(F.col(_VT) == F.lit("OBJECT<>"), F.lit(True))
    name = envelope_name()
    name_ok = F.coalesce(F.length(name) > 0, F.lit(False))
    data_ok = _has_payload()
    return (F.when(invalid, F.lit(INVALID_JSON))
            .when(~name_ok | ~data_ok, F.lit(ENVELOPE_REQUIRED)))


def type_fits(t: Column, field_type: str) -> Column:
    """Whether a present value whose JSON type is ``t`` fits a declared field type."""
    if field_type == "string":
        ok = t == F.lit("STRING")
    elif field_type == "float":
        ok = t.startswith("DECIMAL") | (t == F.lit("DOUBLE"))
    elif field_type in ("int", "timestamp"):
        ok = t.isin(*js.INTEGER_TYPES) | (t == F.lit("BOOLEAN"))
    elif field_type == "boolean":
        ok = t == F.lit("BOOLEAN")
    else:
        return F.lit(True)
    return F.coalesce(ok, F.lit(False))


def _first_of(branches: list[Column]) -> Column:
    return F.coalesce(*branches) if len(branches) > 1 else branches[0]


def _per_event(name: Column, events: Mapping[str, EventSpec], build) -> Column:
    out = None
    for spec in events.values():
        if not spec.fields:
            continue
        expr = build(spec)
        out = F.when(name == spec.name, expr) if out is None else out.when(name == spec.name, expr)
    return out if out is not None else F.lit(None).cast("string")


def _index(events: Mapping[str, EventSpec]) -> dict[str, int]:
    return {f: i for i, f in enumerate(_field_names(events))}


def missing_field(name: Column, events: Mapping[str, EventSpec]) -> Column:
    """First declared field (in declared order) whose key is absent from ``data``."""
    idx = _index(events)
    return _per_event(name, events, lambda spec: _first_of(
        [F.when(F.col(_m(idx[f.name])).isNull(), F.lit(f.name)) for f in spec.fields]))


def bad_type_field(name: Column, events: Mapping[str, EventSpec]) -> Column:
    """First present declared field whose JSON type does not fit; absent fields are skipped."""
    idx = _index(events)
    return _per_event(name, events, lambda spec: _first_of(
        [F.when(F.col(_m(idx[f.name])).isNotNull() & ~type_fits(F.col(_t(idx[f.name])), f.type),
                F.lit(f.name)) for f in spec.fields]))


def bad_type_name(name: Column, events: Mapping[str, EventSpec]) -> Column:
    """The declared type of the field :func:`bad_type_field` reports."""
    idx = _index(events)
    return _per_event(name, events, lambda spec: _first_of(
        [F.when(F.col(_m(idx[f.name])).isNotNull() & ~type_fits(F.col(_t(idx[f.name])), f.type),
                F.lit(f.type)) for f in spec.fields]))


def field_error(name: Column, events: Mapping[str, EventSpec]) -> Column:
    """Rule 4: the first field error in declared order, presence before type."""
    idx = _index(events)

    def build(spec: EventSpec) -> Column:
        branches = []
        for f in spec.fields:
            m, t = F.col(_m(idx[f.name])), F.col(_t(idx[f.name]))
            branches.append(F.when(m.isNull(), F.lit(f"Missing field: {f.name}"))
                            .when(~type_fits(t, f.type), F.lit(f"{f.name} must be {f.type}")))
        return _first_of(branches)
    return _per_event(name, events, build)


def is_known(name: Column, events: Mapping[str, EventSpec]) -> Column:
    """Exact, case-sensitive match against the declared event names."""
    return F.coalesce(name.isin(*events.keys()), F.lit(False)) if events else F.lit(False)


def first_error(events: Mapping[str, EventSpec], body_col: str = "body") -> Column:
    """The message of the first failing rule, NULL when the body is accepted."""
    name = envelope_name()
    return F.coalesce(F.when(is_object_body() & _has_payload(), F.concat(F.lit("Unknown event: "), _other_name(F.col(body_col)))),
                      envelope_error(),
                      F.when(~is_known(name, events), F.concat(F.lit("Unknown event: "), name)),
                      field_error(name, events))


def distinct_bodies(bodies: DataFrame, id_col: str = "body_id") -> DataFrame:
    """One row per delivery id. Rows that share an id are copies of one
    delivery, so any one of them stands for it (a map-side combined aggregate)."""
    return bodies.dropDuplicates([id_col])


def read_envelopes(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Split bodies into ``is_object``, ``event_name`` and ``data``; keep the original text."""
    obj = is_object_body()
    return with_envelope(bodies, None, body_col).select(
        "body_id", obj.alias("is_object"),
        F.when(obj, envelope_name()).alias("event_name"),
        F.when(obj, envelope_data()).alias("data"),
        F.col(body_col).alias("body"))


def check_envelope(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    return with_envelope(bodies, None, body_col).select("body_id", envelope_error().alias("envelope_error"))


def usable_envelopes(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Bodies that pass the envelope check, with their event name and payload text added."""
    return with_envelope(bodies, None, body_col).where(envelope_error().isNull()).select(
        *bodies.columns, envelope_name().alias("event_name"), envelope_data().alias("data"))


def _passing_envelope(bodies: DataFrame, events, body_col: str) -> DataFrame:
    return (with_envelope(bodies, events, body_col).where(envelope_error().isNull())
            .withColumn("event_name", envelope_name()))


def check_known_event(bodies: DataFrame, events: Mapping[str, EventSpec],
                      body_col: str = "body") -> DataFrame:
    """Bodies with a usable envelope, flagged by whether the name is declared."""
    env = _passing_envelope(bodies, None, body_col)
    known = is_known(F.col("event_name"), events)
    return env.select("body_id", "event_name", known.alias("known"),
                      F.when(~known, F.concat(F.lit("Unknown event: "), F.col("event_name")))
                      .alias("error"))


def check_required_fields(bodies: DataFrame, events: Mapping[str, EventSpec],
                          body_col: str = "body") -> DataFrame:
    """First absent declared field per body of a known event."""
    env = _passing_envelope(bodies, events, body_col).where(is_known(F.col("event_name"), events))
    miss = missing_field(F.col("event_name"), events)
    return (env.select("body_id", "event_name", miss.alias("missing_field"))
            .withColumn("error", F.concat(F.lit("Missing field: "), F.col("missing_field"))))


def check_field_types(bodies: DataFrame, events: Mapping[str, EventSpec],
                      body_col: str = "body") -> DataFrame:
    """First present declared field holding a value of the wrong JSON type."""
    env = _passing_envelope(bodies, events, body_col).where(is_known(F.col("event_name"), events))
    return (env.select("body_id", "event_name",
                       bad_type_field(F.col("event_name"), events).alias("bad_field"),
                       bad_type_name(F.col("event_name"), events).alias("_t"))
            .withColumn("error", F.when(F.col("bad_field").isNotNull(),
                                        F.concat(F.col("bad_field"), F.lit(" must be "), F.col("_t"))))
            .drop("_t"))


def validate_events(bodies: DataFrame, events: Mapping[str, EventSpec],
                    body_col: str = "body") -> DataFrame:
    """Every body with its first error (NULL when accepted) and its event name.

    Keeps all input columns and adds ``event_name``, ``error`` and ``data``
    (the payload as JSON text, for accepted bodies).
    """
    checked = with_envelope(bodies, events, body_col)
    out = checked.select("*", F.when(is_object_body(), envelope_name()).alias("event_name"), first_error(events, body_col).alias("error"))
    out = out.withColumn("data", F.when(F.col("error").isNull(), envelope_data()))
    return _drop_work(out, events)


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of :func:`validate_events` output."""
    return (validated.where(F.col("error").isNull()),
            validated.where(F.col("error").isNotNull()))


def error_kind(error: Column) -> Column:
    """Error text up to the first ': ' ('Missing field', 'Unknown event', ...)."""
    return F.when(error.contains(": "), F.substring_index(error, ": ", 1)).otherwise(error)
