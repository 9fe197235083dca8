"""Declarative specs: events, event groups and metric pipelines.

Specs are small frozen dataclasses. They are plain arguments to the operators;
nothing here touches data except :func:`catalog_from_table`, which reads the
declared-field catalog (a configuration table, bounded by the number of
declared fields, not by event volume).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Any, Iterable, Mapping

from pyspark.sql import DataFrame

# JSON types a declared field may name.
FIELD_TYPES = ("string", "float", "int", "boolean", "timestamp")

# Epoch units a timestamp field may declare, with microseconds per unit.
EPOCH_UNITS = {"s": 1_000_000, "ms": 1_000, "us": 1}

# Functions a group-key transform may never call: they run arbitrary JVM code.
FORBIDDEN_TRANSFORMS = frozenset({"reflect", "try_reflect", "java_method"})


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type: str
    unit: str | None = None

    def __post_init__(self) -> None:
        if self.type == "timestamp":
            unit = self.unit or "s"
            if unit not in EPOCH_UNITS:
                raise ValueError(f"unknown epoch unit {unit!r} for field {self.name}")
            object.__setattr__(self, "unit", unit)


@dataclass(frozen=True)
class EventSpec:
    """A declared event: its name and ordered payload fields."""

    name: str
    fields: tuple[FieldSpec, ...]
    version: int | None = None

    def field(self, name: str) -> FieldSpec | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


@dataclass(frozen=True)
class EventGroup:
    """Events that share actor, object and session keys and are sequenced together."""

    name: str
    events: tuple[str, ...]
    actor_key: str
    session_key: str
    object_key: str
    timestamp_field: str = "ts"

    @property
    def table_name(self) -> str:
        return f"int_{self.name}"


@dataclass(frozen=True)
class Transform:
    """One function in a group-key chain. The operand goes at ``field_pos``;
    every other argument is a string literal."""

    name: str
    args: tuple[str, ...] = ()
    field_pos: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name) or self.name.lower() in FORBIDDEN_TRANSFORMS:
            raise ValueError(f"transform {self.name!r} is not allowed")
        if not 0 <= self.field_pos <= len(self.args):
            raise ValueError(f"field_pos {self.field_pos} out of range for {self.name}")


@dataclass(frozen=True)
class GroupKey:
    name: str
    type: str = "string"
    field: str | None = None
    transforms: tuple[Transform, ...] = ()


@dataclass(frozen=True)
class Metric:
    name: str
    event: str
    agg: str
    fields: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.agg not in ("count", "avg"):
            raise ValueError(f"unknown agg {self.agg!r} for metric {self.name}")
        if self.agg == "avg" and len(self.fields) != 1:
            raise ValueError(f"agg 'avg' needs exactly one field for metric {self.name}")

    @property
    def carried_column(self) -> str | None:
        """Name of the measure column a source carries for an ``avg`` metric."""
        return f"{self.event}__{self.fields[0]}" if self.agg == "avg" else None


@dataclass(frozen=True)
class Pipeline:
    name: str
    source: str
    group_keys: tuple[GroupKey, ...]
    metrics: tuple[Metric, ...]
    incremental_time_field: str
    source_row_differentiator: str

    @property
    def key_names(self) -> list[str]:
        return [k.name for k in self.group_keys]

    @property
    def table_name(self) -> str:
        return f"mart_{self.name}"


def _transform_from(obj: Any) -> Transform:
    if isinstance(obj, str):
        return Transform(obj)
    if isinstance(obj, Mapping):
        if "name" not in obj:
            raise ValueError("a transform needs a 'name'")
        if "args" not in obj:
            raise ValueError(f"transform {obj['name']} needs 'args'")
        if "field_pos" not in obj:
            raise ValueError(f"transform {obj['name']} needs 'field_pos'")
        return Transform(obj["name"], tuple(str(a) for a in obj["args"]), int(obj["field_pos"]))
    raise ValueError(f"cannot read transform {obj!r}")


def pipeline_from_dict(spec: Mapping[str, Any]) -> Pipeline:
    """Build a :class:`Pipeline` from the dict form of a pipeline spec."""
    for required in ("name", "source", "group_keys", "metrics",
                     "incremental_time_field", "source_row_differentiator"):
        if required not in spec:
            raise ValueError(f"pipeline spec lacks {required!r}")
    keys = []
    for name, body in spec["group_keys"].items():
        body = body or {}
        if "transforms" in body:
            if "field" not in body:
                raise ValueError(f"group key {name} has transforms but no 'field'")
            transforms = tuple(_transform_from(t) for t in body["transforms"])
            keys.append(GroupKey(name, body.get("type", "string"), body["field"], transforms))
        else:
            if "field" in body:
                raise ValueError(f"group key {name} names a 'field' without 'transforms'")
            keys.append(GroupKey(name, body.get("type", "string")))
    metrics = []
    for name, body in spec["metrics"].items():
        metrics.append(Metric(name, body["event"], body["agg"], tuple(body.get("fields") or ())))
    if not metrics:
        raise ValueError("a pipeline needs at least one metric")
    return Pipeline(spec["name"], spec["source"], tuple(keys), tuple(metrics),
                    spec["incremental_time_field"], spec["source_row_differentiator"])


def group_from_dict(spec: Mapping[str, Any]) -> EventGroup:
    return EventGroup(spec["name"], tuple(spec["events"]), spec["actor_key"],
                      spec["session_key"], spec["object_key"], spec.get("timestamp_field", "ts"))


def events_from_rows(rows: Iterable[Mapping[str, Any]]) -> dict[str, EventSpec]:
    """Assemble event specs from catalog rows (event_name, field_pos, field_name, ...).

    Copies of the same (event_name, field_name) collapse to one field. Two
    different declarations of one field raise ``ValueError``.
    """
    by_event: dict[str, dict[str, tuple[int, FieldSpec]]] = {}
    versions: dict[str, int | None] = {}
    for r in rows:
        ev = r["event_name"]
        f = FieldSpec(r["field_name"], r["field_type"], r.get("time_unit"))
        fields = by_event.setdefault(ev, {})
        pos = int(r["field_pos"])
        if f.name in fields and fields[f.name] != (pos, f):
            raise ValueError(f"event {ev} declares field {f.name} twice, differently")
        fields[f.name] = (pos, f)
        versions[ev] = r.get("spec_version")
    catalog = {}
    for ev, fields in by_event.items():
        ordered = tuple(f for _, f in sorted(fields.values(), key=lambda pf: (pf[0], pf[1].name)))
        catalog[ev] = EventSpec(ev, ordered, versions.get(ev))
    return catalog


def catalog_from_table(event_fields: DataFrame) -> dict[str, EventSpec]:
    """Read the declared-field catalog table into event specs.

    The catalog is configuration: one row per declared field of a schema, whatever
    the number of events. It is read by the driver, which builds plans from it.
    """
    cols = ["event_name", "spec_version", "field_pos", "field_name", "field_type", "time_unit"]
    present = [c for c in cols if c in event_fields.columns]
    rows = event_fields.select(*present).distinct().collect()
    return events_from_rows(r.asDict() for r in rows)


def events_from_dict(spec: Mapping[str, Mapping[str, Any]]) -> dict[str, EventSpec]:
    """Event specs from ``{name: {"schema": {field: type}, "units": {field: unit}}}``."""
    out = {}
    for name, body in spec.items():
        units = body.get("units", {})
        out[name] = EventSpec(name, tuple(FieldSpec(f, t, units.get(f))
                                          for f, t in body["schema"].items()), body.get("version"))
    return out

