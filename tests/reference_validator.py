"""A plain-Python statement of the validation rules, applied row by row.

Slow on purpose: it is the brute-force check for the Spark expressions.
"""

import json


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated member name")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_single(text):
    """(ok, value): ok only for exactly one JSON value without repeated names."""
    if text is None:
        return False, None
    try:
        value = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None
    return True, value


def fits(value, field_type):
    if field_type == "string":
        return isinstance(value, str)
    if field_type == "float":
        return isinstance(value, float)
    if field_type in ("int", "timestamp"):
        return isinstance(value, (int, bool))
    if field_type == "boolean":
        return isinstance(value, bool)
    return True


def envelope_error(body):
    ok, value = parse_single(body)
    if not ok or not isinstance(value, dict) or not value:
        return "Invalid JSON"
    name, data = value.get("event_name"), value.get("data")
    if not isinstance(name, str) or not name or not isinstance(data, dict) or not data:
        return "event_name and data required"
    return None


def first_error(body, events):
    """events: {name: [(field, type), ...]} in declared order."""
    err = envelope_error(body)
    value = parse_single(body)[1]
    if err and isinstance(value, dict) and isinstance(value.get("data"), dict) and value["data"]:
        name = value.get("event_name")
        if isinstance(name, (int, float)) and name:
            return f"Unknown event: {name}"
    if err:
        return err
    name, data = value["event_name"], value["data"]
    if name not in events:
        return f"Unknown event: {name}"
    for field, ftype in events[name]:
        if field not in data:
            return f"Missing field: {field}"
        if not fits(data[field], ftype):
            return f"{field} must be {ftype}"
    return None


def event_name_of(body):
    ok, value = parse_single(body)
    if ok and isinstance(value, dict) and isinstance(value.get("event_name"), str):
        return value["event_name"]
    return None
