"""Content-hash event ids.

``event_id = md5(canonical(data) || ingested_at as 'yyyy-MM-dd HH:mm:ss.SSSSSS')``

``canonical`` is a fixed text form of a JSON value: object keys sorted by code
point at every level, no white space outside strings, strings escaping only
quote, backslash and control characters (``\\b \\f \\n \\r \\t``, else
lower-case ``\\u00xx``), non-ASCII kept as UTF-8, numbers in plain decimal with
no exponent, plus sign or trailing fractional zeros, and ``true``/``false``/
``null``. Numbers beyond 10 to the power of 1,000 (or below its inverse) keep an
exponent, as they would fill memory: ``25e2000``. Key order, spacing and escape spelling therefore never change an id,
and the event name is not part of it.

Spark's ``to_json`` of a parsed variant already is this form for payloads
without floating-point doubles or escaped control characters, which is nearly
all of them. Only the remaining rows are sent through a vectorised pandas UDF;
every other row carries a NULL into it, so Python work stays proportional to
those rare rows.
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventmart.functions import json as js
from eventmart.functions.time import format_micros_text

# Executors need not have this package installed: the UDF and its helpers are
# shipped with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOST_ZEROS = 1000
_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f",
                  "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _escape(s: str) -> str:
    out = []
    for ch in s:
        if ch in _SHORT_ESCAPES:
            out.append(_SHORT_ESCAPES[ch])
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def _number(d: Decimal) -> str:
    if d == 0:
        return "0"
    if abs(d.adjusted()) > _MOST_ZEROS:
        sign, digits, exponent = d.as_tuple()
        kept = "".join(map(str, digits)).lstrip("0")
        short = kept.rstrip("0")
        return f"{'-' * sign}{short}e{exponent + len(kept) - len(short)}"
    text = format(d, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def canonical_json(value) -> str:
    """Canonical text of a decoded JSON value (numbers decoded as ``Decimal``/``int``)."""
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, Decimal):
        return _number(value)
    if isinstance(value, float):
        return _number(Decimal(repr(value)))
    if isinstance(value, str):
        return _escape(value)
    if isinstance(value, list):
        return "[" + ",".join(canonical_json(v) for v in value) + "]"
    if isinstance(value, dict):
        items = sorted(value.items(), key=lambda kv: kv[0])
        return "{" + ",".join(_escape(k) + ":" + canonical_json(v) for k, v in items) + "}"
    raise TypeError(f"not a JSON value: {type(value)!r}")


def canonical_text(text: str | None) -> str | None:
    """Canonical form of JSON text; None when it is not valid JSON."""
    if text is None:
        return None
    try:
        out = canonical_json(json.loads(text, parse_float=Decimal, parse_int=Decimal))
        out.encode("utf-8")
        return out
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(StringType())
def _canonical_udf(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_text, na_action="ignore")


SPARK_TEXT = "_payload_text"

# Spark prints a variant's floating-point doubles as "100.0" or "1.5E-7", and
# never ends a decimal with ".0"; escaped control characters show as \u00XX.
# Rows matching this (possibly also by text inside a string, which is only
# slower) take the exact path.
_REWRITE_PATTERN = r'[0-9]\.0([,}\]]|$)|[0-9]E[-+]?[0-9]|"-?Infinity"|\\u00'
# Numbers with more digits than a decimal holds are rounded by the parser.
_LONG_NUMBER = r"[0-9][0-9.]{38}"
# A variant sorts its keys by UTF-16 unit, which differs from code-point order
# only between characters beyond the basic plane and those at its end.
_BEYOND_BASIC, _END_OF_BASIC = r"[\x{10000}-\x{10FFFF}]", r"[\x{E000}-\x{FFFF}]"


def _needs_rewrite(data_text: Column, spark_text: Column) -> Column:
    return (spark_text.rlike(_REWRITE_PATTERN) | data_text.rlike(_LONG_NUMBER)
            | (spark_text.rlike(_BEYOND_BASIC) & spark_text.rlike(_END_OF_BASIC)))


def event_id_from(data_text: Column, ingested_at: Column, spark_text: Column) -> Column:
    """Event id from the payload text and ``to_json`` of its parsed variant.

    ``spark_text`` is NULL for text that is not valid JSON, and so is the id.
    """
    slow = _canonical_udf(F.when(_needs_rewrite(data_text, spark_text), data_text))
    text = F.when(spark_text.isNotNull(), F.coalesce(slow, spark_text))
    return F.md5(F.concat(text, format_micros_text(ingested_at)))


def canonical(text: Column, parsed: Column | None = None) -> Column:
    """Canonical JSON text of the JSON text column ``text`` (NULL when invalid)."""
    v = parsed if parsed is not None else js.parse(text)
    spark_text = F.to_json(v)
    slow = _canonical_udf(F.when(_needs_rewrite(text, spark_text), text))
    return F.when(spark_text.isNotNull(), F.coalesce(slow, spark_text))


def event_id(data_text: Column, ingested_at: Column, parsed: Column | None = None) -> Column:
    """Lower-case hex MD5 of canonical payload text followed by the arrival time."""
    v = parsed if parsed is not None else js.parse(data_text)
    return event_id_from(data_text, ingested_at, F.to_json(v))
