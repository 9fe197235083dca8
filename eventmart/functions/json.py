"""JSON column helpers built on Spark's VARIANT type.

Payloads arrive as JSON text. They are parsed once with ``try_parse_json``;
field access, JSON-type tests and re-serialisation then run JVM-side on the
binary variant. Observed behaviour of the parser these helpers rely on:

* duplicate member names at any depth, ``NaN`` and malformed text give NULL;
* text after the first complete value is ignored, so a separate check
  (:func:`is_single_value`) decides whether a body is exactly one value;
* ``3`` parses as an integer, ``3.0`` and ``2.50`` as decimals, ``3e0`` as a
  double, so integer and fractional literals stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
MAX_LONG = 9_223_372_036_854_775_807


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, whatever is read from them.

    Spark moves a filter below the projection that makes its columns, and then
    computes these for the filter and again for the rows it keeps, once for each
    mention. It moves no filter below the generator of the columns it reads, so each
    column here is the only element of an exploded array.
    """
    for name, column in columns.items():
        df = df.select("*", F.explode(F.array(column)).alias(name))
    return df


def is_single_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value (surrounding white space allowed).

    The parser stops after the first value, so ``{"a":1} x`` would pass a plain
    parse. Wrapping the text as an array element and as an object member makes
    any trailing text a syntax error in at least one of the two wrappers.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return (F.try_parse_json(text).isNotNull() & as_element.isNotNull()
            & as_member.isNotNull())


def parse_single(text: Column) -> Column:
    """VARIANT of text that holds exactly one JSON value, else NULL (see :func:`is_single_value`)."""
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(as_element.isNotNull() & as_member.isNotNull(), parse(text))


def path_of(key: str) -> str:
    """Variant path selecting the top-level member ``key`` exactly (case kept)."""
    if '"' not in key:
        return f'$["{key}"]'
    if "'" not in key:
        return f"$['{key}']"
    raise ValueError(f"field name {key!r} cannot be addressed by a variant path")


def member(v: Column, key: str) -> Column:
    """Top-level member ``key`` of variant ``v`` as VARIANT.

    SQL NULL when the key is absent (or ``v`` is not an object); a variant
    holding JSON null when the key is present with null.
    """
    return F.try_variant_get(v, path_of(key), "variant")


def json_type(v: Column) -> Column:
    """Top-level JSON type of a variant as upper-case text: STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return json_type(v) == F.lit("STRING")


def is_boolean(v: Column) -> Column:
    return json_type(v) == F.lit("BOOLEAN")


def is_integer_literal(v: Column) -> Column:
    """A number written without fraction or exponent."""
    return json_type(v).isin(*INTEGER_TYPES)


def is_fraction_literal(v: Column) -> Column:
    """A number written with a fraction or exponent (``3.0``, ``3e0``; not ``3``)."""
    t = json_type(v)
    return t.startswith("DECIMAL") | (t == F.lit("DOUBLE"))


def is_number(v: Column) -> Column:
    return is_integer_literal(v) | is_fraction_literal(v)


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT")


def is_nonempty_object(v: Column) -> Column:
    """An object with at least one member."""
    return is_object(v) & (json_type(v) != F.lit("OBJECT<>"))


def as_string(v: Column) -> Column:
    """JSON string value verbatim; NULL for absent, null or any other type."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """Any JSON number as DOUBLE; NULL otherwise."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_long(v: Column) -> Column:
    """JSON integer literal (``true``/``false`` as 1/0) as BIGINT; NULL otherwise."""
    return F.when(is_integer_literal(v) | is_boolean(v), F.try_variant_get(v, "$", "bigint"))


def as_boolean(v: Column) -> Column:
    """JSON ``true``/``false``; NULL otherwise."""
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))
