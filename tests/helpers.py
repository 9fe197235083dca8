"""Row-set comparison of Spark results with reference rows."""

import datetime as dt
import math
from collections import Counter


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return round(float(v), places)
    return v


def normalise(rows, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _pair_off(missing, extra, rel=1e-9):
    """Match leftover rows that differ only by float rounding."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if len(row) == len(other) and all(_close(a, b, rel) for a, b in zip(row, other)):
                del right[i]
                break
        else:
            unmatched.append(row)
    return unmatched, right


def assert_same_rows(spark_df, expected_rows, places=6, columns=None):
    cols = columns or spark_df.columns
    got = normalise([tuple(r) for r in spark_df.select(*cols).collect()], places)
    want = normalise(expected_rows, places)
    missing, extra = _pair_off(want - got, got - want)
    assert not missing and not extra, (
        f"{len(missing)} expected rows missing, {len(extra)} unexpected; "
        f"e.g. missing {missing[:3]} extra {extra[:3]}")


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def parses(spark_df):
    """How often the plan of a frame parses JSON text."""
    return spark_df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def reads(spark_df, field):
    """How often the plan of a frame reads a field of parsed payloads."""
    return spark_df._jdf.queryExecution().optimizedPlan().toString().count(f'$["{field}"]')
