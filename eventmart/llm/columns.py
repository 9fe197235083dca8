"""Let operators work on tables with any column names."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_columns(*needed: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """For functions that return the columns of their first table: while they run, its columns other than
    `needed` have names that clash with none of theirs."""
    def wrap(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(fn)
        def run(docs: DataFrame, *args: object, **options: object) -> DataFrame:
            others = {c: f"__column_{i}" for i, c in enumerate(docs.columns) if c not in needed}
            return fn(docs.withColumnsRenamed(others), *args, **options).withColumnsRenamed({new: old for old, new in others.items()})
        return run
    return wrap
