"""Sort specifications and null-safe comparisons.

Every tie rule in the library is "ascending, NULLs last" unless stated; Spark
sorts NULL first by default, so the direction is always written explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_last(cols: Iterable[str | Column]) -> list[Column]:
    """Ascending, NULLs last, for each column."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def desc_last(cols: Iterable[str | Column]) -> list[Column]:
    """Descending, NULLs last, for each column."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def differs(a: Column, b: Column) -> Column:
    """NULL-safe inequality: NULL equals only NULL, and the result is never NULL."""
    return ~a.eqNullSafe(b)



def null_safe_on(left, right, keys: Iterable[str]) -> Column:
    """Join condition equating ``keys`` of two DataFrames with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
