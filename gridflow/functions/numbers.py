"""Numeric helpers as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL.  Spark orders NaN above every number and treats
    it as equal to itself, so missing values are normalised on input."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def finite_or_null(c) -> Column:
    """Null for null, NaN and +/-infinity; the value otherwise."""
    x = _col(c)
    bad = F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
    return F.when(bad, F.lit(None).cast("double")).otherwise(x)


def round_half_even(c, decimals: int = 3) -> Column:
    """Round like pandas: nearest integer (ties to even) of ``x * 10^d``,
    divided by ``10^d``.  ``rint`` does ties-to-even on the binary value;
    Spark's ``round`` rounds half up, and ``bround`` works on decimals."""
    scale = float(10 ** decimals)
    return F.rint(finite_or_null(c) * scale) / scale


def zero_to_null(c) -> Column:
    """Null where the value is exactly zero."""
    return F.nullif(_col(c), F.lit(0.0))


def lt(a, b) -> Column:
    """``a < b`` with null comparisons counted as false."""
    return F.coalesce(_col(a) < _col(b), F.lit(False))


def gt(a, b) -> Column:
    """``a > b`` with null comparisons counted as false."""
    return F.coalesce(_col(a) > _col(b), F.lit(False))
