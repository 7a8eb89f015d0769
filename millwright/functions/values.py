"""Missing value handling, safe arithmetic and deterministic pseudo-random numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.sql_text import finite_or_default, quoted


def column(value: Column | str) -> Column:
    """Resolve a string as an exact column name, or return a Column unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN, which Spark sorts above infinity, returns false; null returns null."""
    return F.abs(column(value)) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(column(value), F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce_zero(F.try_divide(column(numerator), column(denominator)))


def zero_filled_array(columns: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, replacing null and non-finite values with 0."""
    return F.expr(
        f"array({', '.join(finite_or_default(name, '0D') for name in columns)})"
    )


def nan_filled_array(columns: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, replacing null and non-finite values with NaN."""
    nan = "double('nan')"
    return F.expr(
        f"array({', '.join(finite_or_default(name, nan) for name in columns)})"
    )


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is independent of retries and file order."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *map(column, keys)), 11
    ) / float(2**53)
