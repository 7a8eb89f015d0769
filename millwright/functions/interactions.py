"""Polynomial and interaction features: powers, products and ratios of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.sql_text import number, quoted


@dataclass(frozen=True)
class RatioConfig:
    """Ratio settings: column name infix, denominator epsilon, and whether undefined ratios are 0 or null."""

    infix: str
    epsilon: float
    zero_if_undefined: bool


RATIO_OR_NULL = RatioConfig("div", 1e-6, zero_if_undefined=False)
RATIO_OR_ZERO = RatioConfig("over", 1e-9, zero_if_undefined=True)


def power_features(columns: Sequence[str], degree: int = 2) -> dict[str, Column]:
    """Return ``x_power_p`` for every column and every power from 2 to ``degree``."""
    return {
        f"{name}_power_{power}": F.expr(" * ".join([quoted(name)] * power))
        for name in columns
        for power in range(2, degree + 1)
    }


def product_features(columns: Sequence[str]) -> dict[str, Column]:
    """Return the product ``a_x_b`` for every unordered pair of columns."""
    return {
        f"{a}_x_{b}": F.expr(f"{quoted(a)} * {quoted(b)}")
        for a, b in combinations(columns, 2)
    }


def ratio_features(
    columns: Sequence[str], style: RatioConfig = RATIO_OR_NULL
) -> dict[str, Column]:
    """Return ``a / (b + epsilon)`` for every ordered pair of columns. The ratio is undefined where ``b`` is 0."""

    def build_ratio(a: str, b: str) -> Column:
        quotient = f"if({b} = 0, null, try_divide({a}, {b} + {number(style.epsilon)}))"
        return F.expr(
            f"coalesce({quotient}, 0D)" if style.zero_if_undefined else quotient
        )

    return {
        f"{a}_{style.infix}_{b}": build_ratio(quoted(a), quoted(b))
        for a, b in permutations(columns, 2)
    }
