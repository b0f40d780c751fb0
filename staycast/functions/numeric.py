"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero.

Expressions that are built for every column of a table are written as SQL strings, which take one
JVM call instead of dozens.
"""

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark orders NaN above infinity, so a less-than-infinity check excludes both.
_INFINITY = "double('inf')"


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    value = f"double({_quote_identifier(name)})"
    return F.expr(f"if(abs({value}) < {_INFINITY}, {value}, null)")


def is_finite_non_negative(*names: str) -> Column:
    """Check whether all given columns are finite and non-negative. Nulls evaluate to null."""
    conditions = (
        f"{name} >= 0 AND {name} < {_INFINITY}"
        for name in map(_quote_identifier, names)
    )
    return F.expr(" AND ".join(conditions) or "true")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip values to ``[low, high]``, leaving null and NaN unchanged."""
    return (
        F.when(value < low, low)
        .when(value.between(high, math.inf), high)
        .otherwise(value)
    )


def aggregate_with_scaling(
    value: Column, statistic: Callable[[float], Column]
) -> Column:
    """Aggregate ``statistic(scale)`` with a power-of-two scale that makes ``value`` safe to square.

    Squaring overflows above about 1e154 and underflows below 1e-162. The statistic is computed at
    three scales in a single pass, and one is selected based on the group's maximum absolute value.
    """
    max_abs = F.max(F.abs(value))
    return (
        F.when(max_abs > 2.0**400, statistic(2.0**-600))
        .when(max_abs < 2.0**-400, statistic(2.0**600))
        .otherwise(statistic(1.0))
    )


def pearson(comoment: Column, moment_x: Column, moment_y: Column) -> Column:
    """Compute Pearson's r from centred sums of products, clipped to [-1, 1] for rounding error."""
    return clip(F.try_divide(comoment, F.sqrt(moment_x) * F.sqrt(moment_y)), -1, 1)


def logistic(margin: Column) -> Column:
    """Convert the log odds ``margin`` to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def log_loss(margin: Column) -> Column:
    """Compute ``-log(logistic(margin))`` in a form that stays finite for tiny probabilities."""
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def linear_combination(intercept: float, weights: Mapping[str, float]) -> Column:
    """Return ``intercept`` plus the weighted sum of the named columns."""
    terms = [
        f"{_quote_identifier(name)} * {_double_literal(weight)}"
        for name, weight in weights.items()
    ]
    return F.expr(" + ".join([_double_literal(intercept), *terms]))


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles."""
    return F.expr(f"array({', '.join(map(_double_literal, values))})")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
