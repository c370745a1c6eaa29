"""Tail probabilities of test statistics, accurate in relative terms also where they are tiny.

Both tails are an integral's leading factor, taken as a logarithm, times a continued fraction. Only the few
rows of a finished statistic go through these functions, so they run as Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ephyslake.session import ship_package

#: Probabilities below this count as 0.
LEAST = 1e-300


def _fraction(first: float, terms: Iterator[tuple[float, float]]) -> float:
    """The continued fraction first + a1 / (b1 + a2 / (b2 + ...)) of the terms (a, b), as far as doubles tell it."""
    value = upper = first or 1e-30
    lower = 0.0
    for a, b in terms:
        lower = 1 / ((b + a * lower) or 1e-30)
        upper = (b + a / upper) or 1e-30
        value *= upper * lower
        if abs(upper * lower - 1) < 1e-15:
            return value
    return value


def _probability(logarithm: float, factor: float = 1.0) -> float:
    found = math.exp(logarithm) * factor if logarithm > -740 else 0.0
    return found if found >= LEAST else 0.0


def chi_square_tail(x: float, degrees: float) -> float:
    """Probability that a chi-square variable with so many degrees of freedom is at least x."""
    a, x = degrees / 2, x / 2
    if x <= 0:
        return 1.0
    scale = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1:
        # The lower tail is the larger part here, or near it, and a quick sum.
        term = total = 1 / a
        for n in count(1):
            term *= x / (a + n)
            total += term
            if term < total * 1e-17:
                return 1 - total * math.exp(scale)
    return _probability(scale - math.log(_fraction(x + 1 - a, ((-n * (n - a), x + 2 * n + 1 - a) for n in count(1)))))


def _beta_share(x: float, rest: float, a: float, b: float) -> float:
    """The regularized incomplete beta function at x, where rest is 1 - x."""
    if x <= 0 or rest <= 0:
        return float(rest <= 0)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(rest, x, b, a)

    def terms() -> Iterator[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    # The smaller side's logarithm is exact; the larger one's comes from it.
    log_x, log_rest = (math.log(x), math.log1p(-x)) if x < rest else (math.log1p(-rest), math.log(rest))
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * log_x + b * log_rest - math.log(a)
    return _probability(scale - math.log(_fraction(1.0, terms())))


def student_tails(t: float, degrees: float) -> float:
    """Probability that a Student variable with so many degrees of freedom is at least as far from 0 as t."""
    square = t * t
    if math.isinf(square):
        return 0.0
    return _beta_share(degrees / (degrees + square), square / (degrees + square), degrees / 2, 0.5)


def f_tail(f: float, above: float, below: float) -> float:
    """Probability that an F variable, with degrees of freedom above and below the fraction line, is at least f."""
    total = below + above * f
    return _beta_share(below / total, above * f / total, below / 2, above / 2)


def tail(spark: SparkSession, of: Callable[..., float], statistic: str, *degrees: str) -> Column:
    """A column of tail probabilities for a statistic and its degrees of freedom; null where any of them is null."""
    ship_package(spark)

    @F.pandas_udf("double")
    def probability(given: pd.DataFrame) -> pd.Series:
        rows = given.itertuples(index=False, name=None)
        return pd.Series([None if any(map(pd.isna, row)) else of(*row) for row in rows], dtype="float64")

    return probability(F.struct(*(F.col(name).cast("double").alias(name) for name in (statistic, *degrees))))
