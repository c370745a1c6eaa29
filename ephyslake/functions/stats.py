"""Exactly rounded group statistics over decimal measures.

Spark's avg and stddev work in limited decimal scale or in doubles, which can
round a true x.xxx5 the wrong way. Here a measure with three decimals is
aggregated as whole thousandths in decimal(38,0): count, sum and sum of
squares. The mean and the sample standard deviation are then derived with
integer arithmetic and rounded half away from zero, so the result does not
depend on partitioning or on the order of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def moments(value: Column | str, prefix: str, scale: int = 3) -> list[Column]:
    """Aggregate expressions n, s1 (sum) and s2 (sum of squares) in units of 10^-scale."""
    c = F.col(value) if isinstance(value, str) else value
    units = (c * F.lit(10**scale)).cast(WIDE)
    return [
        F.count(c).alias(f"{prefix}_n"),
        F.sum(units).cast(WIDE).alias(f"{prefix}_s1"),
        F.sum(units * units).cast(WIDE).alias(f"{prefix}_s2"),
    ]


def _round_ratio(num: str, den: str) -> str:
    """SQL for num/den rounded half away from zero to a whole number (den > 0)."""
    return (
        f"CASE WHEN {num} < 0 THEN -((2 * (-{num}) + {den}) div (2 * {den})) "
        f"ELSE (2 * {num} + {den}) div (2 * {den}) END"
    )


def exact_mean(prefix: str, scale: int = 3, out: str = "decimal(7,3)") -> Column:
    """Mean rounded half away from zero to `scale` places; null when there are no values."""
    n, s1 = f"CAST({prefix}_n AS {WIDE})", f"{prefix}_s1"
    unit = f"CAST(1e-{scale} AS decimal({scale + 1},{scale}))"
    return F.expr(
        f"CASE WHEN {prefix}_n > 0 THEN CAST(CAST({_round_ratio(s1, n)} AS {WIDE}) * {unit} AS {out}) END"
    )


def exact_std(prefix: str, scale: int = 3, out: str = "decimal(7,3)") -> Column:
    """Sample standard deviation (divisor n-1) rounded half away from zero; null below two values."""
    n = f"CAST({prefix}_n AS {WIDE})"
    s1, s2 = f"{prefix}_s1", f"{prefix}_s2"
    u = f"({n} * {s2} - {s1} * {s1})"
    v = f"({n} * ({n} - 1))"
    r0 = f"CAST(floor(sqrt(CAST({u} AS double) / CAST({v} AS double))) AS {WIDE})"
    rounded = f"({r0} + CASE WHEN 4 * {u} >= (2 * {r0} + 1) * (2 * {r0} + 1) * {v} THEN 1 ELSE 0 END)"
    unit = f"CAST(1e-{scale} AS decimal({scale + 1},{scale}))"
    return F.expr(f"CASE WHEN {prefix}_n > 1 THEN CAST({rounded} * {unit} AS {out}) END")


def exact_share(numerator: Column | str, denominator: Column | str, out: str = "decimal(4,3)") -> Column:
    """numerator / denominator rounded half away from zero to three places."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    whole = F.call_function("div", num.cast(WIDE) * 2000 + den.cast(WIDE), F.nullif(den.cast(WIDE), F.lit(0)) * 2)
    return F.when(den > 0, (whole.cast(WIDE) * F.lit(0.001).cast("decimal(4,3)")).cast(out))


def mean_double(prefix: str, scale: int = 3) -> Column:
    """Unrounded mean as a double, from exact moments."""
    return F.expr(f"CASE WHEN {prefix}_n > 0 THEN CAST({prefix}_s1 AS double) / {prefix}_n / {10**scale} END")


def variance_double(prefix: str, scale: int = 3) -> Column:
    """Unrounded sample variance as a double, from exact moments (numerator formed exactly)."""
    n = f"CAST({prefix}_n AS {WIDE})"
    u = f"({n} * {prefix}_s2 - {prefix}_s1 * {prefix}_s1)"
    return F.expr(
        f"CASE WHEN {prefix}_n > 1 THEN CAST({u} AS double) / (CAST({prefix}_n AS double) * ({prefix}_n - 1)) / {10 ** (2 * scale)} END"
    )


# -- the same statistics as reference SQL text (DuckDB dialect) --------------------------------


def _units_sql(x: str) -> str:
    return f"CAST({x} * 1000 AS HUGEINT)"


def mean_sql(x: str) -> str:
    """Aggregate SQL: exact mean of a 3-decimal measure rounded half away from zero, decimal(7,3)."""
    n, s1 = f"count({x})", f"sum({_units_sql(x)})"
    whole = f"CASE WHEN {s1} < 0 THEN -((2 * (-{s1}) + {n}) // (2 * {n})) ELSE (2 * {s1} + {n}) // (2 * {n}) END"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({whole} AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(7,3)) END"


def std_sql(x: str) -> str:
    """Aggregate SQL: exact sample standard deviation rounded half away from zero, decimal(7,3)."""
    n = f"CAST(count({x}) AS HUGEINT)"
    s1, s2 = f"sum({_units_sql(x)})", f"sum({_units_sql(x)} * {_units_sql(x)})"
    u, v = f"({n} * {s2} - {s1} * {s1})", f"({n} * ({n} - 1))"
    r0 = f"CAST(floor(sqrt(CAST({u} AS DOUBLE) / CAST({v} AS DOUBLE))) AS HUGEINT)"
    whole = f"({r0} + CASE WHEN 4 * {u} >= (2 * {r0} + 1) * (2 * {r0} + 1) * {v} THEN 1 ELSE 0 END)"
    return f"CASE WHEN count({x}) > 1 THEN CAST(CAST({whole} AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(7,3)) END"


def share_sql(num: str, den: str) -> str:
    """SQL: num / den rounded half away from zero to three places, decimal(4,3)."""
    whole = f"(CAST({num} AS HUGEINT) * 2000 + {den}) // (2 * CAST({den} AS HUGEINT))"
    return f"CAST(CAST({whole} AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(4,3))"
