"""Grouped summaries built from exact moments, and skew-safe rank helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ephyslake.functions.stats import exact_mean, exact_std, moments

NEURON_KEY = ["date_of_recording", "neuron_number"]


def summary(df: DataFrame, keys: list[str], stats: list[tuple]) -> DataFrame:
    """Group by keys and compute exactly rounded statistics.

    stats holds (measure column or expression, {"mean": name, "std": name,
    "n": name}) pairs; only the names given are returned. One aggregation
    pass, partial on the map side, whatever the group sizes.
    """
    aggs, outs = [], []
    for i, (measure, names) in enumerate(stats):
        prefix = f"m{i}"
        aggs.extend(moments(measure, prefix))
        if "n" in names:
            outs.append(F.col(f"{prefix}_n").cast("bigint").alias(names["n"]))
        if "mean" in names:
            outs.append(exact_mean(prefix).alias(names["mean"]))
        if "std" in names:
            outs.append(exact_std(prefix).alias(names["std"]))
    return df.groupBy(*keys).agg(*aggs).select(*keys, *outs)


def count_with_share(df: DataFrame, group: list[str], within: list[str], share: bool = True) -> DataFrame:
    """Row counts per group, and each group's share of its parent group (rounded to 3 places).

    The window runs over the already aggregated counts, whose size is the
    number of distinct groups, not the number of rows.
    """
    from ephyslake.functions.stats import exact_share

    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("neurons"))
    if not share:
        return counts
    total = F.sum("neurons").over(Window.partitionBy(*within))
    return counts.withColumn("share", exact_share(F.col("neurons"), total))


def value_ranks(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per (group, value): count, rows with a strictly smaller value, cumulative count and group size.

    Ranking through distinct values keeps every window bounded by the
    number of distinct values of a measure (at most two million for a
    decimal(6,3)), however many rows a group holds.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("cnt"))
    ordered = Window.partitionBy(*group).orderBy(value)
    return (
        counts.withColumn("cum", F.sum("cnt").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("below", F.col("cum") - F.col("cnt"))
        .withColumn("n", F.sum("cnt").over(Window.partitionBy(*group)))
    )


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on columns where null matches null; the right side's copies are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        part = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = part if cond is None else cond & part
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{c}" for c in on])


def stack(df: DataFrame, keep: list[str], columns: list[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Unpivot columns into (name, value) rows, keeping the given columns."""
    return df.unpivot(keep, columns, name, value)


def group_mean(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Exact mean per group of each measure, each over its own non-null values, rounded to 3 places."""
    return summary(df, keys, [(m, {"mean": f"mean_{m}"}) for m in measures])


def group_stddev(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Exact sample standard deviation per group, rounded to 3 places; NULL below two values."""
    return summary(df, keys, [(measure, {"std": f"std_{measure}"})])


def round_decimal(column: Column | str, scale: int = 3) -> Column:
    """Round a decimal half away from zero (Spark's round on decimals, not banker's bround)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.round(c, scale)

