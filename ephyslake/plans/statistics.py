"""Order statistics, ranks, outliers and tests over stored measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ephyslake.functions.distributions import chi_square_tail, student_tails, tail
from ephyslake.functions.stats import mean_double, moments, variance_double
from ephyslake.operators.summary import NEURON_KEY, null_safe_join, value_ranks
from ephyslake.plans.load_sql import stored_ctes
from ephyslake.specs import INTRINSIC_MEASURES

REV = "reversal_potential_at_peaktime_mv"


def measure_quantiles_exact(df: DataFrame, group: str = "layer", value: str = REV) -> DataFrame:
    """Nearest-rank quartiles (value at rank ceil(p*n)) per group.

    Works on (group, value, count) rows, so the sort is over distinct values.
    """
    ranks = value_ranks(df, [group], value)
    n = F.col("n")
    targets = {"q25": (n + 3) / 4, "median": (n + 1) / 2, "q75": (3 * n + 3) / 4}
    aggs = [
        F.min(F.when(F.col("cum") >= F.floor(t), F.col(value))).alias(name) for name, t in targets.items()
    ]
    return ranks.groupBy(group).agg(F.max("n").cast("bigint").alias("n"), *aggs).select(
        group, "n", *[F.col(k).cast("decimal(6,3)").alias(k) for k in targets]
    )


def measure_quantiles_approx(df: DataFrame, group: str = "layer", value: str = REV, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per group from a quantile sketch; rank error at most n/accuracy."""
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        df.filter(v.isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            group,
            F.col("n").cast("bigint"),
            F.col("q")[0].cast("decimal(6,3)").alias("q25"),
            F.col("q")[1].cast("decimal(6,3)").alias("median"),
            F.col("q")[2].cast("decimal(6,3)").alias("q75"),
        )
    )


def firing_rate_rank_within_layer(intrinsic: DataFrame) -> DataFrame:
    """Each neuron's rank and percent rank of maximal firing rate within its layer."""
    value = "max_firing_hz"
    rows = intrinsic.filter(F.col(value).isNotNull()).select(*NEURON_KEY, "layer", value)
    ranks = value_ranks(rows, ["layer"], value).select("layer", value, "below", "n")
    joined = null_safe_join(rows, ranks, ["layer", value])
    rank = (F.col("below") + 1).cast("int")
    return joined.select(
        *NEURON_KEY,
        "layer",
        value,
        rank.alias("rank"),
        F.when(F.col("n") > 1, F.col("below").cast("double") / (F.col("n") - 1)).otherwise(F.lit(0.0)).alias("percent_rank"),
    )


def top_psp_amplitude_neurons(potentials: DataFrame, top: int = 10) -> DataFrame:
    """Per layer, the neurons with the largest standard-ripple PSP amplitude.

    A rank filter over a window lets Spark cut each group to the top rows
    inside every map task before the shuffle, so a large layer never lands
    whole in one task.
    """
    amp = "psps_coupled_to_standard_amplitude_mv"
    order = Window.partitionBy("layer").orderBy(F.desc(amp), F.asc("date_of_recording"), F.asc("neuron_number"))
    return (
        potentials.filter(F.col(amp).isNotNull())
        .select("layer", *NEURON_KEY, amp)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= top)
        .select("layer", "rank", *NEURON_KEY, amp)
    )


def outlier_neurons(intrinsic: DataFrame, limit: float = 3.0) -> DataFrame:
    """Neurons whose input resistance lies more than `limit` deviations from their layer mean."""
    value = "input_resistance_mohm"
    rows = intrinsic.filter(F.col(value).isNotNull()).select(*NEURON_KEY, "layer", value)
    stats = rows.groupBy("layer").agg(*moments(value, "m")).select(
        "layer", mean_double("m").alias("mu"), F.sqrt(variance_double("m")).alias("sd")
    )
    joined = null_safe_join(rows, stats, ["layer"])
    z = (F.col(value).cast("double") - F.col("mu")) / F.col("sd")
    return (
        joined.filter(F.col("sd").isNotNull() & (F.col("sd") > 0))
        .withColumn("z", z)
        .filter(F.abs("z") > limit)
        .select(*NEURON_KEY, "layer", value, "z")
    )


def _welch(groups: DataFrame, first, second, names: tuple[str, str]) -> DataFrame:
    """Counts and means of two groups for each intrinsic measure, with Welch's t and its degrees of freedom.

    ``groups`` has the column group and the measures; the names end the columns of the two groups.
    """
    long = groups.filter(F.col("group").isin(first, second)).unpivot(["group"], list(INTRINSIC_MEASURES), "measure", "value")
    a, b = names
    stats = long.groupBy("measure").agg(*moments(F.when(F.col("group") == first, F.col("value")), "a"), *moments(F.when(F.col("group") == second, F.col("value")), "b")).select(
        "measure",
        F.col("a_n").cast("bigint").alias(f"n_{a}"),
        F.col("b_n").cast("bigint").alias(f"n_{b}"),
        mean_double("a").alias(f"mean_{a}"),
        mean_double("b").alias(f"mean_{b}"),
        (variance_double("a") / F.col("a_n")).alias("va"),
        (variance_double("b") / F.col("b_n")).alias("vb"),
    )
    se2 = F.col("va") + F.col("vb")
    ok = F.col("va").isNotNull() & F.col("vb").isNotNull() & (se2 > 0)
    degrees = se2 * se2 / (F.col("va") * F.col("va") / (F.col(f"n_{a}") - 1) + F.col("vb") * F.col("vb") / (F.col(f"n_{b}") - 1))
    return stats.withColumns({"t": F.when(ok, (F.col(f"mean_{a}") - F.col(f"mean_{b}")) / F.sqrt(se2)), "df": F.when(ok, degrees)}).drop("va", "vb")


def layer_difference_test(intrinsic: DataFrame) -> DataFrame:
    """Welch t statistic and degrees of freedom, deep against superficial, per intrinsic measure."""
    return _welch(intrinsic.withColumn("group", F.col("layer")), "deep", "superficial", ("deep", "superficial"))


def _each(spark: SparkSession, measures: tuple[str, ...], found: DataFrame, counts: list[str]) -> DataFrame:
    """One row for each measure, also for those that nothing was found for; their counts are 0."""
    named = spark.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    return named.join(found, "measure", "left").fillna(0, counts)


def sublayer_intrinsic_test(histology: DataFrame, intrinsic: DataFrame) -> DataFrame:
    """Welch's t test of every intrinsic measure between neurons placed in sublayers 2 and 3, with its two-sided p-value."""
    placed = histology.select(*NEURON_KEY, F.col("superficial_layer").cast("int").alias("group"))
    tested = _welch(placed.join(intrinsic, list(NEURON_KEY)), 2, 3, ("2", "3"))
    rows = _each(intrinsic.sparkSession, INTRINSIC_MEASURES, tested, ["n_2", "n_3"])
    return rows.withColumn("p_value", tail(intrinsic.sparkSession, student_tails, "t", "df"))


RESPONSES = ("reversal_potential_at_peaktime_mv", "psps_coupled_to_standard_amplitude_mv")


def modulation_difference_test(responses: DataFrame) -> DataFrame:
    """Kruskal-Wallis test of both response measures between the firing categories.

    Neurons are first counted per value and category. Ranks are given to the distinct values, which a
    measure with three decimals has two million of at most, however many neurons there are. Rank sums are
    doubled, and so whole numbers.
    """
    wide = "decimal(38,0)"
    long = responses.unpivot(["firing_modulation"], list(RESPONSES), "measure", "value").filter("value IS NOT NULL")
    counted = long.groupBy("measure", "value", "firing_modulation").agg(F.count(F.lit(1)).alias("n"))
    ties = counted.groupBy("measure", "value").agg(F.sum("n").alias("ties"))
    up_to = F.sum("ties").over(Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.join(ties.withColumn("twice_rank", 2 * up_to - F.col("ties") + 1), ["measure", "value"])
    sums = ranked.groupBy("measure", "firing_modulation").agg(F.sum("n").alias("n"), F.sum((F.col("n") * F.col("twice_rank")).cast(wide)).cast(wide).alias("twice_sum"))
    tied = ties.groupBy("measure").agg(F.sum("ties").alias("neurons"), F.sum((F.col("ties").cast("decimal(12,0)") * F.col("ties") * F.col("ties") - F.col("ties")).cast(wide)).cast(wide).alias("tied"))
    apart = (F.col("twice_sum") - (F.col("n") * (F.col("neurons") + 1)).cast(wide)).cast("double")
    spread = sums.join(tied, "measure").groupBy("measure").agg(
        F.first("neurons").alias("neurons"), F.count(F.lit(1)).cast("int").alias("categories"), F.first("tied").alias("tied"), F.sum(apart * apart / F.col("n")).alias("spread")
    )
    size = F.col("neurons").cast("decimal(12,0)")
    untied = (size * size * size - size).cast(wide) - F.col("tied")
    # With the correction for ties: 3 spread / (N (N + 1)) / (1 - tied / (N^3 - N)).
    h = F.when((F.col("categories") >= 2) & (untied > 0), 3 * F.col("spread") * (F.col("neurons") - 1) / untied.cast("double"))
    spark = responses.sparkSession
    rows = _each(spark, RESPONSES, spread.select("measure", "neurons", "categories", h.alias("h"), (F.col("categories") - 1).alias("df")), ["neurons", "categories"])
    return rows.withColumn("p_value", tail(spark, chi_square_tail, "h", "df")).drop("df")


def correlation(x: str, y: str) -> Column:
    """Pearson correlation over rows having both values; null for fewer than two rows or a constant value."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    deviation = lambda of: F.stddev_pop(F.when(both, F.col(of).cast("double")))
    return F.try_divide(F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")), deviation(x) * deviation(y))


def measure_correlations(intrinsic: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of intrinsic measures over rows having both.

    Each row is unpivoted into its 28 (pair, x, y) combinations and a small
    aggregate runs per pair; the expansion stays in the map-side pipeline and
    only 28 partial results per task are shuffled.
    """
    names = list(INTRINSIC_MEASURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    combos = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("measure_a"),
                    F.lit(b).alias("measure_b"),
                    F.col(a).cast("double").alias("x"),
                    F.col(b).cast("double").alias("y"),
                )
                for a, b in pairs
            ]
        )
    )
    long = intrinsic.select(combos.alias("p")).select("p.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("measure_a", "measure_b").agg(
        F.count(F.lit(1)).alias("n"), correlation("x", "y").alias("r")
    )
    full = intrinsic.sparkSession.createDataFrame(pairs, "measure_a string, measure_b string")
    out = full.join(stats, ["measure_a", "measure_b"], "left")
    return out.select(
        "measure_a", "measure_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "r"
    )


# -- reference SQL (DuckDB dialect) over the raw tables; see ephyslake.plans.load_sql ----------

MEASURE_QUANTILES_EXACT_SQL = stored_ctes("postsynaptic_currents_and_firing") + (
    "SELECT layer, n, max(v) FILTER (WHERE rn = (n + 3) // 4) AS q25, max(v) FILTER (WHERE rn = (n + 1) // 2) AS median, "
    "max(v) FILTER (WHERE rn = (3 * n + 3) // 4) AS q75 FROM ("
    "SELECT layer, reversal_potential_at_peaktime_mv AS v, "
    "row_number() OVER (PARTITION BY layer ORDER BY reversal_potential_at_peaktime_mv) AS rn, "
    "count(*) OVER (PARTITION BY layer) AS n FROM cur_stored WHERE reversal_potential_at_peaktime_mv IS NOT NULL"
    ") GROUP BY layer, n"
)

TOP_PSP_AMPLITUDE_NEURONS_SQL = stored_ctes("postsynaptic_potentials") + (
    "SELECT layer, rank, date_of_recording, neuron_number, psps_coupled_to_standard_amplitude_mv FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY layer ORDER BY psps_coupled_to_standard_amplitude_mv DESC, "
    "date_of_recording, neuron_number) AS INTEGER) AS rank FROM pot_stored "
    "WHERE psps_coupled_to_standard_amplitude_mv IS NOT NULL) WHERE rank <= 10"
)

FIRING_RATE_RANK_WITHIN_LAYER_SQL = stored_ctes("intrinsic_properties") + (
    "SELECT date_of_recording, neuron_number, layer, max_firing_hz, "
    "CAST(rank() OVER (PARTITION BY layer ORDER BY max_firing_hz) AS INTEGER) AS rank, "
    "percent_rank() OVER (PARTITION BY layer ORDER BY max_firing_hz) AS percent_rank "
    "FROM intr_stored WHERE max_firing_hz IS NOT NULL"
)

