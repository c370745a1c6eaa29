"""What a neuron's measures depend on: a joint linear model of the response, and variation by recording level."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ephyslake.functions.distributions import f_tail, tail
from ephyslake.functions.regression import fit
from ephyslake.functions.stats import WIDE, moments
from ephyslake.operators.summary import NEURON_KEY
from ephyslake.session import ship_package
from ephyslake.specs import INTRINSIC_MEASURES, TableSpec

AMPLITUDE, REVERSAL = "psps_coupled_to_standard_amplitude_mv", "reversal_potential_at_peaktime_mv"
#: Terms that are 1 for neurons with this value in the column, else 0.
GROUPS = {"deep": "layer", "increase": "firing_modulation", "decrease": "firing_modulation"}


def response_model(responses: DataFrame, intrinsic: DataFrame) -> DataFrame:
    """Least-squares fit of the PSP amplitude by layer, firing category, reversal potential and intrinsic measures.

    One row for each term: neurons, coefficient, std_error, t and p_value. The neurons are read once, into the
    sums of products of every two variables. Superficial neurons without a change in firing are the baseline.
    """
    spark = responses.sparkSession
    ship_package(spark)
    measures = (REVERSAL, *INTRINSIC_MEASURES)
    terms = ["intercept", *GROUPS, *measures]
    neurons = responses.filter(F.col("layer").isin("deep", "superficial")).join(intrinsic.select(*NEURON_KEY, *INTRINSIC_MEASURES), list(NEURON_KEY))
    thousandths = lambda name: (F.col(name) * 1000).cast("bigint")
    variables = [F.lit(1).cast("bigint"), *(F.coalesce(F.col(column) == value, F.lit(False)).cast("bigint") for value, column in GROUPS.items()), *map(thousandths, (*measures, AMPLITUDE))]
    size = len(variables)
    complete = neurons.dropna(subset=[*measures, AMPLITUDE]).select(*(variable.alias(f"v{i}") for i, variable in enumerate(variables)))
    pairs = list(combinations_with_replacement(range(size), 2))
    sums = complete.agg(F.array(*(F.coalesce(F.sum((F.col(f"v{i}") * F.col(f"v{j}")).cast("decimal(19,0)")), F.lit(0)).cast(WIDE) for i, j in pairs)).alias("sums"))

    @F.udf("array<struct<term:string,coefficient:double,std_error:double,t:double,p_value:double>>")
    def solved(sums):
        products = [[0] * size for _ in range(size)]
        for (i, j), total in zip(pairs, sums, strict=True):
            products[i][j] = products[j][i] = int(total)
        found = fit(products) or [(None,) * 4] * len(terms)
        # Terms that are 0 or 1 explain thousandths; measures are in thousandths themselves.
        unit = lambda term, value: value if value is None or term in measures else value / 1000
        return [(term, unit(term, b), unit(term, error), t, p) for term, (b, error, t, p) in zip(terms, found, strict=True)]

    rows = sums.select(F.col("sums")[0].cast("bigint").alias("neurons"), F.explode(solved("sums")).alias("f"))
    return rows.select("f.term", "neurons", "f.coefficient", "f.std_error", "f.t", "f.p_value")


def measure_names(spec: TableSpec) -> list[str]:
    return [c.name for c in spec.columns if c.spark_type == "decimal(6,3)"]


def variance_by_level(stored: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """The sums of squares between recording days, between slices of a day and between neurons of a slice, per measure.

    f compares slices with neurons; p_value is the probability of such an f if neurons of one slice were
    independent. The rows are read once, into whole-number sums per slice; everything else follows from these.
    Differences of means are formed before they are rounded, so equal values give exactly 0.
    """
    parts = []
    for spec, rows in stored.items():
        names = measure_names(spec)
        sums = rows.groupBy("date_of_recording", "slice_number").agg(*(total for name in names for total in moments(name, name)))
        each = [F.struct(F.lit(name).alias("measure"), *(F.col(f"{name}_{of}").cast(WIDE).alias(of) for of in ("n", "s1", "s2"))) for name in names]
        parts.append(sums.select("date_of_recording", F.explode(F.array(*each)).alias("m")).select("date_of_recording", "m.*").filter("n > 0"))
    slices = parts[0]
    for part in parts[1:]:
        slices = slices.unionByName(part)

    def apart(count: str, total: str, all_count: str, all_total: str) -> F.Column:
        """count * (total / count - all_total / all_count)^2"""
        difference = (F.col(total) * F.col(all_count)).cast(WIDE) - (F.col(all_total) * F.col(count)).cast(WIDE)
        return F.pow(difference.cast("double") / F.col(all_count).cast("double"), 2) / F.col(count).cast("double")

    # A day has at most 65,536 slices, and a measure one row for each day of the calendar.
    of_day, of_measure = Window.partitionBy("measure", "date_of_recording"), Window.partitionBy("measure")
    inside = (F.col("n") * F.col("s2")).cast(WIDE) - (F.col("s1") * F.col("s1")).cast(WIDE)
    days = (
        slices.withColumns({"day_n": F.sum("n").over(of_day).cast(WIDE), "day_s1": F.sum("s1").over(of_day).cast(WIDE)})
        .withColumns({"slice_part": apart("n", "s1", "day_n", "day_s1"), "neuron_part": inside.cast("double") / F.col("n").cast("double")})
        .groupBy("measure", "date_of_recording")
        .agg(F.first("day_n").alias("n"), F.first("day_s1").alias("s1"), F.count(F.lit(1)).alias("slices"), F.sum("slice_part").alias("slice_part"), F.sum("neuron_part").alias("neuron_part"))
        .withColumns({"all_n": F.sum("n").over(of_measure).cast(WIDE), "all_s1": F.sum("s1").over(of_measure).cast(WIDE)})
    )
    square = lambda part: F.sum(part) / 1e6
    levels = days.groupBy("measure").agg(
        F.sum("n").cast("bigint").alias("neurons"),
        F.sum("slices").alias("slices"),
        F.count(F.lit(1)).alias("days"),
        square(apart("n", "s1", "all_n", "all_s1")).alias("ss_days"),
        square("slice_part").alias("ss_slices"),
        square("neuron_part").alias("ss_neurons"),
    )
    spark = slices.sparkSession
    measures = [name for spec in stored for name in measure_names(spec)]
    named = spark.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    above, below = F.col("slices") - F.col("days"), F.col("neurons") - F.col("slices")
    f = F.when((above > 0) & (below > 0) & (F.col("ss_neurons") > 0), F.col("ss_slices") / above / (F.col("ss_neurons") / below))
    out = named.join(levels, "measure", "left").fillna(0).withColumns({"f": f, "above": above, "below": below})
    return out.withColumn("p_value", tail(spark, f_tail, "f", "above", "below")).drop("above", "below")
