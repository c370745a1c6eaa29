"""Analyses over the stored tables.

Each function takes stored tables as DataFrames and returns a DataFrame. Means
and standard deviations are exact and rounded half away from zero to three
places; groups compare text exactly, a null key forming its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ephyslake.functions.stats import exact_mean, exact_std, mean_sql, moments, share_sql, std_sql
from ephyslake.plans.load_sql import stored_ctes
from ephyslake.operators.summary import NEURON_KEY, count_with_share, summary
from ephyslake.specs import INTRINSIC_MEASURES

MIXED = "increase_&_decrease"
AMP = "psps_coupled_to_standard_amplitude_mv"
REV = "reversal_potential_at_peaktime_mv"
LABEL = "firing_modulation"


def psp_amplitude_by_layer(potentials: DataFrame) -> DataFrame:
    """Mean and sample deviation of the standard-ripple PSP amplitude per layer."""
    return summary(potentials, ["layer"], [(AMP, {"mean": "mean_psp_amplitude", "std": "std_psp_amplitude"})])


def input_resistance_by_layer(intrinsic: DataFrame) -> DataFrame:
    """Mean and sample deviation of input resistance per layer."""
    return summary(intrinsic, ["layer"], [("input_resistance_mohm", {"mean": "mean_ri", "std": "std_ri"})])


def reversal_by_layer(currents: DataFrame) -> DataFrame:
    """Mean and sample deviation of the reversal potential per layer."""
    return summary(currents, ["layer"], [(REV, {"mean": "mean_rev_pot", "std": "std_rev_pot"})])


def reversal_by_modulation_and_layer(currents: DataFrame) -> DataFrame:
    """Reversal potential per firing label and layer, for labelled neurons."""
    labelled = currents.filter(F.col(LABEL).isNotNull())
    return summary(labelled, [LABEL, "layer"], [(REV, {"mean": "mean_rev_pot", "std": "std_rev_pot"})])


def peaktime_by_layer(currents: DataFrame) -> DataFrame:
    """PSC peak time per layer, over neurons that have one."""
    timed = currents.filter(F.col("psc_peaktime_ms").isNotNull())
    return summary(timed, ["layer"], [("psc_peaktime_ms", {"mean": "mean_peaktime", "std": "std_peaktime"})])


def _currents_with_potentials(currents: DataFrame, potentials: DataFrame) -> DataFrame:
    return currents.select(*NEURON_KEY, "layer", LABEL, REV).join(potentials.select(*NEURON_KEY, AMP), NEURON_KEY)


def response_by_modulation(currents: DataFrame, potentials: DataFrame) -> DataFrame:
    """Mean reversal potential and mean PSP amplitude per firing label, neurons in both tables."""
    both = _currents_with_potentials(currents, potentials).filter(F.col(LABEL).isNotNull())
    return summary(both, [LABEL], [(REV, {"mean": "mean_rev_pot"}), (AMP, {"mean": "mean_psp_amp"})])


def neuron_response_table(currents: DataFrame, potentials: DataFrame, ordered: bool = True) -> DataFrame:
    """One row per labelled neuron in both tables, mixed label excluded, in date order."""
    both = _currents_with_potentials(currents, potentials).filter(
        F.col(LABEL).isNotNull() & (F.col(LABEL) != MIXED)
    )
    out = both.select(*NEURON_KEY, "layer", LABEL, REV, AMP)
    return out.orderBy(*NEURON_KEY) if ordered else out


def reversal_by_sublayer(histology: DataFrame, currents: DataFrame) -> DataFrame:
    """Reversal potential per superficial sublayer of histologically placed neurons."""
    placed = histology.filter(F.col("superficial_layer").isNotNull()).select(*NEURON_KEY, "superficial_layer")
    joined = placed.join(currents.select(*NEURON_KEY, REV), NEURON_KEY)
    return summary(joined, ["superficial_layer"], [(REV, {"mean": "mean_revpot", "std": "std_revpot"})])


def firing_categories(currents: DataFrame) -> DataFrame:
    """Distinct firing labels, without null and the mixed label, alphabetically."""
    return (
        currents.filter(F.col(LABEL).isNotNull() & (F.col(LABEL) != MIXED))
        .select(LABEL)
        .distinct()
        .orderBy(LABEL)
    )


def scatter_series(currents: DataFrame, potentials: DataFrame) -> DataFrame:
    """Plot-ready points: reversal potential (x) against PSP amplitude (y), coloured by label.

    hue_index is the label's position in firing_categories. That list holds at
    most three labels, so it is broadcast to the points.
    """
    points = neuron_response_table(currents, potentials, ordered=False).filter(
        F.col(REV).isNotNull() & F.col(AMP).isNotNull()
    )
    categories = firing_categories(currents).withColumn(
        "hue_index", (F.row_number().over(Window.orderBy(LABEL)) - 1).cast("int")
    )
    return points.join(F.broadcast(categories), LABEL).select(
        *NEURON_KEY,
        F.col(REV).alias("x"),
        F.col(AMP).alias("y"),
        F.col(LABEL).alias("hue"),
        "hue_index",
    )


def response_trend_by_modulation(currents: DataFrame, potentials: DataFrame) -> DataFrame:
    """Least-squares line of the plotted PSP amplitude over the reversal potential, per firing label.

    slope_se is the slope's standard error, for three points or more. A label whose points have one
    reversal potential has no line.
    """
    sums = scatter_series(currents, potentials).groupBy(F.col("hue").alias(LABEL)).agg(
        F.count("*").alias("neurons"),
        F.avg(F.col("x").cast("double")).alias("mean_x"),
        F.avg(F.col("y").cast("double")).alias("mean_y"),
        F.regr_sxx(F.col("y").cast("double"), F.col("x").cast("double")).alias("sxx"),
        F.regr_syy(F.col("y").cast("double"), F.col("x").cast("double")).alias("syy"),
        F.regr_sxy(F.col("y").cast("double"), F.col("x").cast("double")).alias("sxy"),
        (F.min("x") < F.max("x")).alias("spread"),
    )
    lines = sums.withColumn("slope", F.when(F.col("spread"), F.try_divide("sxy", "sxx")))
    residuals = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return lines.select(
        LABEL,
        "neurons",
        "slope",
        (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"),
        F.when(F.col("neurons") > 2, F.sqrt(F.try_divide(residuals, (F.col("neurons") - 2) * F.col("sxx")))).alias("slope_se"),
    )


def double_patch_pairs(double_patch: DataFrame) -> DataFrame:
    """Both neurons of every paired recording side by side, with their differences (a minus b).

    A pair is two neurons of one day with the same pair_number, the smaller neuron number first; a
    number that one neuron or more than two hold makes no pair.
    """
    measures = {
        "coupled": "pscs_swrs_coupled_percentage",
        "atypical": "cross_corr_peak_atypical",
        "standard": "cross_corr_peak_standard",
    }
    neuron = F.struct("neuron_number", "layer", *measures.values())
    pairs = (
        double_patch.filter(F.col("pair_number").isNotNull())
        .groupBy("date_of_recording", "pair_number")
        .agg(F.count("*").alias("n"), F.min(neuron).alias("a"), F.max(neuron).alias("b"))
        .filter("n = 2")
    )
    compared = []
    for name, measure in measures.items():
        a, b = F.col(f"a.{measure}"), F.col(f"b.{measure}")
        compared += [a.alias(f"{name}_a"), b.alias(f"{name}_b"), (a - b).cast("decimal(7,3)").alias(f"{name}_diff")]
    return pairs.select(
        "date_of_recording",
        "pair_number",
        F.col("a.neuron_number").alias("neuron_a"),
        F.col("b.neuron_number").alias("neuron_b"),
        F.col("a.layer").alias("layer_a"),
        F.col("b.layer").alias("layer_b"),
        *compared,
    )


# -- summaries of single tables ---------------------------------------------


def intrinsic_summary_by_layer(intrinsic: DataFrame) -> DataFrame:
    """Count, mean and deviation of each intrinsic measure per layer, one row per (layer, measure)."""
    long = intrinsic.unpivot(["layer"], list(INTRINSIC_MEASURES), "measure", "value")
    return summary(long, ["layer", "measure"], [("value", {"n": "n", "mean": "mean", "std": "std"})])


def swr_summary_by_layer(potentials: DataFrame) -> DataFrame:
    """Ripple incidence, standard ripple amplitude and PSP coupling per layer."""
    stats = [
        ("swrs_incidence", {"mean": "mean_swrs_incidence"}),
        ("swrs_standard_amplitude_mv", {"mean": "mean_swrs_standard_amplitude"}),
        ("psps_swrs_coupled_percentage", {"mean": "mean_psps_coupled_percentage"}),
    ]
    return _with_counts(potentials, ["layer"], stats, "neurons")


def _with_counts(df: DataFrame, keys: list[str], stats: list[tuple], count_name: str) -> DataFrame:
    """summary() plus a row count per group, in one aggregation."""
    aggs, outs = [F.count(F.lit(1)).alias(count_name)], []
    for i, (measure, names) in enumerate(stats):
        prefix = f"m{i}"
        aggs.extend(moments(measure, prefix))
        if "n" in names:
            outs.append(F.col(f"{prefix}_n").cast("bigint").alias(names["n"]))
        if "mean" in names:
            outs.append(exact_mean(prefix).alias(names["mean"]))
        if "std" in names:
            outs.append(exact_std(prefix).alias(names["std"]))
    return df.groupBy(*keys).agg(*aggs).select(*keys, F.col(count_name).cast("bigint"), *outs)


def double_patch_summary_by_layer(double_patch: DataFrame) -> DataFrame:
    """Paired-recording neurons per layer and coupled-input flag, with mean PSC coupling."""
    stats = [
        ("pscs_swrs_coupled_percentage", {"mean": "mean_coupled"}),
        ("pscs_coupled_to_atypical_percentage", {"mean": "mean_atypical"}),
        ("pscs_coupled_to_standard_percentage", {"mean": "mean_standard"}),
    ]
    return _with_counts(double_patch, ["layer", "swrs_coupled_inputs"], stats, "neurons")


def cross_corr_by_usage(double_patch: DataFrame) -> DataFrame:
    """Cross-correlation peaks split by whether the pair was used for cross-correlation."""
    stats = [
        ("cross_corr_peak_atypical", {"n": "n_atypical", "mean": "mean_atypical", "std": "std_atypical"}),
        ("cross_corr_peak_standard", {"n": "n_standard", "mean": "mean_standard", "std": "std_standard"}),
    ]
    return summary(double_patch, ["used_for_cross_corr"], stats)


def modulation_counts_by_layer(currents: DataFrame) -> DataFrame:
    """Firing labels by layer with each label's share within its layer."""
    return count_with_share(currents, ["layer", LABEL], ["layer"])


def staining_coexpression(histology: DataFrame) -> DataFrame:
    """Calbindin and reelin staining combinations per sublayer."""
    return count_with_share(histology, ["superficial_layer", "calbindin_staining", "reelin_staining"], [], share=False)


def morphology_by_sublayer(histology: DataFrame) -> DataFrame:
    """Morphologies per sublayer with share within the sublayer."""
    return count_with_share(histology, ["superficial_layer", "morphology"], ["superficial_layer"])


def spines_by_morphology(histology: DataFrame) -> DataFrame:
    """Spiny and aspiny neurons per morphology."""
    return count_with_share(histology, ["morphology", "spines"], [], share=False)


def intrinsic_by_sublayer(histology: DataFrame, intrinsic: DataFrame) -> DataFrame:
    """Input resistance and sag amplitude per superficial sublayer."""
    placed = histology.filter(F.col("superficial_layer").isNotNull()).select(*NEURON_KEY, "superficial_layer")
    joined = placed.join(intrinsic.select(*NEURON_KEY, "input_resistance_mohm", "sag_amplitude_mv"), NEURON_KEY)
    return summary(
        joined,
        ["superficial_layer"],
        [
            ("input_resistance_mohm", {"mean": "mean_ri", "std": "std_ri"}),
            ("sag_amplitude_mv", {"mean": "mean_sag", "std": "std_sag"}),
        ],
    )


def modulation_by_sublayer(histology: DataFrame, currents: DataFrame) -> DataFrame:
    """Firing labels per superficial sublayer for neurons with histology and currents."""
    joined = histology.select(*NEURON_KEY, "superficial_layer").join(currents.select(*NEURON_KEY, LABEL), NEURON_KEY)
    return count_with_share(joined, ["superficial_layer", LABEL], [], share=False)


def psp_psc_coupling(potentials: DataFrame, double_patch: DataFrame) -> DataFrame:
    """Ripple coupling in current clamp against voltage clamp, per layer of the potentials table."""
    joined = potentials.select(*NEURON_KEY, "layer", "psps_swrs_coupled_percentage").join(
        double_patch.select(*NEURON_KEY, "pscs_swrs_coupled_percentage"), NEURON_KEY
    )
    aggs = [
        F.count(F.lit(1)).alias("neurons"),
        *moments("psps_swrs_coupled_percentage", "p"),
        *moments("pscs_swrs_coupled_percentage", "c"),
        F.count(
            F.when((F.col("psps_swrs_coupled_percentage") > 50) & (F.col("pscs_swrs_coupled_percentage") > 50), 1)
        ).alias("both_coupled"),
    ]
    return joined.groupBy("layer").agg(*aggs).select(
        "layer",
        F.col("neurons").cast("bigint"),
        exact_mean("p").alias("mean_psp_coupled"),
        exact_mean("c").alias("mean_psc_coupled"),
        F.col("both_coupled").cast("bigint"),
    )


def recording_day_summary(currents: DataFrame) -> DataFrame:
    """Per recording day: neurons by layer and label, and slices used."""
    return currents.groupBy("date_of_recording").agg(
        F.count(F.lit(1)).alias("neurons"),
        F.count(F.when(F.col("layer") == "deep", 1)).alias("deep"),
        F.count(F.when(F.col("layer") == "superficial", 1)).alias("superficial"),
        F.count(F.when(F.col(LABEL) == "increase", 1)).alias("increased"),
        F.count(F.when(F.col(LABEL) == "decrease", 1)).alias("decreased"),
        F.countDistinct("slice_number").alias("slices"),
    )


def slice_summary(currents: DataFrame) -> DataFrame:
    """Neurons and mean reversal potential per recording day and slice."""
    return _with_counts(currents, ["date_of_recording", "slice_number"], [(REV, {"mean": "mean_rev_pot"})], "neurons")


def intrinsic_by_modulation(intrinsic: DataFrame, currents: DataFrame) -> DataFrame:
    """Input resistance and maximal firing rate per firing label, neurons in both tables."""
    joined = intrinsic.select(*NEURON_KEY, "input_resistance_mohm", "max_firing_hz").join(
        currents.filter(F.col(LABEL).isNotNull()).select(*NEURON_KEY, LABEL), NEURON_KEY
    )
    return _with_counts(
        joined,
        [LABEL],
        [("input_resistance_mohm", {"mean": "mean_ri"}), ("max_firing_hz", {"mean": "mean_max_firing"})],
        "neurons",
    )


def threshold_difference_by_layer(intrinsic: DataFrame) -> DataFrame:
    """Paired difference of the 5 % and 3 % spike thresholds per layer."""
    pairs = intrinsic.filter(
        F.col("spike_threshold_5perc_mv").isNotNull() & F.col("spike_threshold_3perc_mv").isNotNull()
    ).withColumn("d", F.col("spike_threshold_5perc_mv") - F.col("spike_threshold_3perc_mv"))
    return summary(pairs, ["layer"], [("d", {"n": "n", "mean": "mean_diff", "std": "std_diff"})])


def input_resistance_histogram(intrinsic: DataFrame) -> DataFrame:
    """Input resistance in 10 megaohm bins per layer."""
    v = F.col("input_resistance_mohm")
    return (
        intrinsic.filter(v.isNotNull())
        .withColumn("bin_start", (F.floor(v / 10) * 10).cast("decimal(6,3)"))
        .groupBy("layer", "bin_start")
        .agg(F.count(F.lit(1)).alias("neurons"))
    )


# -- reference SQL (DuckDB dialect) over the raw tables; see ephyslake.plans.load_sql ----------

_POT, _CUR, _INT, _HIS, _DBL = (
    "postsynaptic_potentials",
    "postsynaptic_currents_and_firing",
    "intrinsic_properties",
    "histology_superficial_layers",
    "double_patch",
)
_AMP_SQL = "psps_coupled_to_standard_amplitude_mv"
_REV_SQL = "reversal_potential_at_peaktime_mv"

PSP_AMPLITUDE_BY_LAYER_SQL = stored_ctes(_POT) + (
    f"SELECT layer, {mean_sql(_AMP_SQL)} AS mean_psp_amplitude, {std_sql(_AMP_SQL)} AS std_psp_amplitude "
    "FROM pot_stored GROUP BY layer"
)

INPUT_RESISTANCE_BY_LAYER_SQL = stored_ctes(_INT) + (
    f"SELECT layer, {mean_sql('input_resistance_mohm')} AS mean_ri, {std_sql('input_resistance_mohm')} AS std_ri "
    "FROM intr_stored GROUP BY layer"
)

REVERSAL_BY_LAYER_SQL = stored_ctes(_CUR) + (
    f"SELECT layer, {mean_sql(_REV_SQL)} AS mean_rev_pot, {std_sql(_REV_SQL)} AS std_rev_pot FROM cur_stored GROUP BY layer"
)

REVERSAL_BY_MODULATION_AND_LAYER_SQL = stored_ctes(_CUR) + (
    f"SELECT firing_modulation, layer, {mean_sql(_REV_SQL)} AS mean_rev_pot, {std_sql(_REV_SQL)} AS std_rev_pot "
    "FROM cur_stored WHERE firing_modulation IS NOT NULL GROUP BY firing_modulation, layer"
)

PEAKTIME_BY_LAYER_SQL = stored_ctes(_CUR) + (
    f"SELECT layer, {mean_sql('psc_peaktime_ms')} AS mean_peaktime, {std_sql('psc_peaktime_ms')} AS std_peaktime "
    "FROM cur_stored WHERE psc_peaktime_ms IS NOT NULL GROUP BY layer"
)

RESPONSE_BY_MODULATION_SQL = stored_ctes(_CUR, _POT) + (
    f"SELECT c.firing_modulation, {mean_sql('c.' + _REV_SQL)} AS mean_rev_pot, {mean_sql('p.' + _AMP_SQL)} AS mean_psp_amp "
    "FROM cur_stored c JOIN pot_stored p USING (date_of_recording, neuron_number) "
    "WHERE c.firing_modulation IS NOT NULL GROUP BY c.firing_modulation"
)

NEURON_RESPONSE_TABLE_SQL = stored_ctes(_CUR, _POT) + (
    f"SELECT c.date_of_recording, c.neuron_number, c.layer, c.firing_modulation, c.{_REV_SQL}, p.{_AMP_SQL} "
    "FROM cur_stored c JOIN pot_stored p USING (date_of_recording, neuron_number) "
    "WHERE c.firing_modulation IS NOT NULL AND c.firing_modulation <> 'increase_&_decrease' "
    "ORDER BY c.date_of_recording, c.neuron_number"
)

REVERSAL_BY_SUBLAYER_SQL = stored_ctes(_HIS, _CUR) + (
    f"SELECT h.superficial_layer, {mean_sql('c.' + _REV_SQL)} AS mean_revpot, {std_sql('c.' + _REV_SQL)} AS std_revpot "
    "FROM hist_stored h JOIN cur_stored c USING (date_of_recording, neuron_number) "
    "WHERE h.superficial_layer IS NOT NULL GROUP BY h.superficial_layer"
)

FIRING_CATEGORIES_SQL = stored_ctes(_CUR) + (
    "SELECT DISTINCT firing_modulation FROM cur_stored "
    "WHERE firing_modulation IS NOT NULL AND firing_modulation <> 'increase_&_decrease' ORDER BY firing_modulation"
)

SCATTER_SERIES_SQL = stored_ctes(_CUR, _POT) + (
    ", cats AS (SELECT firing_modulation, CAST(row_number() OVER (ORDER BY firing_modulation) - 1 AS INTEGER) AS hue_index "
    "FROM (SELECT DISTINCT firing_modulation FROM cur_stored WHERE firing_modulation IS NOT NULL "
    "AND firing_modulation <> 'increase_&_decrease')) "
    f"SELECT c.date_of_recording, c.neuron_number, c.{_REV_SQL} AS x, p.{_AMP_SQL} AS y, c.firing_modulation AS hue, k.hue_index "
    "FROM cur_stored c JOIN pot_stored p USING (date_of_recording, neuron_number) JOIN cats k USING (firing_modulation) "
    f"WHERE c.{_REV_SQL} IS NOT NULL AND p.{_AMP_SQL} IS NOT NULL"
)

INTRINSIC_SUMMARY_BY_LAYER_SQL = stored_ctes(_INT) + (
    "SELECT layer, measure, count(value) AS n, "
    f"{mean_sql('value')} AS mean, {std_sql('value')} AS std "
    "FROM (" + " UNION ALL ".join(f"SELECT layer, '{m}' AS measure, {m} AS value FROM intr_stored" for m in INTRINSIC_MEASURES)
    + ") GROUP BY layer, measure"
)

SWR_SUMMARY_BY_LAYER_SQL = stored_ctes(_POT) + (
    "SELECT layer, count(*) AS neurons, "
    f"{mean_sql('swrs_incidence')} AS mean_swrs_incidence, {mean_sql('swrs_standard_amplitude_mv')} AS mean_swrs_standard_amplitude, "
    f"{mean_sql('psps_swrs_coupled_percentage')} AS mean_psps_coupled_percentage FROM pot_stored GROUP BY layer"
)

DOUBLE_PATCH_SUMMARY_BY_LAYER_SQL = stored_ctes(_DBL) + (
    "SELECT layer, swrs_coupled_inputs, count(*) AS neurons, "
    f"{mean_sql('pscs_swrs_coupled_percentage')} AS mean_coupled, {mean_sql('pscs_coupled_to_atypical_percentage')} AS mean_atypical, "
    f"{mean_sql('pscs_coupled_to_standard_percentage')} AS mean_standard FROM dbl_stored GROUP BY layer, swrs_coupled_inputs"
)

CROSS_CORR_BY_USAGE_SQL = stored_ctes(_DBL) + (
    "SELECT used_for_cross_corr, "
    f"count(cross_corr_peak_atypical) AS n_atypical, {mean_sql('cross_corr_peak_atypical')} AS mean_atypical, "
    f"{std_sql('cross_corr_peak_atypical')} AS std_atypical, count(cross_corr_peak_standard) AS n_standard, "
    f"{mean_sql('cross_corr_peak_standard')} AS mean_standard, {std_sql('cross_corr_peak_standard')} AS std_standard "
    "FROM dbl_stored GROUP BY used_for_cross_corr"
)

MODULATION_COUNTS_BY_LAYER_SQL = stored_ctes(_CUR) + (
    ", c AS (SELECT layer, firing_modulation, count(*) AS neurons FROM cur_stored GROUP BY ALL) "
    f"SELECT layer, firing_modulation, neurons, {share_sql('neurons', 'sum(neurons) OVER (PARTITION BY layer)')} AS share FROM c"
)

STAINING_COEXPRESSION_SQL = stored_ctes(_HIS) + (
    "SELECT superficial_layer, calbindin_staining, reelin_staining, count(*) AS neurons FROM hist_stored GROUP BY ALL"
)

MORPHOLOGY_BY_SUBLAYER_SQL = stored_ctes(_HIS) + (
    ", c AS (SELECT superficial_layer, morphology, count(*) AS neurons FROM hist_stored GROUP BY ALL) "
    f"SELECT superficial_layer, morphology, neurons, {share_sql('neurons', 'sum(neurons) OVER (PARTITION BY superficial_layer)')} AS share FROM c"
)

SPINES_BY_MORPHOLOGY_SQL = stored_ctes(_HIS) + "SELECT morphology, spines, count(*) AS neurons FROM hist_stored GROUP BY ALL"

INTRINSIC_BY_SUBLAYER_SQL = stored_ctes(_HIS, _INT) + (
    f"SELECT h.superficial_layer, {mean_sql('i.input_resistance_mohm')} AS mean_ri, {std_sql('i.input_resistance_mohm')} AS std_ri, "
    f"{mean_sql('i.sag_amplitude_mv')} AS mean_sag, {std_sql('i.sag_amplitude_mv')} AS std_sag "
    "FROM hist_stored h JOIN intr_stored i USING (date_of_recording, neuron_number) "
    "WHERE h.superficial_layer IS NOT NULL GROUP BY h.superficial_layer"
)

MODULATION_BY_SUBLAYER_SQL = stored_ctes(_HIS, _CUR) + (
    "SELECT h.superficial_layer, c.firing_modulation, count(*) AS neurons "
    "FROM hist_stored h JOIN cur_stored c USING (date_of_recording, neuron_number) GROUP BY ALL"
)

PSP_PSC_COUPLING_SQL = stored_ctes(_POT, _DBL) + (
    "SELECT p.layer, count(*) AS neurons, "
    f"{mean_sql('p.psps_swrs_coupled_percentage')} AS mean_psp_coupled, {mean_sql('d.pscs_swrs_coupled_percentage')} AS mean_psc_coupled, "
    "count(*) FILTER (WHERE p.psps_swrs_coupled_percentage > 50 AND d.pscs_swrs_coupled_percentage > 50) AS both_coupled "
    "FROM pot_stored p JOIN dbl_stored d USING (date_of_recording, neuron_number) GROUP BY p.layer"
)

RECORDING_DAY_SUMMARY_SQL = stored_ctes(_CUR) + (
    "SELECT date_of_recording, count(*) AS neurons, count(*) FILTER (WHERE layer = 'deep') AS deep, "
    "count(*) FILTER (WHERE layer = 'superficial') AS superficial, count(*) FILTER (WHERE firing_modulation = 'increase') AS increased, "
    "count(*) FILTER (WHERE firing_modulation = 'decrease') AS decreased, count(DISTINCT slice_number) AS slices "
    "FROM cur_stored GROUP BY date_of_recording"
)

SLICE_SUMMARY_SQL = stored_ctes(_CUR) + (
    f"SELECT date_of_recording, slice_number, count(*) AS neurons, {mean_sql(_REV_SQL)} AS mean_rev_pot "
    "FROM cur_stored GROUP BY date_of_recording, slice_number"
)

INTRINSIC_BY_MODULATION_SQL = stored_ctes(_INT, _CUR) + (
    "SELECT c.firing_modulation, count(*) AS neurons, "
    f"{mean_sql('i.input_resistance_mohm')} AS mean_ri, {mean_sql('i.max_firing_hz')} AS mean_max_firing "
    "FROM intr_stored i JOIN cur_stored c USING (date_of_recording, neuron_number) "
    "WHERE c.firing_modulation IS NOT NULL GROUP BY c.firing_modulation"
)

THRESHOLD_DIFFERENCE_BY_LAYER_SQL = stored_ctes(_INT) + (
    f"SELECT layer, count(d) AS n, {mean_sql('d')} AS mean_diff, {std_sql('d')} AS std_diff FROM ("
    "SELECT layer, spike_threshold_5perc_mv - spike_threshold_3perc_mv AS d FROM intr_stored "
    "WHERE spike_threshold_5perc_mv IS NOT NULL AND spike_threshold_3perc_mv IS NOT NULL) GROUP BY layer"
)

INPUT_RESISTANCE_HISTOGRAM_SQL = stored_ctes(_INT) + (
    "SELECT layer, CAST(floor(input_resistance_mohm / 10) * 10 AS DECIMAL(6,3)) AS bin_start, count(*) AS neurons "
    "FROM intr_stored WHERE input_resistance_mohm IS NOT NULL GROUP BY ALL"
)


DOUBLE_PATCH_PAIRS_SQL = stored_ctes(_DBL) + (
    "SELECT a.date_of_recording, a.pair_number, a.neuron_number AS neuron_a, b.neuron_number AS neuron_b, a.layer AS layer_a, b.layer AS layer_b, "
    + ", ".join(
        f"a.{m} AS {n}_a, b.{m} AS {n}_b, CAST(a.{m} - b.{m} AS DECIMAL(7,3)) AS {n}_diff"
        for n, m in (("coupled", "pscs_swrs_coupled_percentage"), ("atypical", "cross_corr_peak_atypical"), ("standard", "cross_corr_peak_standard"))
    )
    + " FROM dbl_stored a JOIN dbl_stored b ON a.date_of_recording = b.date_of_recording AND a.pair_number = b.pair_number AND a.neuron_number < b.neuron_number "
    "WHERE (SELECT count(*) FROM dbl_stored c WHERE c.date_of_recording = a.date_of_recording AND c.pair_number = a.pair_number) = 2"
)

RESPONSES_BY_MORPHOLOGY_SQL = stored_ctes(_HIS, _CUR, _POT) + (
    f"SELECT h.morphology, count(*) AS neurons, {mean_sql('c.reversal_potential_at_peaktime_mv')} AS mean_rev_pot, "
    f"{mean_sql('p.psps_coupled_to_standard_amplitude_mv')} AS mean_psp_amp "
    "FROM hist_stored h JOIN cur_stored c USING (date_of_recording, neuron_number) JOIN pot_stored p USING (date_of_recording, neuron_number) GROUP BY h.morphology"
)
