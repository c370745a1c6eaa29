"""Neuron-level views across the five stored tables.

Each table holds a neuron at most once, so the views are built by a single
union of the five key projections and one aggregation by neuron key (or by
month or day) instead of a chain of outer joins: one shuffle, whatever the
number of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ephyslake.operators.summary import NEURON_KEY
from ephyslake.plans.load_sql import ALL_TABLES, PREFIX, stored_ctes

TABLE_TAGS = ("potentials", "currents", "intrinsic", "histology", "double_patch")


def _tagged_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [tables[t].select(*NEURON_KEY, F.lit(t).alias("tbl")) for t in TABLE_TAGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def neuron_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """For every stored neuron, which of the five tables hold it."""
    keys = _tagged_keys(tables)
    flags = [F.max(F.col("tbl") == t).alias(f"in_{t}") for t in TABLE_TAGS]
    return keys.groupBy(*NEURON_KEY).agg(*flags, F.count(F.lit(1)).cast("int").alias("tables"))


def neuron_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per stored neuron with its key measurements from every table."""
    cols = {
        "layer_c": "string",
        "layer_p": "string",
        "layer_i": "string",
        "layer_d": "string",
        "firing_modulation": "string",
        "psp_amplitude_mv": "decimal(6,3)",
        "reversal_potential_mv": "decimal(6,3)",
        "input_resistance_mohm": "decimal(6,3)",
        "superficial_layer": "decimal(1,0)",
        "morphology": "string",
        "cross_corr_peak_standard": "decimal(6,3)",
    }

    def part(df: DataFrame, given: dict[str, str]) -> DataFrame:
        return df.select(
            *NEURON_KEY,
            *[(F.col(given[c]) if c in given else F.lit(None)).cast(t).alias(c) for c, t in cols.items()],
        )

    parts = [
        part(tables["currents"], {"layer_c": "layer", "firing_modulation": "firing_modulation", "reversal_potential_mv": "reversal_potential_at_peaktime_mv"}),
        part(tables["potentials"], {"layer_p": "layer", "psp_amplitude_mv": "psps_coupled_to_standard_amplitude_mv"}),
        part(tables["intrinsic"], {"layer_i": "layer", "input_resistance_mohm": "input_resistance_mohm"}),
        part(tables["histology"], {"superficial_layer": "superficial_layer", "morphology": "morphology"}),
        part(tables["double_patch"], {"layer_d": "layer", "cross_corr_peak_standard": "cross_corr_peak_standard"}),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    agg = union.groupBy(*NEURON_KEY).agg(*[F.max(c).alias(c) for c in cols])
    return agg.select(
        *NEURON_KEY,
        F.coalesce("layer_c", "layer_p", "layer_i", "layer_d").alias("layer"),
        "firing_modulation",
        "psp_amplitude_mv",
        "reversal_potential_mv",
        "input_resistance_mohm",
        "superficial_layer",
        "morphology",
        "cross_corr_peak_standard",
    )


def monthly_recording_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct neurons per calendar month across all tables, and rows per table."""
    keys = _tagged_keys(tables).withColumn("month", F.trunc("date_of_recording", "month"))
    per_neuron = keys.groupBy("month", *NEURON_KEY).agg(
        *[F.count(F.when(F.col("tbl") == t, 1)).alias(t) for t in TABLE_TAGS]
    )
    return per_neuron.groupBy("month").agg(
        F.count(F.lit(1)).alias("neurons"), *[F.sum(t).cast("bigint").alias(t) for t in TABLE_TAGS]
    )


def busiest_recording_days(tables: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """The recording days with the most distinct stored neurons (ties to the earlier day)."""
    per_day = (
        _tagged_keys(tables)
        .select(*NEURON_KEY)
        .distinct()
        .groupBy("date_of_recording")
        .agg(F.count(F.lit(1)).alias("neurons"))
    )
    best = per_day.orderBy(F.desc("neurons"), F.asc("date_of_recording")).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("neurons"), F.asc("date_of_recording"))).cast("int")
    )
    return ranked.select("rank", "date_of_recording", "neurons")


def layer_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Neurons whose stored layer differs between the tables that repeat it."""
    parts = [
        tables[t].filter(F.col("layer").isNotNull()).select(*NEURON_KEY, "layer")
        for t in ("potentials", "currents", "intrinsic", "double_patch")
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    grouped = union.groupBy(*NEURON_KEY).agg(
        F.sort_array(F.collect_set("layer")).alias("layers"), F.count(F.lit(1)).cast("int").alias("tables")
    )
    return grouped.filter(F.size("layers") >= 2)


# -- reference SQL (DuckDB dialect) over the raw tables; see ephyslake.plans.load_sql ----------

_TAGS_SQL = dict(zip(ALL_TABLES, TABLE_TAGS))
_KEYS_SQL = " UNION ALL ".join(
    f"SELECT date_of_recording, neuron_number, '{_TAGS_SQL[t]}' AS tbl FROM {PREFIX[t]}_stored" for t in ALL_TABLES
)

NEURON_COVERAGE_SQL = stored_ctes(*ALL_TABLES) + (
    "SELECT date_of_recording, neuron_number, "
    + ", ".join(f"bool_or(tbl = '{t}') AS in_{t}" for t in TABLE_TAGS)
    + f", CAST(count(*) AS INTEGER) AS tables FROM ({_KEYS_SQL}) GROUP BY date_of_recording, neuron_number"
)

NEURON_PROFILE_SQL = stored_ctes(*ALL_TABLES) + (
    "SELECT date_of_recording, neuron_number, coalesce(max(layer_c), max(layer_p), max(layer_i), max(layer_d)) AS layer, "
    "max(firing_modulation) AS firing_modulation, max(psp) AS psp_amplitude_mv, max(rev) AS reversal_potential_mv, "
    "max(ri) AS input_resistance_mohm, max(sub) AS superficial_layer, max(morph) AS morphology, max(ccs) AS cross_corr_peak_standard FROM ("
    "SELECT date_of_recording, neuron_number, layer AS layer_c, NULL AS layer_p, NULL AS layer_i, NULL AS layer_d, firing_modulation, "
    "CAST(NULL AS DECIMAL(6,3)) AS psp, reversal_potential_at_peaktime_mv AS rev, CAST(NULL AS DECIMAL(6,3)) AS ri, "
    "CAST(NULL AS DECIMAL(1,0)) AS sub, NULL AS morph, CAST(NULL AS DECIMAL(6,3)) AS ccs FROM cur_stored UNION ALL "
    "SELECT date_of_recording, neuron_number, NULL, layer, NULL, NULL, NULL, psps_coupled_to_standard_amplitude_mv, NULL, NULL, NULL, NULL, NULL FROM pot_stored UNION ALL "
    "SELECT date_of_recording, neuron_number, NULL, NULL, layer, NULL, NULL, NULL, NULL, input_resistance_mohm, NULL, NULL, NULL FROM intr_stored UNION ALL "
    "SELECT date_of_recording, neuron_number, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, superficial_layer, morphology, NULL FROM hist_stored UNION ALL "
    "SELECT date_of_recording, neuron_number, NULL, NULL, NULL, layer, NULL, NULL, NULL, NULL, NULL, NULL, cross_corr_peak_standard FROM dbl_stored"
    ") GROUP BY date_of_recording, neuron_number"
)

MONTHLY_RECORDING_ACTIVITY_SQL = stored_ctes(*ALL_TABLES) + (
    "SELECT CAST(date_trunc('month', date_of_recording) AS DATE) AS month, "
    "count(DISTINCT (date_of_recording, neuron_number)) AS neurons, "
    + ", ".join(f"count(*) FILTER (WHERE tbl = '{t}') AS {t}" for t in TABLE_TAGS)
    + f" FROM ({_KEYS_SQL}) GROUP BY month"
)

BUSIEST_RECORDING_DAYS_SQL = stored_ctes(*ALL_TABLES) + (
    "SELECT CAST(row_number() OVER (ORDER BY neurons DESC, date_of_recording) AS INTEGER) AS rank, date_of_recording, neurons FROM ("
    f"SELECT date_of_recording, count(DISTINCT neuron_number) AS neurons FROM ({_KEYS_SQL}) GROUP BY date_of_recording "
    "ORDER BY neurons DESC, date_of_recording LIMIT 10)"
)

LAYER_CONFLICTS_SQL = stored_ctes("postsynaptic_potentials", "postsynaptic_currents_and_firing", "intrinsic_properties", "double_patch") + (
    "SELECT date_of_recording, neuron_number, list_sort(list(DISTINCT layer)) AS layers, CAST(count(*) AS INTEGER) AS tables FROM ("
    + " UNION ALL ".join(
        f"SELECT date_of_recording, neuron_number, layer FROM {PREFIX[t]}_stored WHERE layer IS NOT NULL"
        for t in ("postsynaptic_potentials", "postsynaptic_currents_and_firing", "intrinsic_properties", "double_patch")
    )
    + ") GROUP BY date_of_recording, neuron_number HAVING count(DISTINCT layer) >= 2"
)

