"""Declared layout of the five measurement sheets and their stored tables.

Each sheet is bound to its table by position. A column spec carries the
declared storage type and the rules a cell must meet before it may be stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns every raw sheet table carries before its sheet columns.
DELIVERY_COLUMNS = ("workbook", "sheet_row", "received_at")
# A delivery is one arrival of one workbook sheet.
DELIVERY_KEY = ("workbook", "received_at")
# A neuron is identified by its recording day and its number within the day.
NEURON_KEY = ("date_of_recording", "neuron_number")


@dataclass(frozen=True)
class Column:
    """One sheet column: its name, declared type and storage rules.

    kind is one of date, smallint, decimal, text, boolean. For decimal,
    precision and scale give the declared type; for text, max_length is the
    declared limit (None for unbounded comments).
    """

    name: str
    kind: str
    precision: int = 0
    scale: int = 0
    max_length: int | None = None
    required: bool = False

    @property
    def spark_type(self) -> str:
        if self.kind == "decimal":
            return f"decimal({self.precision},{self.scale})"
        return {"date": "date", "smallint": "smallint", "text": "string", "boolean": "boolean"}[self.kind]


def _date(name="date_of_recording"):
    return Column(name, "date", required=True)


def _small(name):
    return Column(name, "smallint", required=True)


def _measure(name, required=False):
    return Column(name, "decimal", 6, 3, required=required)


def _flag(name):
    return Column(name, "decimal", 1, 0)


def _text(name, limit=None, required=False):
    return Column(name, "text", max_length=limit, required=required)


@dataclass(frozen=True)
class TableSpec:
    """A raw sheet table and the typed table it is loaded into."""

    raw_name: str
    table_name: str
    sheet: str
    columns: tuple[Column, ...]
    derives_firing_label: bool = False
    short_name: str = field(default="")

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def stored_columns(self) -> list[str]:
        names = self.column_names
        return names + ["firing_modulation"] if self.derives_firing_label else names

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        parts = [f"{c.name} {c.spark_type}" for c in self.columns]
        if self.derives_firing_label:
            parts.append("firing_modulation string")
        return ", ".join(parts)


POTENTIALS = TableSpec(
    "potentials_raw",
    "postsynaptic_potentials",
    "PSPs_coupled_to_SWRs",
    (
        _date(),
        _small("neuron_number"),
        _small("slice_number"),
        _text("layer", 11),
        _measure("swrs_incidence"),
        _measure("swrs_uncoupled_amplitude_mv"),
        _measure("swrs_atypical_amplitude_mv"),
        _measure("swrs_standard_amplitude_mv"),
        _measure("psps_swrs_coupled_percentage", required=True),
        _measure("psps_coupled_to_atypical_percentage"),
        _measure("psps_coupled_to_standard_percentage"),
        _measure("psps_coupled_to_atypical_amplitude_mv"),
        _measure("psps_coupled_to_standard_amplitude_mv"),
        _measure("vm_justbefore_psps_coupled_to_atypical_mv"),
        _measure("vm_justbefore_psps_coupled_to_standard_mv"),
        _text("further_comments"),
    ),
    short_name="potentials",
)

CURRENTS = TableSpec(
    "currents_raw",
    "postsynaptic_currents_and_firing",
    "voltage_clamp_data",
    (
        _date(),
        _small("neuron_number"),
        _small("slice_number"),
        _text("layer", 11),
        _measure("psc_peaktime_ms"),
        _measure("reversal_potential_at_peaktime_mv"),
        _flag("increased_firing"),
        _flag("decreased_firing"),
        _text("further_comments"),
    ),
    derives_firing_label=True,
    short_name="currents",
)

INTRINSIC = TableSpec(
    "intrinsic_raw",
    "intrinsic_properties",
    "Intrinsic_properties",
    (
        _date(),
        _small("neuron_number"),
        _small("slice_number"),
        _text("layer", 11),
        _measure("input_resistance_mohm"),
        _measure("sag_amplitude_mv"),
        _measure("half_sag_duration_ms"),
        _measure("max_firing_hz"),
        _measure("spike_threshold_5perc_mv"),
        _measure("spike_threshold_3perc_mv"),
        _measure("spike_peak_mv"),
        _measure("spike_half_width_ms"),
        _text("further_comments"),
    ),
    short_name="intrinsic",
)

HISTOLOGY = TableSpec(
    "histology_raw",
    "histology_superficial_layers",
    "Histology_immuno",
    (
        _date(),
        _small("neuron_number"),
        _small("slice_number"),
        _flag("superficial_layer"),
        _text("spines", 3),
        _text("calbindin_staining", 8),
        _text("reelin_staining", 8),
        _text("morphology", 50),
        _text("comments_on_position"),
        _text("comments_on_staining"),
    ),
    short_name="histology",
)

DOUBLE_PATCH = TableSpec(
    "double_patch_raw",
    "double_patch",
    "Double_patch_resume",
    (
        _date(),
        _small("neuron_number"),
        _measure("pair_number"),
        _text("layer", 11),
        Column("swrs_coupled_inputs", "boolean", required=True),
        Column("used_for_cross_corr", "boolean", required=True),
        _measure("pscs_swrs_coupled_percentage"),
        _measure("pscs_coupled_to_atypical_percentage"),
        _measure("pscs_coupled_to_standard_percentage"),
        _measure("cross_corr_peak_atypical"),
        _measure("cross_corr_peak_standard"),
        _text("further_comments"),
    ),
    short_name="double_patch",
)

ALL_SPECS = (POTENTIALS, CURRENTS, INTRINSIC, HISTOLOGY, DOUBLE_PATCH)
BY_RAW = {s.raw_name: s for s in ALL_SPECS}
BY_TABLE = {s.table_name: s for s in ALL_SPECS}

# The eight intrinsic measures, in alphabetical order of their names.
INTRINSIC_MEASURES = tuple(
    sorted(c.name for c in INTRINSIC.columns if c.kind == "decimal")
)
