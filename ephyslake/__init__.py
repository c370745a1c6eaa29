"""ephyslake: Spark jobs for per-neuron electrophysiology and histology tables.

Raw lab workbook sheets are typed, checked and loaded into keyed tables; the
analyses then summarise, join and model the stored neurons. Everything runs as
DataFrame plans so that the same code serves a laptop and a large cluster.
"""

__version__ = "0.1.0"
