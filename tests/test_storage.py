"""Stored tables outlive their session, survive a stop inside a load, and are looked up by recording year."""

import os
import subprocess
import sys

import pytest

from ephyslake.plans.loads import load_sheet, stored_before
from ephyslake.sources.raw import read_raw
from ephyslake.specs import HISTOLOGY
from ephyslake.warehouse import Warehouse, deliveries_name

LATER = """
import sys
from ephyslake.session import build_session, shared_dir
from ephyslake.specs import HISTOLOGY
from ephyslake.warehouse import Warehouse

spark = build_session("local[2]")
assert shared_dir(spark)
warehouse = Warehouse(spark, sys.argv[1], "lab")
warehouse.create_stored_tables(HISTOLOGY)
print("rows", spark.sql("SELECT count(*) FROM lab.histology_superficial_layers").first()[0], warehouse.deliveries(HISTOLOGY).count())
"""


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw(spark, os.path.join(data_root, "sf0.001"), HISTOLOGY)


def test_a_later_application_finds_the_tables(spark, raw, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    decisions = load_sheet(wh, HISTOLOGY, raw).count()
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", LATER, wh.root], cwd=package, capture_output=True, text=True, timeout=300, check=True).stdout
    assert f"rows {wh.stored(HISTOLOGY).count()} {decisions}" in out


class Stopping(Warehouse):
    """Stops before a load's last write."""

    def write_batch(self, name, batch, rows, by_year=False):
        if name == deliveries_name(HISTOLOGY):
            raise KeyboardInterrupt
        super().write_batch(name, batch, rows, by_year)


def test_a_stopped_load_is_replaced_by_the_next(spark, raw, scratch):
    content = lambda wh: [sorted(map(tuple, table(HISTOLOGY).collect()), key=repr) for table in (wh.stored, wh.quarantine, wh.deliveries)]
    stopped, whole = Stopping(spark, os.path.join(scratch, "stopped")), Warehouse(spark, os.path.join(scratch, "whole"))
    with pytest.raises(KeyboardInterrupt):
        load_sheet(stopped, HISTOLOGY, raw)
    assert stopped.deliveries(HISTOLOGY).isEmpty()
    again = Warehouse(spark, stopped.root)
    load_sheet(again, HISTOLOGY, raw)
    load_sheet(whole, HISTOLOGY, raw)
    assert content(again) == content(whole) and len(content(whole)[0]) > 100
    # Stored keys are looked up in the years and between the dates of the batch only.
    keys = spark.sql("SELECT DATE'2014-03-05' AS key_date, 1L AS key_neuron")
    plan = stored_before(whole, HISTOLOGY, "1", keys)._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :]
    assert "recording_year" in filters.split("PushedFilters")[0] and "2014" in filters.split("PushedFilters")[0]
    assert "GreaterThanOrEqual(date_of_recording,2014-03-05)" in filters
