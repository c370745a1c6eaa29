"""Published tables come back exactly, and the dictionary describes them."""

import csv
import glob
import os

from ephyslake import jobs
from ephyslake.plans.loads import session_warehouse
from ephyslake.sources.dataset import latest_release, publish, read_published
from ephyslake.specs import ALL_SPECS

# Texts made up to be hard on a text format.
TEXTS = [None, "", " ", '"', '""', "a,b", "line\nbreak", "line\r\nbreak", "\r", "\n", " outer ", "\\", '\\"', "#note", "NULL", "é \U0001f9e0", "'", "\t", 'say "yes", twice']


def test_odd_texts_come_back(spark, scratch):
    rows = spark.createDataFrame([(i, text, text) for i, text in enumerate(TEXTS)], "id int, first string, last string").coalesce(1)
    for _ in range(2):  # A second run takes the first one's place.
        described = {r.column_name: r for r in publish({"texts": rows}, scratch).collect()}
        assert read_published(spark, scratch, "texts", rows.schema).orderBy("id").collect() == rows.orderBy("id").collect()
    assert tuple(described["id"])[3:] == ("int", len(TEXTS), len(TEXTS), "0", str(len(TEXTS) - 1))
    assert tuple(described["last"])[3:] == ("string", len(TEXTS) - 1, len(TEXTS) - 1, None, None)
    # Other programs read the same texts, but for null, which most of them take for empty text.
    (file,) = glob.glob(f"{latest_release(spark, scratch).removeprefix('file:')}/texts/*.csv")
    with open(file, encoding="utf-8", newline="") as opened:
        assert [row[1] for row in csv.reader(opened)] == ["first", *(text or "" for text in TEXTS)]


def test_stored_tables_come_back(spark, data_root):
    folder = os.path.join(data_root, "odd")
    described = jobs.publish_dataset(spark, folder).collect()
    wh = session_warehouse(spark, folder)
    for spec in ALL_SPECS:
        stored = wh.stored(spec)
        rows = stored.collect()
        again = read_published(spark, os.path.join(wh.root, "exports", "dataset"), spec.table_name, stored.schema)
        assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))
        found = sorted((r for r in described if r.table_name == spec.table_name), key=lambda r: r.position)
        assert [(r.position, r.column_name, r.type) for r in found] == [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(stored.schema, 1)]
        for r in found:
            values = [row[r.column_name] for row in rows if row[r.column_name] is not None]
            assert (r.filled, r.different_values) == (len(values), len(set(values)))
            plain = not values or isinstance(values[0], (str, bool))
            assert (r.smallest, r.largest) == ((None, None) if plain else (str(min(values)), str(max(values))))
