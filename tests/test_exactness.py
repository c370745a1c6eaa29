"""Results that rounding or a constant value could spoil."""

import datetime as dt

from pyspark.sql import functions as F

from ephyslake.functions.stats import exact_share
from ephyslake.plans.statistics import correlation
from ephyslake.sources import xlsx


def test_share_of_a_large_group_rounds_once(spark):
    rows = spark.createDataFrame([(999_499, 2_000_999), (1, 2000), (0, 7), (7, 7), (0, 0)], "a long, b long")
    assert [str(r[0]) for r in rows.select(exact_share("a", "b")).collect()] == ["0.499", "0.001", "0.000", "1.000", "None"]


def test_correlation_with_a_constant_is_null(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.0), (None, 1.0, 9.0)], "a double, b double, c double")
    found = rows.select(correlation("a", "b"), correlation("a", "c"), correlation("c", "a")).first()
    assert found[0] is None and abs(found[1] - 1) < 1e-12 and abs(found[2] - 1) < 1e-12
    assert rows.limit(1).select(correlation("a", "c")).first()[0] is None
    assert rows.filter(F.lit(False)).select(correlation("a", "c")).first()[0] is None


def test_time_of_day_is_written_in_full():
    cell = xlsx._cell("A1", dt.datetime(2021, 3, 4, 7, 43, 54))
    serial = float(cell.split("<v>")[1].split("<")[0])
    assert dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(serial * 86400)) == dt.datetime(2021, 3, 4, 7, 43, 54)


def test_trend_equals_a_fitted_line(spark, data_root):
    import os

    import numpy as np

    from ephyslake import jobs

    folder = os.path.join(data_root, "sf0.001")
    points = jobs.scatter_series(spark, folder).toPandas()
    found = {row["firing_modulation"]: row for row in jobs.response_trend_by_modulation(spark, folder).collect()}
    assert set(found) == set(points["hue"])
    for label, own in points.groupby("hue"):
        x, y = own["x"].astype(float).to_numpy(), own["y"].astype(float).to_numpy()
        (slope, intercept), spread = np.polyfit(x, y, 1, cov=True) if len(x) > 3 else (np.polyfit(x, y, 1), None)
        assert abs(found[label]["slope"] - slope) < 1e-9 and abs(found[label]["intercept"] - intercept) < 1e-7
        if spread is not None:
            assert abs(found[label]["slope_se"] - spread[0, 0] ** 0.5) < 1e-9
