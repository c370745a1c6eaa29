"""Laws of the models: k-means fixed point, PCA basis, classifier held-out accuracy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ephyslake.plans import models as M
from ephyslake.plans.loads import stored_table
from ephyslake.specs import HISTOLOGY, INTRINSIC


@pytest.fixture(scope="module")
def intrinsic(spark, data_root):
    return stored_table(spark, os.path.join(data_root, "sf0.01"), INTRINSIC)


def test_kmeans_is_a_fixed_point(spark, intrinsic):
    clusters = M.kmeans_clusters(intrinsic)
    z = M.standardize(M.complete_rows(intrinsic)).join(clusters, ["date_of_recording", "neuron_number"]).toPandas()
    feats = [f"z_{m}" for m in M.MEASURES]
    x = z[feats].to_numpy()
    labels = z["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centers = np.stack([x[labels == j].mean(axis=0) for j in range(4)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_kmeans_rounds_do_not_store_rows(spark, intrinsic, monkeypatch):
    stored = []
    monkeypatch.setattr(type(intrinsic), "checkpoint", lambda rows, *args: stored.append(rows) or rows)
    assert M.kmeans_clusters(intrinsic).count() == M.complete_rows(intrinsic).count() and not stored


def test_nearest_center_with_ties(spark):
    z = spark.createDataFrame([(x,) for x in (0.0, 0.4, 0.5, 0.6, 1.5, 9.0)], "z double").select(*[F.col("z").alias(f"z_{m}") for m in M.MEASURES])
    centers = [[1.0] * 8, [0.0] * 8, [2.0] * 8]
    assert [r[0] for r in z.select(M._assign(centers)).collect()] == [1, 1, 0, 0, 0, 2]


def test_pca_is_an_orthonormal_eigenbasis(spark, intrinsic):
    rows = M.intrinsic_pca(spark, intrinsic).orderBy("component").collect()
    v = np.array([r.loadings for r in rows])
    assert np.allclose(v @ v.T, np.eye(8), atol=1e-9)
    assert sum(r.variance for r in rows) == pytest.approx(8.0)
    assert all(rows[i].variance >= rows[i + 1].variance for i in range(7))
    for r in rows:
        assert r.loadings[int(np.argmax(np.abs(r.loadings)))] > 0


def _cv_accuracy(train, fit_predict, folds=5):
    data = train.withColumn("fold", F.pmod(F.xxhash64("date_of_recording", "neuron_number"), F.lit(folds)))
    correct = total = 0
    for k in range(folds):
        scored = fit_predict(data.filter(F.col("fold") != k), data.filter(F.col("fold") == k))
        agg = scored.agg(F.sum(F.col("hit").cast("int")), F.count(F.lit(1))).first()
        correct += agg[0] or 0
        total += agg[1]
    return correct / total


def test_layer_classifier_beats_majority(spark, intrinsic):
    rows = M.complete_rows(intrinsic).filter(F.col("layer").isin("deep", "superficial"))
    share = rows.filter(F.col("layer") == "deep").count() / rows.count()
    majority = max(share, 1 - share)

    def fit_predict(train, test):
        keys = test.select("date_of_recording", "neuron_number", "layer")
        pred = M.layer_classifier(intrinsic.join(train.select("date_of_recording", "neuron_number"), ["date_of_recording", "neuron_number"], "left_semi").unionByName(
            intrinsic.join(test.select("date_of_recording", "neuron_number"), ["date_of_recording", "neuron_number"], "left_semi").withColumn("layer", F.lit(None).cast("string"))
        ))
        return keys.join(pred, ["date_of_recording", "neuron_number"]).withColumn("hit", F.col("predicted_layer") == F.col("layer"))

    assert _cv_accuracy(rows, fit_predict) >= majority + 0.05


def test_sublayer_classifier_beats_majority(spark, data_root):
    histology = stored_table(spark, os.path.join(data_root, "sf0.01"), HISTOLOGY)
    labelled = histology.filter(F.col("superficial_layer").isin(2, 3))
    share = labelled.filter(F.col("superficial_layer") == 2).count() / labelled.count()
    majority = max(share, 1 - share)

    def fit_predict(train, test):
        blanked = test.withColumn("superficial_layer", F.lit(None).cast("decimal(1,0)"))
        pred = M.sublayer_classifier(train.unionByName(blanked.select(*train.columns)))
        return test.join(pred, ["date_of_recording", "neuron_number"]).withColumn("hit", F.col("predicted_sublayer") == F.col("superficial_layer"))

    assert _cv_accuracy(labelled, fit_predict) >= majority + 0.05
