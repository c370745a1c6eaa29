"""Electrophysiological typing and layer models on the intrinsic properties.

Training runs on Spark ML; only model parameters (a few dozen numbers:
means, deviations, centers, an 8 x 8 correlation matrix) ever reach the
driver, never rows.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ephyslake.operators.summary import NEURON_KEY
from ephyslake.plans.statistics import correlation
from ephyslake.specs import INTRINSIC_MEASURES

MEASURES = list(INTRINSIC_MEASURES)


def complete_rows(intrinsic: DataFrame) -> DataFrame:
    """Rows with all eight measures present, measures as doubles."""
    cond = None
    for m in MEASURES:
        c = F.col(m).isNotNull()
        cond = c if cond is None else cond & c
    return intrinsic.filter(cond).select(*NEURON_KEY, "layer", *[F.col(m).cast("double").alias(m) for m in MEASURES])


def standardize(rows: DataFrame) -> DataFrame:
    """(value - mean) / sample deviation per measure, over the given rows; a zero deviation gives 0."""
    stats = rows.agg(*[F.avg(m).alias(f"mu_{m}") for m in MEASURES], *[F.stddev_samp(m).alias(f"sd_{m}") for m in MEASURES]).first()
    cols = []
    for m in MEASURES:
        mu, sd = stats[f"mu_{m}"], stats[f"sd_{m}"]
        scale = sd if sd else 1.0
        cols.append(((F.col(m) - F.lit(mu)) / F.lit(scale)).alias(f"z_{m}"))
    return rows.select(*NEURON_KEY, "layer", *cols)


def _assign(centers: list[list[float]]) -> F.Column:
    """Index of the nearest center, ties to the lower index."""
    away = lambda center: [F.col(f"z_{m}") - F.lit(float(v)) for m, v in zip(MEASURES, center)]
    distances = [F.struct(sum(d * d for d in away(center)).alias("distance"), F.lit(j).alias("cluster")) for j, center in enumerate(centers)]
    return F.array_min(F.array(*distances))["cluster"]


def kmeans_clusters(intrinsic: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster standardized neurons into k types.

    Spark ML's k-means|| gives the start; Lloyd rounds then continue until no
    neuron changes cluster, so every neuron ends in the cluster whose center
    (the mean of its members) is nearest. A round is one pass over the cached
    measures: a neuron's cluster follows from the centers, so it is never stored.
    """
    z = standardize(complete_rows(intrinsic))
    feats = [f"z_{m}" for m in MEASURES]
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=100, tol=0.0).fit(vec)
    before, centers = None, [list(map(float, c)) for c in model.clusterCenters()]
    points = z.select(*feats).persist(StorageLevel.MEMORY_AND_DISK)
    while True:
        moved = F.lit(True) if before is None else _assign(before) != _assign(centers)
        placed = points.select(*feats, _assign(centers).alias("cluster"), moved.alias("moved"))
        rows = placed.groupBy("cluster").agg(F.count(F.when(F.col("moved"), 1)).alias("moved"), *[F.avg(f).alias(f) for f in feats]).collect()
        if not any(r["moved"] for r in rows):
            break
        found = {r["cluster"]: [r[f] for f in feats] for r in rows}
        for j in range(k):
            if j not in found:
                # An empty cluster restarts at the neuron farthest from the overall mean.
                far = points.withColumn("d", sum(F.col(f) * F.col(f) for f in feats)).orderBy(F.desc("d")).first()
                found[j] = [far[f] for f in feats]
        before, centers = centers, [found[j] for j in range(k)]
    points.unpersist()
    return z.select(*NEURON_KEY, _assign(centers).alias("cluster"))


def intrinsic_pca(spark: SparkSession, intrinsic: DataFrame) -> DataFrame:
    """Principal components of the standardized measures (eigen-decomposition of the correlation matrix)."""
    rows = complete_rows(intrinsic)
    pairs = [(i, j) for i in range(len(MEASURES)) for j in range(i + 1, len(MEASURES))]
    r = rows.agg(*[correlation(MEASURES[i], MEASURES[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    p = len(MEASURES)
    mat = np.eye(p)
    for i, j in pairs:
        v = r[f"c{i}_{j}"]
        mat[i, j] = mat[j, i] = 0.0 if v is None or np.isnan(v) else v
    values, vectors = np.linalg.eigh(mat)
    order = np.argsort(values)[::-1]
    out = []
    for rank, idx in enumerate(order, start=1):
        vec = vectors[:, idx]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        out.append((rank, float(values[idx]), float(values[idx]) / p, [float(x) for x in vec]))
    schema = T.StructType(
        [
            T.StructField("component", T.IntegerType()),
            T.StructField("variance", T.DoubleType()),
            T.StructField("share", T.DoubleType()),
            T.StructField("loadings", T.ArrayType(T.DoubleType())),
        ]
    )
    return spark.createDataFrame(out, schema)


def layer_classifier(intrinsic: DataFrame) -> DataFrame:
    """Probability that a neuron is deep, from its standardized intrinsic properties."""
    z = standardize(complete_rows(intrinsic))
    feats = [f"z_{m}" for m in MEASURES]
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(z)
    train = data.filter(F.col("layer").isin("deep", "superficial")).withColumn(
        "label", (F.col("layer") == "deep").cast("double")
    )
    model = LogisticRegression(maxIter=100, regParam=0.0).fit(train)
    scored = model.transform(data).withColumn("probability_deep", vector_to_array("probability")[1])
    return scored.select(
        *NEURON_KEY,
        "probability_deep",
        F.when(F.col("probability_deep") >= 0.5, F.lit("deep")).otherwise(F.lit("superficial")).alias("predicted_layer"),
    )


HISTOLOGY_FEATURES = ["spines", "calbindin_staining", "reelin_staining", "morphology"]
NULL_TOKEN = "∅"


def _sublayer_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"t_{c}", outputCol=f"i_{c}", handleInvalid="keep") for c in HISTOLOGY_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"i_{c}" for c in HISTOLOGY_FEATURES], outputCols=[f"o_{c}" for c in HISTOLOGY_FEATURES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"o_{c}" for c in HISTOLOGY_FEATURES], outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def histology_features(histology: DataFrame) -> DataFrame:
    """Label texts as categorical features, null being its own value."""
    return histology.select(
        *NEURON_KEY,
        "superficial_layer",
        *[F.coalesce(F.col(c), F.lit(NULL_TOKEN)).alias(f"t_{c}") for c in HISTOLOGY_FEATURES],
    )


def sublayer_training_rows(histology: DataFrame) -> DataFrame:
    return histology_features(histology).filter(F.col("superficial_layer").isin(2, 3)).withColumn(
        "label", (F.col("superficial_layer") == 2).cast("double")
    )


def sublayer_classifier(histology: DataFrame) -> DataFrame:
    """Fill in the sublayer where histology left it blank, from staining, spine and morphology labels."""
    model = _sublayer_pipeline().fit(sublayer_training_rows(histology))
    blank = histology_features(histology).filter(F.col("superficial_layer").isNull())
    scored = model.transform(blank).withColumn("probability_layer2", vector_to_array("probability")[1])
    return scored.select(
        *NEURON_KEY,
        "probability_layer2",
        F.when(F.col("probability_layer2") >= 0.5, F.lit(2)).otherwise(F.lit(3)).cast("decimal(1,0)").alias("predicted_sublayer"),
    )
