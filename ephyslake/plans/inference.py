"""Resampling inference: bootstrap intervals and permutation tests.

Both run as distributed jobs. Resampling work happens inside tasks with
numpy over Arrow batches; only per-replicate sums (a few numbers per
replicate and task) are shuffled, never the rows themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ephyslake.functions.stats import exact_mean, moments
from ephyslake.operators.summary import null_safe_join
from ephyslake.session import ship_package

REV = "reversal_potential_at_peaktime_mv"


def bootstrap_mean_ci(currents: DataFrame, replicates: int = 200, level: float = 0.95, seed: int = 11) -> DataFrame:
    """Poisson-bootstrap confidence interval of the mean reversal potential per layer.

    Each neuron enters each replicate with a Poisson(1) weight, drawn from a
    generator keyed by the replicate and the neuron's key, so the result does
    not depend on partitioning. Tasks emit one (layer, replicate, weight sum,
    weighted sum) row per replicate and layer they saw.
    """
    ship_package(currents.sparkSession)
    rows = currents.filter(F.col(REV).isNotNull()).select(
        "layer",
        F.xxhash64("date_of_recording", "neuron_number").alias("h"),
        F.col(REV).cast("double").alias("v"),
    )
    out_schema = "layer string, b int, w double, wx double"

    def resample(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for layer, g in pdf.groupby("layer", dropna=False):
                h = g["h"].to_numpy(dtype=np.int64).astype(np.uint64)
                v = g["v"].to_numpy()
                w_sum = np.zeros(replicates)
                wx_sum = np.zeros(replicates)
                for b in range(replicates):
                    u = _uniform(h, seed, b)
                    w = _poisson1(u)
                    w_sum[b] = w.sum()
                    wx_sum[b] = (w * v).sum()
                yield pd.DataFrame(
                    {"layer": [None if pd.isna(layer) else layer] * replicates, "b": np.arange(replicates, dtype=np.int32), "w": w_sum, "wx": wx_sum}
                )

    reps = (
        rows.mapInPandas(resample, out_schema)
        .groupBy("layer", "b")
        .agg(F.sum("w").alias("w"), F.sum("wx").alias("wx"))
        .withColumn("m", F.try_divide(F.col("wx"), F.col("w")))
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = reps.groupBy("layer").agg(
        F.percentile("m", lo).alias("ci_low"), F.percentile("m", hi).alias("ci_high"), F.count(F.lit(1)).cast("int").alias("replicates")
    )
    point = rows.withColumn("vd", F.col("v").cast("decimal(6,3)")).groupBy("layer").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), *moments("vd", "m")
    ).select("layer", "n", exact_mean("m").alias("mean_rev_pot"))
    return null_safe_join(point, ci, ["layer"]).select("layer", "n", "mean_rev_pot", "ci_low", "ci_high", "replicates")


def _uniform(h: np.ndarray, seed: int, b: int) -> np.ndarray:
    """Uniform numbers in (0, 1) from 64-bit keys, a seed and a replicate number (splitmix64)."""
    x = h ^ np.uint64((seed * 0x9E3779B97F4A7C15 + b * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF)
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _poisson1(u: np.ndarray) -> np.ndarray:
    """Poisson(1) draws by inverting the cumulative distribution."""
    out = np.zeros(u.shape, dtype=np.float64)
    p = math.exp(-1.0)
    cdf = p
    k = 0
    remaining = u > cdf
    while remaining.any() and k < 30:
        k += 1
        p = p / k
        cdf += p
        out[remaining] = k
        remaining = u > cdf
    return out


def permutation_test_layer(
    spark: SparkSession,
    intrinsic: DataFrame,
    value: str = "input_resistance_mohm",
    tolerance: float = 0.01,
    first_round: int = 1000,
    block_rows: int = 250_000,
    seed: int = 5,
) -> DataFrame:
    """Two-sided permutation p-value for |mean_deep - mean_superficial| of a measure.

    A random relabeling with fixed group sizes is a random subset of n_deep
    neurons. It is drawn block by block: neurons are hashed into blocks of
    bounded size; how many of the subset fall in each block follows a
    multivariate hypergeometric law, drawn down a binary tree of blocks so
    that every block derives its own count from shared seeded draws without
    any coordinator; each block then sums a random subset of that size of its
    own values. Only (replicate, block sum) rows leave the tasks.

    Rounds of relabelings are added until the p-value is known to within
    `tolerance` (3.3 standard errors), starting from `first_round`.
    """
    rows = intrinsic.filter(F.col("layer").isin("deep", "superficial") & F.col(value).isNotNull()).select(
        (F.col("layer") == "deep").alias("deep"), F.col(value).cast("double").alias("v"), F.xxhash64("date_of_recording", "neuron_number").alias("h")
    )
    totals = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("deep"), 1)).alias("nd"),
        F.sum(F.when(F.col("deep"), F.col("v"))).alias("sd"),
        F.sum("v").alias("s"),
    ).first()
    n, nd = int(totals["n"]), int(totals["nd"])
    ns = n - nd
    schema = T.StructType(
        [T.StructField("observed", T.DoubleType()), T.StructField("p_value", T.DoubleType()), T.StructField("permutations", T.LongType())]
    )
    if nd == 0 or ns == 0:
        return spark.createDataFrame([(None, None, 0)], schema)
    total = float(totals["s"])
    observed = abs(totals["sd"] / nd - (total - totals["sd"]) / ns)
    blocks = max(1, math.ceil(n / block_rows))
    blocked = rows.withColumn("blk", F.pmod(F.col("h"), F.lit(blocks)).cast("int")).checkpoint()
    sizes_rows = blocked.groupBy("blk").agg(F.count(F.lit(1)).alias("m")).collect()
    sizes = np.zeros(blocks, dtype=np.int64)
    for r in sizes_rows:
        sizes[r["blk"]] = r["m"]
    prefix = np.concatenate([[0], np.cumsum(sizes)])

    def block_counts(blk: int, draws: int, offset: int) -> np.ndarray:
        lo, hi = 0, blocks
        need = np.full(draws, nd, dtype=np.int64)
        while hi - lo > 1:
            mid = (lo + hi) // 2
            left, right = prefix[mid] - prefix[lo], prefix[hi] - prefix[mid]
            rng = np.random.default_rng([seed, lo, hi, offset])
            if left == 0 or right == 0:
                take = need if right == 0 else np.zeros(draws, dtype=np.int64)
            else:
                take = rng.hypergeometric(left, right, need)
            if blk < mid:
                need, hi = take, mid
            else:
                need, lo = need - take, mid
        return need

    def run_round(draws: int, offset: int) -> int:
        def sums(batches):
            frames = list(batches)
            if not frames:
                return
            pdf = pd.concat(frames)
            for blk, g in pdf.groupby("blk"):
                v = g["v"].to_numpy()
                counts = block_counts(int(blk), draws, offset)
                rng = np.random.default_rng([seed, int(blk), offset, 1])
                out = np.empty(draws)
                for b in range(draws):
                    k = int(counts[b])
                    out[b] = v[rng.choice(v.size, size=k, replace=False)].sum() if k else 0.0
                yield pd.DataFrame({"b": np.arange(draws, dtype=np.int64), "s": out})

        per = (
            blocked.repartition(blocks, "blk")
            .mapInPandas(sums, "b long, s double")
            .groupBy("b")
            .agg(F.sum("s").alias("sd"))
        )
        stat = F.abs(F.col("sd") / nd - (F.lit(total) - F.col("sd")) / ns)
        # Equal statistics count as extreme; a relative slack absorbs rounding of the sums.
        return per.filter(stat >= observed * (1 - 1e-12)).count()

    done, hits, offset = 0, 0, 0
    draws = first_round
    while True:
        hits += run_round(draws, offset)
        done += draws
        offset += 1
        p = hits / done
        needed = math.ceil(max(p * (1 - p), 1.0 / done) * (3.3 / tolerance) ** 2)
        if done >= needed:
            break
        draws = needed - done
    return spark.createDataFrame([(float(observed), float(p), int(done))], schema)
