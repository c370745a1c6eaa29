"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length. For each group, a query's score so far sets the cosine that a
vector of the group must reach: groups that cannot reach it are skipped, a high cosine narrows the
group to a range of one coordinate, a low one to its longest vectors. Products are then computed
exactly for what is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ephyslake.llm.tables import saved
from ephyslake.session import ship_package

#: Vectors in a group at most, and queries that meet a group in one task.
GROUP_ROWS = 16_384
#: From this cosine on, a coordinate narrows a group better than length does.
STEEP = 0.7
#: Rounding room in the bounds.
SLACK = 1e-9


def _whole(vectors: pd.Series) -> np.ndarray:
    """Matrix of integers: in doubles where their products are exact, else in Python's own integers."""
    rows = np.stack(vectors.to_numpy()).astype("int64")
    return rows.astype("float64") if rows.size == 0 or np.abs(rows.astype("float64")).max() ** 2 * rows.shape[1] < 2**53 else rows.astype(object)


class LengthGroup:
    """Vectors of one group, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors.astype("float64") ** 2).sum(axis=1))
        order = np.lexsort((ids, -lengths))
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.units = self.vectors.astype("float64") / np.maximum(self.lengths, 1e-300)[:, None]
        self.by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def near_on_axis(self, axis: int, low: float, high: float) -> np.ndarray:
        """Rows whose unit vector lies between low and high on one axis."""
        if axis not in self.by_coordinate:
            order = np.argsort(self.units[:, axis], kind="stable")
            self.by_coordinate[axis] = order, self.units[order, axis]
        order, values = self.by_coordinate[axis]
        return order[np.searchsorted(values, low - SLACK) : np.searchsorted(values, high + SLACK, "right")]

    def candidates(self, query: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows that can reach a product of at least ``least`` with the query."""
        if least <= 0 or length == 0:
            return slice(None)
        cosine = least / (length * max(self.lengths[0], 1e-300))
        if cosine > 1 + SLACK:
            return slice(0, 0)
        if cosine < STEEP:
            return slice(0, np.searchsorted(-self.lengths, -(least / length) * (1 - SLACK), "right"))
        unit = query.astype("float64") / length
        axis = int(np.argmax(np.abs(unit)))
        middle, reach = unit[axis] * cosine, np.sqrt(max(0.0, 1 - unit[axis] ** 2) * max(0.0, 1 - cosine**2))
        # A unit vector at this cosine or a higher one stays on the cap around the query.
        low = -1.0 if unit[axis] <= -cosine else middle - reach
        high = 1.0 if unit[axis] >= cosine else middle + reach
        return self.near_on_axis(axis, low, high)

    def search(self, query_id: int, query: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k best vectors, ties to smaller ids, without the query's own."""
        rows = self.candidates(query, float(np.sqrt((query.astype("float64") ** 2).sum())), least)
        ids, scores = self.ids[rows], self.vectors[rows] @ query
        keep = ids != query_id
        ids, scores = ids[keep], scores[keep]
        if len(ids) > k:
            keep = scores >= (np.partition(scores, len(scores) - k)[len(scores) - k] if scores.dtype != object else sorted(scores)[-k])
            ids, scores = ids[keep], scores[keep]
        order = np.lexsort((ids, -scores.astype("float64"))) if scores.dtype != object else np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i])), int)
        return ids[order[:k]], scores[order[:k]]


def scaled_integers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Every component x as floor(scale * x); rows with a null vector, or a null or non-finite component, are left out."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.filter(F.col(column).isNotNull()).filter(~F.exists(column, bad))
    return rows.withColumn(column, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, is_query, k: int, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The k vectors with the largest integer inner product for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` holds whole numbers; ``is_query`` is the condition that marks queries. Queries are
    compared with every other vector of the same number of components; fewer than k are returned
    only where fewer exist. Equal scores go to the smaller id. Rows with a null id take no part.
    """
    ship_package(vectors.sparkSession)
    norm = F.sqrt(F.aggregate(column, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    kind = F.struct(F.size(column).alias("dim"), F.round(4 * F.log2(norm + 1)).cast("int").alias("step"))
    rows = vectors.filter(F.col(key).isNotNull()).select(F.col(key).alias("vec_id"), F.col(column).alias("v"), kind.alias("kind"))
    sizes = rows.groupBy("kind").count().withColumn("parts", F.ceil(F.col("count") / GROUP_ROWS).cast("int"))
    # Groups are numbered from the longest vectors on; their number follows the table, the kinds of length do not.
    numbered = saved(sizes.withColumn("first", F.sum("parts").over(Window.partitionBy("kind.dim").orderBy(F.desc("kind.step"))) - F.col("parts")))
    groups = numbered.groupBy("kind.dim").agg(F.sum("parts").alias("groups"))
    rows = saved(rows.join(F.broadcast(numbered), "kind").select(
        "vec_id", "v", F.size("v").alias("dim"), (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int").alias("grp")
    ))
    queries = (
        rows.filter(is_query("vec_id"))
        .join(F.broadcast(groups), "dim")
        .select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.col("dim").alias("q_dim"), "groups")
    )

    def cell(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, scores = [np.array([], "int64")], [np.array([], "int64")]
        if len(asked) and len(held):
            group = LengthGroup(held["vec_id"].to_numpy("int64"), _whole(held["v"]))
            for query_id, query, least in zip(asked["query_id"], _whole(asked["q"]), asked["least"], strict=True):
                found = group.search(query_id, query, least, k)
                ids.append(found[0])
                scores.append(found[1].astype("int64"))
        asked_ids = np.repeat(asked["query_id"].to_numpy("int64"), [len(x) for x in ids[1:]] or 0)
        return pd.DataFrame({"query_id": asked_ids, "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    def search(asked: DataFrame, held: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
        left = asked.withColumn("block", block).groupBy("q_dim", "q_grp", "block")
        right = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))).groupBy("dim", "grp", "block")
        return left.cogroup(right).applyInPandas(cell, "query_id long, vec_id long, score long")

    blocks = max(1, -(-queries.count() // GROUP_ROWS))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # The group of the longest vectors gives each query a score to beat in all others.
    first = saved(search(queries.withColumns({"q_grp": F.lit(0), "least": F.lit(float("-inf"))}), rows.filter("grp = 0")))
    to_beat = first.withColumn("n", F.row_number().over(best)).filter(F.col("n") == k).select("query_id", F.col("score").cast("double").alias("least"))
    others = (
        queries.filter("groups > 1").join(to_beat, "query_id", "left").fillna(float("-inf"), ["least"])
        .withColumn("q_grp", F.explode(F.expr("sequence(1, cast(groups - 1 as int))")))
    )
    rest = search(others, rows.filter("grp > 0"))
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
