"""Hard negatives: rows of other labels that are nearly as close to an anchor as its own kind.

Both searches are threshold joins after the L2AP scheme. A block of vectors is indexed by groups of
dimensions, strongest first. What is left of a vector from some dimension on can only add the product of
the two remaining lengths to a score, so the index omits a vector's last dimensions where that is below
the threshold, and a candidate is dropped as soon as its score so far cannot reach it any more. The
threshold starts high and is lowered until every window holds enough rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ephyslake.llm.tables import saved
from ephyslake.llm.vectors import _whole
from ephyslake.session import ship_package

#: Vectors in a block at most, on average, and anchors that meet a block in one task.
BLOCK_ROWS = 8192
#: Dimensions whose products are added between two looks at the bounds.
STEP = 8
#: Rounding room in the bounds.
SLACK = 1e-9


class SuffixIndex:
    """Vectors by groups of dimensions, with the length of what is left of each vector from every group on."""

    def __init__(self, vectors: np.ndarray):
        squares = vectors.astype("float64") ** 2
        self.order = np.argsort(-squares.sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        starts = np.arange(0, max(1, vectors.shape[1]), STEP)
        self.left = np.sqrt(np.stack([squares[:, self.order[start:]].sum(axis=1) for start in starts]))
        self.steps = [slice(start, start + STEP) for start in starts]
        self.lists = [np.ascontiguousarray(self.vectors[:, step]) for step in self.steps]

    def reaching(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and exact products of all vectors whose product with the query is at least ``least``."""
        query = query[self.order]
        squares = query.astype("float64") ** 2
        left = [np.sqrt(squares[step.start :].sum()) for step in self.steps]
        room = SLACK * (1 + left[0] * self.left[0].max(initial=0))
        alive, scores, checked = np.arange(len(self.vectors)), np.zeros(len(self.vectors)), []
        for step, postings, ours, theirs in zip(self.steps, self.lists, left, self.left, strict=True):
            more = scores + ours * theirs[alive] >= least - room
            alive, scores = alive[more], scores[more]
            # The index holds a vector's dimensions from here on only if they could reach the threshold by themselves.
            held = left[0] * theirs[alive] >= least - room
            checked.append(alive[~held])
            alive, scores = alive[held], scores[held]
            if not len(alive):
                break
            scores = scores + (postings[alive] @ query[step]).astype("float64")
        rows = np.sort(np.concatenate([*checked, alive]))
        products = self.vectors[rows] @ query
        found = products >= least
        return rows[found], products[found]

    def lowered(self, query: np.ndarray, thresholds: list[float], enough: Callable[[float, np.ndarray, np.ndarray], bool]) -> tuple[np.ndarray, np.ndarray]:
        """What reaches the first of the falling thresholds at which there is enough, or else the last one."""
        for least in thresholds:
            rows, products = self.reaching(query, least)
            if enough(least, rows, products):
                break
        return rows, products


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores.astype("float64")))[:k] if scores.dtype != object else np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k], int)


def _met(asked: DataFrame, held: DataFrame, sizes: DataFrame, kind: list[str]):
    """Every asked row with every held row of its kind, in blocks: sizes has the number of blocks of both sides for each kind."""
    number = lambda of, count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias(of)
    place = lambda id_, count, of: F.pmod(F.xxhash64(id_), F.col(count)).alias(of)
    # New names for the same columns, as both sides may come from one table.
    renamed = [F.col(name).alias(name) for name in asked.columns]
    left = asked.join(sizes, kind).select(*renamed, place("anchor_id", "asked_blocks", "asked_block"), number("held_block", "held_blocks"))
    right = held.join(sizes, kind).select(*held.columns, place("vec_id", "held_blocks", "held_block"), number("asked_block", "asked_blocks"))
    cell = [*kind, "asked_block", "held_block"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell))


def hard_negatives(
    vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    key: str = "vec_id", column: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score a little less.

    ``vectors`` holds whole numbers, and scores are their inner products; higher ones come first, ties by
    smaller key. An anchor's ``positives`` are its first other rows with its label. For each of them,
    the first ``negatives`` of the rows with other labels are returned whose score is between ``low``
    and ``high`` percent of the positive one: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Rows with a null key, label or vector take no part; of rows that
    share a key, the least by label and vector counts; vectors only meet others of as many components.
    """
    ship_package(vectors.sparkSession)
    whole = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(column).isNotNull())
    one = whole.groupBy(F.col(key).alias("vec_id")).agg(F.min(F.struct(F.col(label).alias("label"), F.col(column).alias("v"))).alias("row"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = saved(one.select("vec_id", "row.label", "row.v").withColumns({"dim": F.size("v"), "norm": norm, "anchor": is_anchor(F.col("vec_id"))}))
    anchors = rows.filter("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "dim", "norm", F.col("v").alias("q"))
    blocks = lambda count: F.ceil(count / F.lit(BLOCK_ROWS)).cast("long")
    asked_blocks = blocks(F.count(F.when(F.col("anchor"), 1))).alias("asked_blocks")

    def near(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The first rows of the anchors' own label in a block."""
        found = [(np.zeros(0, "i8"),) * 3]
        if len(asked) and len(held):
            ids, index = held["vec_id"].to_numpy("i8"), SuffixIndex(_whole(held["v"]))
            longest = index.left[0].max()
            for anchor, query, length in zip(asked["anchor_id"], _whole(asked["q"]), asked["norm"], strict=True):
                # One more than needed, as the anchor itself can be among them.
                at, scores = index.lowered(query, [share * length * longest for share in (0.8, 0.5)] + [-np.inf], lambda least, rows, _: len(rows) > positives)
                at, scores = at[ids[at] != anchor], scores[ids[at] != anchor]
                best = _first(ids[at], scores, positives)
                found.append((np.full(len(best), anchor), ids[at[best]], scores[best].astype("i8")))
        return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    own = rows.groupBy("label", "dim").agg(asked_blocks, blocks(F.count("*")).alias("held_blocks")).filter("asked_blocks > 0")
    nearest = _met(anchors, rows.select("vec_id", "label", "dim", "v"), own, ["label", "dim"]).applyInPandas(near, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = nearest.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives).filter("positive_score >= 0")
    windows = saved(chosen.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")))

    def below(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The first rows of other labels in every window of the anchors, in a block."""
        found = [(np.zeros(0, "i8"),) * 5]
        if len(asked) and len(held):
            ids, labels, index = held["vec_id"].to_numpy("i8"), held["label"].to_numpy(), SuffixIndex(_whole(held["v"]))
            for anchor, label_, query, of, scores_of in zip(asked["anchor_id"], asked["label"], _whole(asked["q"]), asked["positive_ids"], asked["positive_scores"], strict=True):
                ranges = [(-(-low * int(score) // 100), high * int(score) // 100) for score in scores_of]
                lowest, top = min(bottom for bottom, _ in ranges), min(top for _, top in ranges)

                def full(least: float, rows: np.ndarray, products: np.ndarray) -> bool:
                    others = products[labels[rows] != label_]
                    return all(least <= bottom or np.count_nonzero((others >= bottom) & (others <= end)) >= negatives for bottom, end in ranges)

                at, scores = index.lowered(query, [lowest + share * (top - lowest) for share in (0.8, 0.4) if top > lowest] + [lowest], full)
                at, scores = at[labels[at] != label_], scores[labels[at] != label_]
                for positive, positive_score, (bottom, end) in zip(of, scores_of, ranges, strict=True):
                    inside = np.flatnonzero((scores >= bottom) & (scores <= end))
                    best = inside[_first(ids[at[inside]], scores[inside], negatives)]
                    found.append((np.full(len(best), anchor), np.full(len(best), positive), ids[at[best]], np.full(len(best), positive_score), scores[best].astype("i8")))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    # Vectors of like length form a kind, so that an anchor isn't even sent to those too short for its windows.
    rows = rows.withColumn("size", F.round(4 * F.log2(F.col("norm") + 1)).cast("int"))
    kinds = rows.groupBy("dim", "size").agg(blocks(F.count("*")).alias("held_blocks"), F.max("norm").alias("longest"))
    kinds = kinds.join(rows.groupBy("dim").agg(asked_blocks), "dim").filter("asked_blocks > 0")
    needed = F.array_min("positive_scores") * F.lit(low / 100)
    reached = anchors.join(windows, "anchor_id").join(kinds.select("dim", "size", "longest"), "dim").filter(F.col("norm") * F.col("longest") * (1 + SLACK) >= needed)
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    candidates = _met(reached.drop("norm", "longest"), rows.select("vec_id", "label", "dim", "size", "v"), kinds, ["dim", "size"]).applyInPandas(below, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
