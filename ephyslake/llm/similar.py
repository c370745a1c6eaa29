"""Exact join of documents whose sets of word n-grams have a Jaccard similarity of a given percentage.

The Jaccard distance is a metric, but most documents share nothing and lie at distance 1 from any
pivot. So documents are first brought together by slices: the n-grams are dealt to so many slices,
by hash, that two similar documents must agree on a whole slice. In each region so formed, one
document is the pivot, and the others are compared with it. Those similar to it are connected and
need no comparison with each other. For the rest, the triangle inequality leaves a window: only
documents at nearly the same distance from the pivot can be similar. Regions are therefore cut into
rings around the pivot, and each ring is compared with those that its window reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ephyslake.llm.components import connected
from ephyslake.llm.shingles import mix, portions, shingle_sets
from ephyslake.llm.tables import likely_needed, stored
from ephyslake.session import ship_package

#: Largest size of a set over the smallest in one class of sizes.
CLASS_RATIO = 1.5
#: Documents around a pivot that are compared in one task; larger regions are cut into rings.
RING_PART = 512
#: N-grams looked at together when documents of a region are compared.
COLUMNS = 4096
_EPS = 1e-9


def _seed(*numbers: int) -> np.uint64:
    total = np.zeros(1, "u8")
    for number in numbers:
        total = mix(total + np.uint64(number + 1))
    return total[0]


@dataclass(frozen=True)
class Similarity:
    """A least Jaccard similarity in percent, and the bounds that follow from it."""

    percent: int

    def holds(self, common: int, size: int, other: int) -> bool:
        return 100 * common >= self.percent * (size + other - common) and common > 0

    def most_different(self, size: int) -> int:
        """N-grams in which a set of this size and any similar one differ at most."""
        return size * (100 - self.percent) // self.percent

    def slice_keys(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of a set's slices; two similar sets have at least one in common.

        Similar sets can't differ in all slices, as there are more of these than n-grams that may
        differ. A set with so many empty slices that the equal ones may all be empty is sliced anew.
        """
        size, keys = len(grams), []
        level = lambda n: floor(log(n) / log(CLASS_RATIO) + _EPS)
        for c in range(level(ceil(size * self.percent / 100)), level(size) + 1) if size else ():
            largest = max(1, ceil(CLASS_RATIO ** (c + 1) - _EPS) - 1)
            most = self.most_different(largest)
            slices = most + 1 + most // 50 + 2 * (most > 10)
            turn, filled = 0, 0
            while filled <= min(self.most_different(size), most):
                dealt = grams if turn == 0 else np.sort(mix(grams + _seed(turn)))
                numbers = ((dealt >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
                starts = np.flatnonzero(np.diff(numbers, prepend=np.uint64(slices)))
                keys.append(mix(np.add.reduceat(mix(dealt), starts) ^ mix(numbers[starts] + _seed(c, turn))))
                turn, filled = turn + 1, len(starts)
        return np.concatenate(keys) if keys else np.array([], "u8")


def _links_among(sets: list[np.ndarray], similarity: Similarity) -> list[tuple[int, int]]:
    """Connects similar sets, given by position: each but the first of a connected group with that first one."""
    sizes = np.array([len(grams) for grams in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    numbers = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[places]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(numbers.max(initial=-1)) + 1, COLUMNS):
        part = np.flatnonzero((numbers >= start) & (numbers < start + COLUMNS))
        has = np.zeros((len(sets), int(numbers[part].max()) - start + 1), "f4")
        has[owners[part], numbers[part] - start] = 1
        common += has @ has.T
    alike = 100 * common >= similarity.percent * (sizes[:, None] + sizes[None, :] - common)
    links, left = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if left[first]:
            group, grown = alike[first], False
            while not grown:
                more = alike[group].any(axis=0) | group
                group, grown = more, (more == group).all()
            left &= ~group
            links += [(first, int(other)) for other in np.flatnonzero(group) if other != first]
    return links


def _rings(pairs: DataFrame, docs: DataFrame, width: int, similarity: Similarity) -> tuple[DataFrame, DataFrame]:
    """For large regions, given as (pivot, doc): links with the pivot, and meetings (pivot, meeting, doc) of the others.

    Rings are as wide as the largest distance of similar documents, so a ring meets only itself and
    its neighbours, and only where one of the two isn't all similar to the pivot.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[part] for whole in batches for part in portions(whole["text"])):
            sets = zip(shingle_sets(batch["pivot_text"], width), shingle_sets(batch["text"], width), strict=True)
            sizes = [(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)) for a, b in sets]
            yield batch[["pivot", "doc"]].assign(
                similar=[similarity.holds(*size) for size in sizes], distance=[1 - common / (one + two - common) for common, one, two in sizes]
            )

    both = pairs.join(docs, "doc").join(docs.toDF("pivot", "pivot_text"), "pivot").select("pivot", "doc", "text", "pivot_text")
    measured = stored(both.mapInPandas(measure, "pivot long, doc long, similar boolean, distance double"))
    members = measured.withColumn("ring", F.floor(F.col("distance") / (1 - similarity.percent / 100) + _EPS).cast("int"))
    sizes = members.groupBy("pivot", "ring").agg(F.ceil(2 * F.count("*") / RING_PART).cast("int").alias("parts"), F.bool_or(~F.col("similar")).alias("far"))
    parts = stored(sizes.select("pivot", "ring", "far", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    # A rounding error may put a document one ring further out.
    near = F.expr("a.pivot = b.pivot AND b.ring - a.ring BETWEEN 0 AND 2 AND (a.far OR b.far) AND (a.ring < b.ring OR a.part <= b.part)")
    place = lambda side: F.struct(f"{side}.ring", f"{side}.part")
    meetings = parts.alias("a").join(parts.alias("b"), near).select(
        "a.pivot", F.concat_ws("-", "a.ring", "a.part", "b.ring", "b.part").alias("meeting"), F.explode(F.array_distinct(F.array(place("a"), place("b")))).alias("place")
    )
    placed = members.join(sizes.select("pivot", "ring", "parts"), ["pivot", "ring"]).select(
        "pivot", "doc", F.struct("ring", F.pmod(F.xxhash64("doc"), "parts").cast("int").alias("part")).alias("place")
    )
    return measured.filter("similar").select("pivot", "doc"), placed.join(meetings, ["pivot", "place"]).select("pivot", "meeting", "doc")


def similar_documents(docs: DataFrame, width: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents connected by similar sets of ``width``-word n-grams.

    Returns for every row: the key, n_shingles (size of its set) and component_id (smallest key that
    can be reached over similar documents, its own included). Words are lower-cased from A to Z. A
    text with fewer words than ``width`` has one n-gram, all of it; a null text or one without words
    has none and is similar to nothing. Keys are whole numbers; rows with a null key are left out,
    and rows that share a key count as copies of one document.
    """
    ship_package(docs.sparkSession)
    similarity = Similarity(percent)
    docs = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[part] for whole in batches for part in portions(whole["text"])):
            seen: dict[bytes, int] = {}
            keys, owners, firsts, sizes = [], [], [], []
            for doc, grams in zip(batch["doc"], shingle_sets(batch["text"], width), strict=True):
                first = seen.setdefault(grams.tobytes(), doc) if len(grams) else doc
                firsts.append(first)
                sizes.append(len(grams))
                if first == doc:
                    keys.append(similarity.slice_keys(grams))
                    owners.append(np.full(len(keys[-1]), doc))
            # One row for the document itself, with the first equal one of the batch, and one for each slice.
            yield pd.DataFrame({"region": firsts, "doc": batch["doc"], "size": pd.array(sizes, "Int32")})
            yield pd.DataFrame({"region": np.concatenate(keys).view("i8"), "doc": np.concatenate(owners), "size": pd.array([None], "Int32").repeat(sum(map(len, keys)))})

    # A document's own row keeps its size; a slice's row is left only if it leads to another document.
    pivot = F.min("doc").over(Window.partitionBy("region", F.col("size").isNull()))
    sliced = docs.mapInPandas(slices, "region long, doc long, size int").withColumn("pivot", F.when(F.col("size").isNull(), pivot).otherwise(F.col("region")))
    met = stored(sliced.filter("size IS NOT NULL OR pivot != doc").select("pivot", "doc", "size"))
    documents = met.filter("size IS NOT NULL")
    links = documents.filter("pivot != doc").select("pivot", "doc")

    pairs = stored(met.filter("size IS NULL").select("pivot", "doc").distinct())
    docs = likely_needed(docs, "doc", pairs.select(F.explode(F.array("pivot", "doc")).alias("doc")))
    regions = pairs.groupBy("pivot").count()
    large = stored(pairs.join(regions.filter(F.col("count") >= RING_PART).select("pivot"), "pivot"))
    small = regions.filter(F.col("count") < RING_PART).select("pivot")
    meetings = pairs.join(small, "pivot").unionByName(small.withColumn("doc", F.col("pivot"))).select("pivot", F.lit("all").alias("meeting"), "doc")
    if not large.isEmpty():
        around, more = _rings(large, docs, width, similarity)
        links, meetings = links.unionByName(around), meetings.unionByName(more)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc", ignore_index=True)
        found = _links_among(shingle_sets(rows["text"], width), similarity)
        return pd.DataFrame(rows["doc"].to_numpy()[np.array(found, "i8").reshape(-1, 2)], columns=["pivot", "doc"])

    found = meetings.join(docs, "doc").groupBy("pivot", "meeting").applyInPandas(link, "pivot long, doc long")
    edges = links.unionByName(found)
    labels = connected(edges.toDF("a", "b"))
    return documents.join(labels, documents["doc"] == labels["node"], "left").select(
        F.col("doc").alias(key), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
