"""Shards of nearly equal size that keep groups of equal texts together.

Longest-processing-time scheduling: units of work, largest first, each go to the least loaded
shard. A unit is either one large group or a bundle of small groups, so the heap handles a number
of units that depends on the number of shards and never on the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ephyslake.llm.tables import saved

#: Bytes that each document takes besides its text.
OVERHEAD = 16
#: Bundles of small groups per shard; a group larger than an average bundle is a unit of its own.
BUNDLES_PER_SHARD = 512
#: Documents numbered by one task when places in a shard are given out.
ROWS_PER_BLOCK = 50_000


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each unit, given (unit, size): by falling size, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda s: (-s[1], s[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[unit] = shard
    return placed


def assign_shards(docs: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """Shard and place of every document: key, size, text_crc32, shard (from 0) and slot (gapless from 0).

    Documents with equal texts share a shard; a null text counts as an empty one. size is the
    text's UTF-8 bytes plus OVERHEAD. An empty table gives an empty result. Keys must not repeat
    for slots to be stable between runs; repeated rows still get slots of their own.

    At most 2 * shards * BUNDLES_PER_SHARD units are collected and sent back to the tasks.
    """
    spark = docs.sparkSession
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = saved(docs.select(
        F.col(key), (F.length(raw) + OVERHEAD).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.unhex(F.md5(raw)).alias("_group"),
    ))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("bytes"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod(F.xxhash64("_group"), F.lit(bundles))
    number = F.row_number().over(Window.orderBy(F.desc("bytes"), "_group"))
    large = saved(groups.filter(F.col("bytes") * bundles > F.lit(total)).withColumn("unit", -number))
    small = groups.join(F.broadcast(large.select("_group")), "_group", "left_anti").groupBy(bundle.alias("unit")).agg(F.sum("bytes").alias("bytes"))
    units = [(int(u), int(b)) for u, b in large.select("unit", "bytes").unionByName(small.select("unit", "bytes")).collect()]
    placed = spark.createDataFrame(list(longest_first(units, shards).items()), "unit long, shard int")

    rows = (
        rows.join(F.broadcast(large.select("_group", "unit")), "_group", "left")
        .withColumn("unit", F.coalesce("unit", bundle))
        .join(F.broadcast(placed), "unit")
        .withColumn("_block", F.pmod(F.xxhash64(key), F.lit(max(1, count // ROWS_PER_BLOCK))))
    )
    return number_slots(rows, "shard", "_block", [key, "text_crc32"]).select(key, "size", "text_crc32", "shard", "slot")


def number_slots(rows: DataFrame, shard: str, block: str, order: list[str]) -> DataFrame:
    """Adds slot, gapless from 0 within each shard: blocks are numbered alone and start where the last one ends."""
    starts = rows.groupBy(shard, block).count().withColumn(
        "_start", F.sum("count").over(Window.partitionBy(shard).orderBy(block)) - F.col("count")
    )
    within = F.row_number().over(Window.partitionBy(shard, block).orderBy(*order))
    return rows.withColumn("_within", within).join(starts.drop("count"), [shard, block]).withColumn("slot", F.col("_start") + F.col("_within") - 1)
