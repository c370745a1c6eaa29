"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces, with the remainder first. Pieces then go
to bins by best fit, and a local search empties further bins: it moves documents, or exchanges one
for one or two for one, between underfull bins whenever that raises the sum of squared fills.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephyslake.llm.tables import saved
from ephyslake.session import ship_package

#: Pieces packed by one task.
GROUP_PIECES = 50_000
#: Where a byte-level BPE vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def byte_bpe(ranks: bytes) -> Callable[[str], np.ndarray]:
    """Encoder for a rank file (base64 token and its id on each line); the end-of-text mark is one token after the last id."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})

    def encode(text: str) -> np.ndarray:
        ids = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
        return np.frombuffer(array("I", ids), "u4")

    return encode


def tokenized_pieces(docs: DataFrame, ranks: bytes, room: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``room`` ids of every document: key, piece (from 0), start, length and ids_crc32.

    Each document is its ids followed by one id 0, so a null or empty text makes one piece of
    length 1. Only documents longer than ``room`` are cut; their first piece takes the remainder.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, fixed in size

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_bpe(shared.value)
        for batch in batches:
            rows = []
            for doc, whole in zip(batch[key], batch[text], strict=True):
                ids = np.append(encode(whole or ""), np.uint32(0)).astype("<u4")
                first = len(ids) % room or room
                starts = [0, *range(first, len(ids), room)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids_crc32"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(key, text).mapInPandas(cut, schema)


class Bins:
    """Bins of equal room, found by what is left in them."""

    def __init__(self, room: int):
        self.room = room
        self.items: list[list[int]] = []
        self.left: list[int] = []
        self.open: dict[int, set[int]] = {}
        self.sizes_open = 0

    def _list(self, bin_: int) -> None:
        left = self.left[bin_]
        self.open.setdefault(left, set()).add(bin_)
        self.sizes_open |= 1 << left

    def _unlist(self, bin_: int) -> None:
        left = self.left[bin_]
        self.open[left].discard(bin_)
        if not self.open[left]:
            self.sizes_open &= ~(1 << left)

    def fullest_for(self, size: int) -> int | None:
        """The bin with the least room left that still takes the size."""
        fitting = self.sizes_open >> size
        if not fitting:
            return None
        return min(self.open[size + (fitting & -fitting).bit_length() - 1])

    def add_bin(self) -> int:
        self.items.append([])
        self.left.append(self.room)
        self._list(len(self.items) - 1)
        return len(self.items) - 1

    def change(self, bin_: int, out: list[int], into: list[int], sizes: list[int]) -> None:
        self._unlist(bin_)
        for item in out:
            self.items[bin_].remove(item)
        self.items[bin_] += into
        self.left[bin_] += sum(sizes[i] for i in out) - sum(sizes[i] for i in into)
        self._list(bin_)


def _improvement(bins: Bins, poor: int, sizes: list[int], others: list[int]) -> tuple[int, list[int], list[int]] | None:
    """A bin, what it gets from the poor one and what it gives back, so that the fuller bin gains."""
    for item in sorted(bins.items[poor], key=lambda i: -sizes[i]):
        for other in others:
            if bins.left[other] >= sizes[item]:
                return other, [item], []
            # What comes back must be smaller than the item, yet large enough to make room for it.
            least = sizes[item] - bins.left[other]
            held = sorted(bins.items[other], key=lambda i: sizes[i])
            for one in held:
                if least <= sizes[one] < sizes[item]:
                    return other, [item], [one]
            low, high = 0, len(held) - 1
            while low < high:
                both = sizes[held[low]] + sizes[held[high]]
                if both >= sizes[item]:
                    high -= 1
                elif both < least:
                    low += 1
                else:
                    return other, [item], [held[low], held[high]]
    return None


def pack(sizes: list[int], room: int) -> list[list[int]]:
    """Items in bins, as lists of positions in ``sizes``; every size is from 1 to ``room``."""
    bins = Bins(room)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        chosen = bins.fullest_for(sizes[item])
        bins.change(bins.add_bin() if chosen is None else chosen, [], [item], sizes)
    fewest = -(-sum(sizes) // room)
    while sum(map(bool, bins.items)) > fewest:
        underfull = sorted((b for b, items in enumerate(bins.items) if items and bins.left[b]), key=lambda b: -bins.left[b])
        poor, others = underfull[0], underfull[:0:-1]
        while bins.items[poor] and (better := _improvement(bins, poor, sizes, others)):
            other, gets, gives = better
            bins.change(other, gives, gets, sizes)
            bins.change(poor, gets, gives, sizes)
        if bins.items[poor]:
            break
    return [items for items in bins.items if items]


def pack_pieces(pieces: DataFrame, room: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset (gapless from 0 in each sequence) to rows with a length of 1 to ``room``.

    Pieces are dealt evenly to groups that are packed alone. The emptiest sequence of each group is
    taken apart again, and those pieces are packed in fewer groups, until one group is left.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    names = pieces.columns
    left = saved(pieces.withColumn("_row", F.monotonically_increasing_id()))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema) + ", sequence_id long, offset long, again boolean"

    def packed_group(level: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop(columns="_group").sort_values("_row", ignore_index=True)
            sizes = rows["length"].tolist()
            bins = pack(sizes, room)
            poorest = min(range(len(bins)), key=lambda b: sum(sizes[i] for i in bins[b]))
            order = [i for items in bins for i in items]
            filled = [np.cumsum([0, *(sizes[i] for i in items[:-1])]) for items in bins]
            numbers = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
            return rows.iloc[order].assign(
                sequence_id=(level << 56) + (int(key[0]) << 24) + numbers, offset=np.concatenate(filled), again=(numbers == poorest) & (not last)
            )

        return run

    done, level, count = [], 0, left.count()
    while True:
        groups = max(1, -(-count // group_pieces))
        dealt = left.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
        packed = saved(dealt.groupBy("_group").applyInPandas(packed_group(level, groups == 1), schema))
        done.append(packed.filter("NOT again").select(*names, "sequence_id", "offset"))
        if groups == 1:
            return reduce(DataFrame.unionByName, done)
        left = packed.filter("again").select(*names, "_row")
        level, count = level + 1, left.count()
