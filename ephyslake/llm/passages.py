"""Passages of documents that repeat, exactly or nearly, a passage of another document.

A near passage has few changes, so some stretch between them is equal on both sides. In every stretch
of that length the run of words with the least hash is its seed, and equal stretches have equal seeds.
Only the words around seeds that several documents share are looked at further:

* Every window of a passage's length there gets a hash of all its words. The first document with that
  hash has the same words, whatever other documents hold of them.
* Windows without such a partner may be part of a near passage. There, every run of five words gets several hashes. The least hashes over a window name
  it, and neighbouring windows with the same names form one compact window, whose names are its
  signature. Documents that meet in a signature are compared with the first of them, word by word,
  where their signatures agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ephyslake.llm.shingles import mix, portions, runs_of, word_edges, word_hashes
from ephyslake.llm.tables import likely_needed, stored
from ephyslake.session import ship_package

#: Words in a run.
RUN = 5
#: Words in a seed.
SEED = 12
#: Pairs of hashes; documents need one pair in common. With 12, one changed word in 50 practically
#: never hides a passage, even if an earlier document holds a part of it.
HASH_PAIRS = 12
#: Rows over which the requests to one document are spread, as it may have passages in common with thousands of others.
PARTS = 64
#: Runs that may be missing between two common ones of the same passage.
GAP = 12


def least_in_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring hashes."""
    done = 1
    while done < width and len(hashes):
        step = min(done, width - done)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        done += step
    return hashes


def compact_windows(names: np.ndarray, begins: np.ndarray, length: int) -> pd.DataFrame:
    """Neighbouring windows of ``length`` words with the same name as one: text (its number), name, start and end.

    ``names`` has one for the window from each word on; those that reach into the next text don't count.
    """
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    whole = np.flatnonzero(np.arange(len(text)) + length <= begins[1:][text])
    names, text = names[whole], text[whole]
    new = np.flatnonzero((np.diff(names, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(new[1:], len(whole))[: len(new)] - 1
    texts = text[new]
    return pd.DataFrame({"text": texts, "name": names[new].view("i8"), "start": whole[new] - begins[texts], "end": whole[last] - begins[texts] + length})


def window_signatures(words: np.ndarray, begins: np.ndarray, length: int) -> pd.DataFrame:
    """Every joint compact window of ``length`` words, for texts given by their word hashes."""
    runs = runs_of(words, RUN)
    found = []
    for pair in range(HASH_PAIRS):
        least = [least_in_windows(mix(runs ^ np.uint64(2 * pair + k + 1)), length - RUN + 1) for k in (0, 1)]
        found.append(compact_windows(mix(mix(least[0]) + least[1]), begins, length))
    return pd.concat(found, ignore_index=True)


def equal_stretch(length: int, percent: int) -> int:
    """Words that two near passages of at least ``length`` words have in common without a change between them.

    A change costs at least four runs of one side and five of the other, so that only so many fit in.
    """
    runs = length - RUN + 1
    apart = (100 * (RUN - 1) + percent * RUN) / max(1, 100 - percent)
    most = int(runs / apart)
    return min(math.ceil((max(runs, n * apart) - RUN * n) / (n + 1)) for n in (most, most + 1)) + RUN - 1


def seeds(words: np.ndarray, begins: np.ndarray, stretch: int) -> pd.DataFrame:
    """The seeds of all stretches of so many words, as compact windows."""
    width = min(SEED, stretch)
    return compact_windows(least_in_windows(runs_of(words, width), stretch - width + 1), begins, stretch)


def merged(ranges: np.ndarray) -> np.ndarray:
    """Ranges (start, end) in order, with overlapping ones made one."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    ends = np.maximum.accumulate(ranges[:, 1])
    new = np.append(True, ranges[1:, 0] > ends[:-1])
    return np.stack([ranges[new, 0], ends[np.append(new[1:], True)]], axis=1)


def outside(ranges: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """The parts of some ranges (start, end) that no taken range covers; both without overlaps and in order."""
    cuts = np.unique(np.concatenate([ranges.ravel(), taken.ravel()]))
    inside = lambda of: np.searchsorted(of[:, 0], cuts[:-1], "right") > np.searchsorted(of[:, 1], cuts[:-1], "right")
    left = np.stack([cuts[:-1], cuts[1:]], axis=1)[inside(ranges) & ~inside(taken)]
    return merged(left) if len(left) else left


def excerpt(words: np.ndarray, ranges: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of some ranges and their places in the text.

    After each range stand words that the other side (0 or 1) doesn't have, so that no passage spans two ranges.
    """
    gap = GAP + RUN
    parts, places = [], []
    for start, end in ranges:
        parts += [words[start:end], mix(np.arange(2 * start, 2 * (start + gap), 2, "u8") + np.uint64(side))]
        places += [np.arange(start, end), np.full(gap, end)]
    return np.concatenate(parts), np.concatenate(places)


def common_passages(first: np.ndarray, second: np.ndarray, length: int, percent: int) -> list[tuple[int, int, int, int]]:
    """Passages of at least ``length`` words that two texts share, as (start, end) in the second and in the first.

    A near passage is a series of common runs with few others between them and at nearly the same
    distance in both texts; ``percent`` of the distinct runs of both sides must be common. Besides
    these, every stretch counts of which all runs occur in the first text.
    """
    runs, other = runs_of(second, RUN), runs_of(first, RUN)
    known, where = np.unique(other, return_index=True)
    if not len(known) or not len(runs):
        return []
    at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    mine = np.flatnonzero(known[at] == runs)
    theirs = where[at[mine]]
    step, shift = np.diff(mine), np.diff(theirs - mine)

    def series(breaks: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        edges = [0, *(np.flatnonzero(breaks) + 1), len(mine)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a and mine[b - 1] + RUN - mine[a] >= length:
                yield int(mine[a]), int(mine[b - 1]) + RUN, int(theirs[a:b].min()), int(theirs[a:b].max()) + RUN

    found = []
    for start, end, other_start, other_end in series((step > GAP) | (np.abs(shift) >= GAP)):
        sides = np.unique(runs[start : end - RUN + 1]), np.unique(other[other_start : other_end - RUN + 1])
        common = len(np.intersect1d(*sides, assume_unique=True))
        if 100 * common >= percent * (len(sides[0]) + len(sides[1]) - common):
            found.append((start, end, other_start, other_end))
    for start, end, *place in series(step > 1):
        if not any(a <= start and end <= b for a, b, *_ in found):
            found.append((start, end, *place))
    return found


def repeated_passages(docs: DataFrame, length: int = 50, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``length`` words that repeat a passage of a document with a smaller key.

    Returns the key, start_word and end_word (from 0, end excluded), and the same of the other
    document as first_doc, first_start and first_end. Words are lower-cased from A to Z. Equal
    passages are always found; near ones, with ``percent`` of their five-word runs in common, are missed
    only if no pair of hashes leads to the right document, which is rare. Texts that are null or shorter than ``length`` words have
    no passages. Keys are whole numbers and should be distinct: rows that share one get their passages together.
    Rows with a null key are left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    stretch = equal_stretch(length, percent)

    def sow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[part] for whole in batches for part in portions(whole["text"])):
            found = seeds(*word_hashes(batch["text"]), stretch)
            yield found.assign(doc=batch["doc"].to_numpy()[found["text"]])[["name", "doc", "start", "end"]]

    def named(batch: pd.DataFrame, name: Callable, parts: Callable) -> pd.DataFrame:
        """Named windows in the parts (start, end) of each text of a batch; parts too short for a window have none."""
        words, begins = word_hashes(batch["text"])
        found = [np.zeros((0, 3), "i8")]
        for i, row in enumerate(batch.itertuples(index=False)):
            # Starts of the shared stretches. An equal passage consists of them alone; a near one has one at least.
            size = begins[i + 1] - begins[i]
            starts = merged(np.array([(r["start"], r["end"] - stretch + 1) for r in row.ranges]))
            of = parts(starts, row, size).clip(0, size)
            of = of[of[:, 1] - of[:, 0] >= length]
            found.append(np.column_stack([np.full(len(of), i), of]))
        text, start, end = np.concatenate(found).T
        of = np.concatenate([words[:0], *(words[begins[i] + a : begins[i] + b] for i, a, b in zip(text, start, end, strict=True))])
        windows = name(of, np.append(0, np.cumsum(end - start)))
        part = windows["text"].to_numpy()
        return pd.DataFrame({"name": windows["name"], "doc": batch["doc"].to_numpy()[text[part]], "start": windows["start"] + start[part], "end": windows["end"] + start[part]})

    def name_equal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[part] for whole in batches for part in portions(whole["text"])):
            yield named(
                batch, lambda of, bounds: compact_windows(runs_of(of, length), bounds, length), lambda starts, row, size: starts + [0, stretch - 1]
            ).drop(columns="end")

    def name_near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts(starts: np.ndarray, row, size: int) -> np.ndarray:
            windows = merged((starts + [stretch - length, 0]).clip(0, max(0, size - length + 1)))
            known = [(r["start_word"], r["end_word"] - length + 1) for r in row.known] if row.known is not None else []
            return outside(windows, merged(np.array(known)) if known else np.zeros((0, 2), "i8")) + [0, length - 1]

        for batch in (whole[part] for whole in batches for part in portions(whole["text"])):
            yield named(batch, lambda of, bounds: window_signatures(of, bounds, length), parts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[part] for whole in batches for part in portions(whole["text"])):
            words, begins = word_hashes(batch["text"])
            rows = []
            for i, asked in enumerate(batch["asked"]):
                own = words[begins[i] : begins[i + 1]]
                for request in asked:
                    ranges = np.array([(r["start"] - length, r["end"] + length) for r in request["ranges"]])
                    ranges = merged(ranges.clip(0, len(own)))
                    hashes, places = excerpt(own, ranges, request["side"])
                    rows.append((request["first"], request["doc"], request["side"], request["cut"], hashes.tobytes(), places.astype("i4").tobytes()))
            yield pd.DataFrame(rows, columns=["first", "doc", "side", "cut", "words", "places"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, first, *sides in zip(*(batch[name] for name in ("doc", "first", "first_words", "first_places", "words", "places")), strict=True):
                other, other_places, own, places = (np.frombuffer(side, kind) for side, kind in zip(sides, ("u8", "i4", "u8", "i4"), strict=True))
                for start, end, other_start, other_end in common_passages(other, own, length, percent):
                    rows.append((doc, places[start], places[end - 1] + 1, first, other_places[other_start], other_places[other_end - 1] + 1))
            yield pd.DataFrame(rows, columns=["doc", "start_word", "end_word", "first_doc", "first_start", "first_end"])

    same = Window.partitionBy("name")
    sown = docs.mapInPandas(sow, "name long, doc long, start int, end int")
    shared = stored(sown.withColumn("least", F.min("doc").over(same)).withColumn("most", F.max("doc").over(same)).filter("least != most").select("doc", "start", "end"))
    regions = shared.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    needed = likely_needed(docs, "doc", shared).join(regions, "doc")
    first = lambda *place: F.min(F.struct("doc", *place)).over(same)
    windows = needed.select("doc", "text", "ranges").mapInPandas(name_equal, "name long, doc long, start int")
    equal = stored(equal_passages(windows.withColumn("first", first("start")).filter("first.doc != doc").drop("name"), length))
    # Near names are only needed for windows that equal none of an earlier document.
    known = equal.groupBy("doc").agg(F.collect_set(F.struct("start_word", "end_word")).alias("known"))
    signed = needed.join(known, "doc", "left").select("doc", "text", "ranges", "known").mapInPandas(name_near, "name long, doc long, start int, end int")
    met = stored(signed.withColumn("first", first("start", "end")).filter("first.doc != doc").drop("name"))
    # Both documents of a pair are asked for the words around their common signatures, with a passage's length on both sides.
    # Of the first one, which thousands may repeat, each set of ranges is cut once, for all that have it in common.
    ranges = lambda start, end: F.array_sort(F.collect_set(F.struct(F.col(start).alias("start"), F.col(end).alias("end"))))
    pairs = met.groupBy(F.col("first.doc").alias("first"), "doc").agg(ranges("first.start", "first.end").alias("first_ranges"), ranges("start", "end").alias("ranges"))
    pairs = stored(pairs.withColumn("cut", F.xxhash64("first_ranges")))
    asked_first = pairs.select(F.col("first").alias("of"), F.lit(0).alias("side"), "first", F.col("first").alias("doc"), "cut", F.col("first_ranges").alias("ranges"))
    asked_other = pairs.select(F.col("doc").alias("of"), F.lit(1).alias("side"), "first", "doc", "cut", "ranges")
    requests = asked_first.dropDuplicates(["first", "cut"]).unionByName(asked_other)
    needed = likely_needed(docs.withColumnRenamed("doc", "of"), "of", pairs.select(F.explode(F.array("first", "doc")).alias("of")))
    part = F.pmod(F.xxhash64("first", "cut"), F.lit(PARTS)).alias("part")
    asked = requests.groupBy("of", part).agg(F.collect_list(F.struct("first", "doc", "side", "cut", "ranges")).alias("asked"))
    excerpts = stored(needed.join(asked, "of").select("text", "asked").mapInPandas(cut, "first long, doc long, side int, cut long, words binary, places binary"))
    firsts = excerpts.filter("side = 0").select("first", "cut", F.col("words").alias("first_words"), F.col("places").alias("first_places"))
    near = excerpts.filter("side = 1").drop("side").join(firsts, ["first", "cut"]).mapInPandas(
        compare, "doc long, start_word long, end_word long, first_doc long, first_start long, first_end long"
    )
    # An equal passage can also be part of a near one of the same two documents.
    wider = Window.partitionBy("doc", "first_doc").orderBy("start_word", F.desc("end_word")).rowsBetween(Window.unboundedPreceding, -1)
    both = near.unionByName(equal).withColumn("reached", F.max("end_word").over(wider))
    return both.filter("reached IS NULL OR end_word > reached").drop("reached").withColumnRenamed("doc", key)


def equal_passages(windows: DataFrame, length: int) -> DataFrame:
    """Neighbouring windows that equal neighbouring windows of the same first document, as one passage."""
    windows = windows.select("doc", F.col("start").cast("long").alias("start"), F.col("first.doc").alias("first_doc"), (F.col("first.start") - F.col("start")).alias("shift"))
    number = F.row_number().over(Window.partitionBy("doc", "first_doc", "shift").orderBy("start"))
    passages = windows.withColumn("passage", F.col("start") - number).groupBy("doc", "first_doc", "shift", "passage")
    ranges = passages.agg(F.min("start").alias("start_word"), (F.max("start") + length).alias("end_word"))
    return ranges.select("doc", "start_word", "end_word", "first_doc", *((F.col(f"{side}_word") + F.col("shift")).alias(f"first_{side}") for side in ("start", "end")))


def repeated_ranges(passages: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each stretch of a document that overlapping passages cover, whatever number of documents they repeat.

    The place in the first document is that of the longest passage; first_docs lists all documents that a
    passage of the stretch comes from.
    """
    order = Window.partitionBy(key).orderBy("start_word", "end_word", "first_doc", "first_start")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = passages.withColumn("begins", F.coalesce(F.col("start_word") >= reached, F.lit(True)).cast("int"))
    longest = F.max_by(F.struct("first_doc", "first_start", "first_end"), F.struct(F.col("end_word") - F.col("start_word"), -F.col("first_doc"), -F.col("first_start")))
    stretches = begun.withColumn("stretch", F.sum("begins").over(order)).groupBy(key, "stretch").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), longest.alias("first"), F.array_sort(F.collect_set("first_doc")).alias("first_docs")
    )
    return stretches.select(key, "start_word", "end_word", "first.*", "first_docs")


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the given word ranges (key, start_word, end_word) of their texts.

    Other columns stay as they are, and so do texts without such a range. A document of which no
    word is left is dropped.
    """
    ship_package(docs.sparkSession)
    ranges = passages.groupBy(F.col(key).alias("_doc")).agg(F.collect_set(F.struct("start_word", "end_word")).alias("_ranges"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([without_ranges(t, [(r["start_word"], r["end_word"]) for r in of]) for t, of in zip(texts, ranges, strict=True)])

    rows = docs.join(ranges, docs[key] == ranges["_doc"], "left")
    left = rows.filter("_ranges IS NULL").select(*docs.columns)
    shorter = rows.filter("_ranges IS NOT NULL").withColumn(text, cut(text, "_ranges")).filter(F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    return left.unionByName(shorter.select(*docs.columns))


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without the words of the ranges, as far as it reaches, and the blanks after them."""
    data = text.encode()
    edges = np.append(word_edges(np.frombuffer(data, "u1"))[::2], len(data))
    kept, at = [], 0
    for start, end in sorted((min(start, len(edges) - 1), min(end, len(edges) - 1)) for start, end in ranges):
        if edges[start] > at:
            kept.append(data[at : edges[start]])
        at = max(at, int(edges[end]))
    return b"".join([*kept, data[at:]]).decode()
