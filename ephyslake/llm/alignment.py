"""How the tokens of two tokenizers meet in the same texts.

Each tokenization is a sparse matrix of tokens by bytes: a row holds the bytes of one token. The
product of one with the other's transpose links the tokens that have bytes in common. Where tokens of
both end at the same byte, the text falls into groups, and the product of the matrices of tokens by
groups links the tokens that share one. Many texts are joined into one matrix, as no token spans two.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephyslake.llm.packing import PATTERN
from ephyslake.llm.shingles import portions
from ephyslake.llm.tables import saved, stored
from ephyslake.session import ship_package

#: Characters of the texts that are aligned, and whose links are counted, together.
BLOCK = 2_000_000


class Rows(NamedTuple):
    """A sparse matrix of ones in compressed rows: where each row begins in ``columns``, with the end as last entry."""

    begins: np.ndarray
    columns: np.ndarray


def token_bytes(ends: np.ndarray) -> Rows:
    """Tokens by bytes, from the place where each token ends."""
    begins = np.append(0, ends)
    return Rows(begins, np.arange(begins[-1]))


def transposed(matrix: Rows, width: int) -> Rows:
    """The matrix, of so many columns, with rows and columns exchanged."""
    rows = np.repeat(np.arange(len(matrix.begins) - 1), np.diff(matrix.begins))
    counts = np.bincount(matrix.columns, minlength=width)
    return Rows(np.append(0, np.cumsum(counts)), rows[np.argsort(matrix.columns, kind="stable")])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of left times right.

    After Gustavson: a row of the product is the sum of those rows of ``right`` that the row of ``left`` names.
    """
    rows = np.repeat(np.arange(len(left.begins) - 1), np.diff(left.begins))
    begins, lengths = right.begins[left.columns], np.diff(right.begins)[left.columns]
    before = np.cumsum(lengths) - lengths
    columns = right.columns[np.repeat(begins - before, lengths) + np.arange(lengths.sum())]
    width = int(right.columns.max(initial=0)) + 1
    cells = np.sort(np.repeat(rows, lengths) * width + columns, kind="stable")
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[first] // width, cells[first] % width, np.diff(np.append(first, len(cells)))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the tokens of both sides that have bytes in common, and how many."""
    return product(token_bytes(a_ends), transposed(token_bytes(b_ends), int(b_ends[-1]) if len(b_ends) else 0))


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[Rows, Rows, np.ndarray]:
    """Both sides' tokens by groups, and where the groups end."""
    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return *(Rows(np.arange(len(side) + 1), np.searchsorted(ends, side)) for side in (a_ends, b_ends)), ends


def shared_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens of both sides that share a group."""
    a_groups, b_groups, ends = token_groups(a_ends, b_ends)
    return product(a_groups, transposed(b_groups, len(ends)))[:2]


class Vocabulary(NamedTuple):
    """What is needed to align a tokenizer: ids of many texts, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


def byte_vocabulary(ranks: bytes) -> Vocabulary:
    """A byte-level tokenizer from a rank file; texts get a space in front."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], sorted(merges, key=merges.get))


def piece_vocabulary(model: bytes) -> Vocabulary:
    """A SentencePiece model, which puts a space in front of texts itself. Control pieces have no bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def of(id_: int) -> bytes:
        name = pieces.id_to_piece(id_)
        if pieces.is_byte(id_):
            return bytes([int(name[3:-1], 16)])
        return b"" if pieces.is_control(id_) or pieces.is_unknown(id_) else name.replace("▁", " ").encode()

    return Vocabulary(lambda texts: pieces.encode(texts, num_threads=1), [of(id_) for id_ in range(pieces.get_piece_size())])


def _numbers(count: int) -> np.ndarray:
    """The decimal numbers below ``count``, each with a comma, a bar or a semicolon behind it."""
    return np.array([[f"{n}{mark}" for n in range(count)] for mark in ",|;"], "S")


def _described(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, names: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each token of the first side starts in it."""
    width = max(side.itemsize for side in names)
    text = np.zeros(len(a) + len(b), f"S{width}")
    a_at = np.arange(len(a)) + np.searchsorted(b_groups, a_groups)
    b_at = np.arange(len(b)) + np.searchsorted(a_groups, b_groups, "right")
    last = lambda groups: np.diff(groups, append=-1) != 0
    text[a_at] = names[0][last(a_groups).astype(int), a]
    text[b_at] = names[1][2 * last(b_groups), b]
    codes = text.view("u1")
    starts = np.append(0, np.cumsum((codes != 0).reshape(-1, width).sum(axis=1)))
    return codes[codes != 0].tobytes(), starts[np.append(a_at, len(text))]


def align_block(texts: list[str | None], first: Vocabulary, second: Vocabulary, names: tuple[np.ndarray, np.ndarray]) -> dict[str, object]:
    """Aligns texts: for each its numbers of tokens, groups and links, a digest of its groups, and how often it has which pair of ids.

    The pairs form a matrix of texts by distinct pairs, whose values are the numbers of links.
    """
    count = len(texts)
    ids = [[], []]
    sizes = np.zeros((2, count), "i8")
    known = [i for i, text in enumerate(texts) if text]
    for i, a, b in zip(known, *(side.encode([texts[i] for i in known]) for side in (first, second)), strict=True):
        whole = b" " + texts[i].encode()
        if b"".join(map(first.pieces.__getitem__, a)) == whole == b"".join(map(second.pieces.__getitem__, b)):
            for side, of in enumerate((a, b)):
                ids[side].append(np.array(of, "i8"))
                sizes[side, i] = len(of)
    a, b = (np.concatenate([np.zeros(0, "i8"), *side]) for side in ids)
    a_ends, b_ends = (np.cumsum(np.array([len(piece) for piece in side.pieces])[of]) for side, of in ((first, a), (second, b)))
    a_groups, b_groups, _ = token_groups(a_ends, b_ends)
    described, starts = _described(a, b, a_groups.columns, b_groups.columns, names)
    a_begins = np.append(0, np.cumsum(sizes[0]))
    digests = [hashlib.sha256(described[starts[begin] : starts[end] - 1]).hexdigest() if end > begin else "" for begin, end in zip(a_begins[:-1], a_begins[1:], strict=True)]
    text_of = np.repeat(np.arange(count), sizes[0])
    group_ends = np.flatnonzero(np.diff(a_groups.columns, append=-1))
    left, right, _ = overlaps(a_ends, b_ends)
    pairs, pair = np.unique(a[left] * len(second.pieces) + b[right], return_inverse=True)
    cells, times = np.unique(text_of[left] * max(1, len(pairs)) + pair, return_counts=True)
    columns = cells % max(1, len(pairs))
    return {
        "n_a": sizes[0], "n_b": sizes[1], "n_groups": np.bincount(text_of[group_ends], minlength=count),
        "n_links": np.bincount(text_of[left], minlength=count), "groups_sha256": digests,
        "pairs": pairs, "held": np.bincount(columns, minlength=len(pairs)),
        "begins": np.searchsorted(cells, np.arange(count + 1) * max(1, len(pairs))), "columns": columns.astype("u4"), "times": times.astype("u4"),
    }


FACTS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligns the tokens of a byte-level rank file (A) and of a SentencePiece model (B) in every text.

    Returns the key, n_a and n_b (tokens), n_groups, n_links (pairs of tokens with bytes in common),
    n_best, count_sum and groups_sha256. A pair of ids counts the texts in which it is linked:
    count_sum adds this up over a text's links, and n_best says for how many of them no other partner of the
    A id counts more. Texts that are null or empty, or that one of the tokenizers doesn't give
    back byte by byte, have zeros and an empty digest. Every row counts as a text, also with a null or repeated
    key; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast((ranks, model))  # two vocabulary files, fixed in size

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = byte_vocabulary(files.value[0]), piece_vocabulary(files.value[1])
        names = _numbers(len(first.pieces)), _numbers(len(second.pieces))
        for part in (batch[rows] for batch in batches for rows in portions(batch["text"], BLOCK)):
            found = align_block(part["text"].tolist(), first, second, names)
            rows = {name: [found[name]] for name in (*FACTS, "pairs", "held")}
            matrix = {name: [found[name].tobytes()] for name in ("begins", "columns", "times")}
            yield pd.DataFrame({"keys": [part["key"].tolist()], **rows, **matrix})

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                begins, columns, times = (np.frombuffer(block[name], kind) for name, kind in (("begins", "i8"), ("columns", "u4"), ("times", "u4")))
                counts, best = np.zeros((2, len(block["pairs"])), "i8")
                if len(counts):
                    at = np.searchsorted(block["pairs"], block["pair"])
                    counts[at], best[at] = block["count"], block["best"]
                sums = (np.append(0, np.cumsum(times * of[columns])) for of in (best, counts))
                n_best, count_sum = (of[begins[1:]] - of[begins[:-1]] for of in sums)
                yield pd.DataFrame({"key": pd.Series(list(block["keys"]), dtype="Int64"), **{name: block[name] for name in FACTS}, "n_best": n_best, "count_sum": count_sum})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    arrays = ", ".join(f"{name} array<{kind}>" for name, kind in FACTS.items())
    blocks = stored(rows.mapInPandas(align, f"keys array<long>, {arrays}, pairs array<long>, held array<long>, begins binary, columns binary, times binary").withColumn("block", F.expr("uuid()")))
    # Texts are counted per block first, so that the number of rows follows the distinct pairs, not the links.
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "held")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    counts = saved(held.groupBy("pair").agg(F.sum("held").alias("count")).withColumn("a", F.floor(F.col("pair") / F.lit(_piece_count(model)))))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    asked = held.join(judged, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "count", "best")).alias("found"))
    back = blocks.join(asked, "block", "left").select(*blocks.columns, *(F.coalesce(F.col("found")[name], F.array().cast("array<long>")).alias(name) for name in ("pair", "count", "best")))
    facts = ", ".join(f"{name} {kind}" for name, kind in FACTS.items())
    return back.mapInPandas(total, f"key long, {facts}, n_best long, count_sum long").withColumnRenamed("key", key)


def _piece_count(model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
