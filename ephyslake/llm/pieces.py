"""Encoding of whole texts to SentencePiece ids, and decoding back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephyslake.llm.lattice import BLANK, Vocabulary, best_pieces, merged_pieces
from ephyslake.llm.shingles import portions
from ephyslake.session import ship_package


#: Characters of texts encoded together; the more, the fewer words are segmented again.
PORTION = 16_000_000


def chunks_of(text: str) -> list[str]:
    """Words with the blanks before them, as the model sees them: blanks are a letter, and a text begins with one.

    No piece has a blank after another letter, so each chunk can be encoded alone.
    """
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [chunk.replace(" ", BLANK) for chunk in re.findall(" +[^ ]*", " " + text)]
    return [BLANK + word for word in text.split(" ")]


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Ids of every text; each distinct chunk of all texts is segmented once.

    A vocabulary with log probabilities gives the most probable segmentation, one of merges what
    merging gives, so that ids are those of the SentencePiece library either way.
    """
    chunks = [chunks_of(text) for text in texts]
    numbers = {chunk: number for number, chunk in enumerate(dict.fromkeys(chain.from_iterable(chunks)))}
    ids, begins = (merged_pieces if vocabulary.merges else best_pieces)(list(numbers), vocabulary)
    sizes = np.diff(begins)
    encoded = []
    for own in chunks:
        row = np.fromiter(map(numbers.__getitem__, own), "i8", len(own))
        lengths = sizes[row]
        ends = np.cumsum(lengths)
        encoded.append(ids[np.arange(lengths.sum()) + np.repeat(begins[row] - ends + lengths, lengths)])
    return encoded


def piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """What each id stands for, in UTF-8."""
    table = [text.replace(BLANK, " ").encode() for text in vocabulary.texts]
    for byte, piece in enumerate(vocabulary.byte_ids):
        table[piece] = bytes([byte])
    return table


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """SentencePiece ids of every whole text: the key, ids (array of int), n_ids and restored.

    restored tells whether decoding the ids gives the text again, which holds for all texts but those
    with the model's own sign for a blank. A null text counts as an empty one, without ids.
    ``model`` is the content of a model file; its size doesn't depend on the data.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary.from_model(shared.value)
        meaning = piece_bytes(vocabulary)
        for batch in (whole[part] for whole in batches for part in portions(whole[text], PORTION)):
            texts = [t or "" for t in batch[text]]
            ids = encode_texts(texts, vocabulary)
            restored = [b"".join(map(meaning.__getitem__, i.tolist()))[1:] == t.encode() for i, t in zip(ids, texts, strict=True)]
            yield pd.DataFrame({key: batch[key], "ids": ids, "n_ids": [len(i) for i in ids], "restored": restored})

    return docs.select(key, text).mapInPandas(encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, n_ids long, restored boolean")


def decode_documents(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Adds the text that every array of ids stands for; null for a null array. Bytes that aren't UTF-8 become U+FFFD."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        meaning = piece_bytes(Vocabulary.from_model(shared.value))
        for batch in batches:
            yield pd.Series([None if i is None else b"".join(map(meaning.__getitem__, i.tolist()))[1:].decode("utf-8", "replace") for i in batch], dtype=object)

    return encoded.withColumn(text, decode(ids))
