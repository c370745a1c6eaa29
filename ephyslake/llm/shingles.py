"""Words and word shingles of whole batches of texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes kept of the last, partly filled group of eight.
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], "u8")


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of the numbers over all 64 bits; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def word_edges(codes: np.ndarray) -> np.ndarray:
    """Where each word of a text's bytes starts and ends, in turn."""
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    return np.flatnonzero(np.diff(inside, prepend=False, append=False))


def _hashed(texts: Iterable[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, where words start and end in turn, the hash of each word, and where each text's words begin."""
    encoded = [(text or "").encode().lower() for text in texts]
    data = b"\n".join([*encoded, b"\0" * 8])
    edges = word_edges(np.frombuffer(data, "u1")[: len(data) - 8])
    starts, ends = edges[::2], edges[1::2]
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = (ends - starts).astype("u8") * _ODD
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        left = ends[rows] - at
        hashes[rows] = mix(hashes[rows] ^ (eights[at] & _KEPT[np.minimum(left, 8)]))
        more = left > 8
        rows, at = rows[more], at[more] + 8
    begins = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return data, edges, hashes, np.searchsorted(starts, begins)


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (with the end as last entry).

    Words are what space and the characters from tab to carriage return separate, with A to Z in
    lower case. A null text has no words.
    """
    return _hashed(texts)[2:]


def distinct_words(texts: Iterable[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and their hashes, where each text's words begin, the number of the distinct word at each place, and counts."""
    data, edges, hashes, begins = _hashed(texts)
    known, first, places, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    words = [data[start:end].decode() for start, end in zip(edges[2 * first], edges[2 * first + 1], strict=True)]
    return words, known, begins, places, counts


def runs_of(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on."""
    runs = np.zeros(max(0, len(words) - width + 1), "u8")
    for k in range(width):
        runs = runs * _STEP + words[k : k + len(runs)]
    return mix(runs)


def shingle_sets(texts: Iterable[str | None], width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, the whole run; one without words has none.
    """
    words, begins = word_hashes(texts)
    runs = runs_of(words, width)
    sets = []
    for start, end in zip(begins[:-1], begins[1:], strict=True):
        if end - start >= width:
            sets.append(np.unique(runs[start : end - width + 1]))
        else:
            run = np.full(min(1, end - start), end - start, "u8")
            for k in range(start, end):
                run = mix(run * _STEP + words[k : k + 1])
            sets.append(run)
    return sets


def portions(texts: pd.Series, characters: int = 4_000_000) -> Iterator[slice]:
    """Parts of a batch with about so many characters each, so that arrays over a part stay small."""
    ends = texts.str.len().fillna(0).astype("int64").cumsum().to_numpy()
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + characters, "right")))
        yield slice(start, end)
        start = end
