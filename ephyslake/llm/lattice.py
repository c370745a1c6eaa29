"""Segmentation of many words at once into the pieces of a SentencePiece vocabulary.

Words of equal length advance together: at each position, the hashes of all substrings that start
there probe the sorted keys of the pieces, and one array operation updates every word. Words of
more than LONG characters hardly ever share a length; each of them is handled alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ephyslake.llm import long_words
from ephyslake.llm.shingles import mix

BLANK = "▁"
#: Characters of the longest words that advance together.
LONG = 100
_BASE = np.uint64(0x9E3779B97F4A7C15)


def code_points(words: list[str]) -> np.ndarray:
    """Characters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by the sorted hashes of their characters, with their ids and scores."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    texts: tuple[str, ...]
    #: Whether the scores are ranks of merges, from which log probabilities were only guessed.
    merges: bool

    @classmethod
    def from_model(cls, model: bytes) -> Vocabulary:
        """Reads a SentencePiece model.

        The scores of a merge vocabulary aren't log probabilities but negative ranks. They are taken
        as Zipf's law has it: a piece's frequency falls with its rank.
        """
        import sentencepiece

        model_ = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = model_.get_piece_size()
        texts = tuple(model_.id_to_piece(range(count)))
        usable = np.array([i for i in range(count) if not (model_.is_byte(i) or model_.is_control(i) or model_.is_unknown(i) or model_.is_unused(i))])
        scores = np.array([model_.get_score(int(i)) for i in usable])
        merges = scores.min() < -1000
        if merges:
            scores = -np.log(2 - scores) - np.log(np.log(count))
        keys = np.zeros(len(usable), "u8")
        for row, i in enumerate(usable):
            for code in code_points([texts[i]])[0]:
                keys[row : row + 1] = keys[row : row + 1] * _BASE + np.uint64(code) + np.uint64(1)
        keys = mix(keys)
        order = np.argsort(keys)
        byte_ids = np.array([model_.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        return cls(keys[order], usable[order], scores[order], max(len(texts[i]) for i in usable), byte_ids, texts, bool(merges))

    @property
    def size(self) -> int:
        return len(self.texts)

    @cached_property
    def starts(self) -> np.ndarray:
        """Which first 20 bits some key has; this spares most of the binary searches."""
        seen = np.zeros(1 << 20, bool)
        seen[self.keys >> np.uint64(44)] = True
        return seen

    @cached_property
    def openings(self) -> np.ndarray:
        """Which first 20 bits the hashes of beginnings of pieces have."""
        seen = np.zeros(1 << 20, bool)
        for length in range(1, self.longest + 1):
            codes = code_points([self.texts[i][:length] for i in self.ids if len(self.texts[i]) >= length]).astype("u8")
            hashes = np.zeros(len(codes), "u8")
            for place in range(length):
                hashes = hashes * _BASE + codes[:, place] + np.uint64(1)
            seen[mix(hashes) >> np.uint64(44)] = True
        return seen

    def steps(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start and end of substrings by rising start, the words in which a piece lies there, and the rows of these pieces."""
        for start in range(codes.shape[1]):
            words = np.arange(len(codes))
            hashes = np.zeros(len(codes), "u8")
            for end in range(start + 1, min(codes.shape[1], start + self.longest) + 1):
                hashes = hashes * _BASE + codes[words, end - 1] + np.uint64(1)
                keys = mix(hashes)
                likely = np.flatnonzero(self.starts[keys >> np.uint64(44)])
                rows = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
                same = self.keys[rows] == keys[likely]
                yield start, end, words[likely[same]], rows[same]
                # Words in which no longer piece can begin like this are done with this start.
                more = self.openings[keys >> np.uint64(44)]
                words, hashes = words[more], hashes[more]

    def places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and rows of all pieces in one word, by rising start and then end."""
        found = []
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), "u8")
        for size in range(1, self.longest + 1):
            inside = at + size <= len(codes)
            at, hashes = at[inside], hashes[inside]
            hashes = hashes * _BASE + codes[at + size - 1] + np.uint64(1)
            keys = mix(hashes)
            likely = np.flatnonzero(self.starts[keys >> np.uint64(44)])
            rows = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
            same = self.keys[rows] == keys[likely]
            found.append((at[likely[same]], at[likely[same]] + size, rows[same]))
            more = self.openings[keys >> np.uint64(44)]
            at, hashes = at[more], hashes[more]
        starts, ends, rows = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((ends, starts))
        return starts[order], ends[order], rows[order]


def by_length(words: list[str], most: int = 2_000_000) -> Iterator[np.ndarray]:
    """Positions of non-empty words of equal length, with at most so many characters together."""
    lengths = np.fromiter(map(len, words), "i8", len(words))
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=0, append=-1))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        step = max(1, most // int(lengths[order[start]]))
        for part in range(start, end, step):
            yield order[part : min(end, part + step)]


def best_pieces(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the segmentation with the highest total score of every word, in one array, and where each word's begin.

    A character that is no piece costs more than any piece and is written as the pieces of its bytes.
    Of equal totals, the one with the longest last piece is taken.
    """
    unknown = vocabulary.scores.min() - 10
    lines = []
    for rows in by_length(words):
        codes = code_points([words[i] for i in rows]).astype("u8")
        count, length = codes.shape
        if length > LONG:
            lines += _long_lines(rows, codes, vocabulary, lambda *found: long_words.best_path(*found, unknown))
            continue
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        start_of = np.zeros((length + 1, count), "i4")
        piece = np.full((length + 1, count), -1, "i4")
        for start, end, who, row in vocabulary.steps(codes):
            if end == start + 1:
                better = best[start] + unknown > best[end]
                best[end][better] = best[start][better] + unknown
                start_of[end][better] = start
                piece[end][better] = -1
            score = best[start][who] + vocabulary.scores[row]
            better = score > best[end][who]
            best[end][who[better]] = score[better]
            start_of[end][who[better]] = start
            piece[end][who[better]] = row[better]
        at, every = np.full(count, length), np.arange(count)
        path = []
        while at.any():
            row = piece[at, every]
            path.append(np.where(at > 0, np.where(row >= 0, vocabulary.ids[row], -1 - codes[every, at - 1].astype("i8")), _NONE))
            at = np.where(at > 0, start_of[at, every], 0)
        lines.append((rows, np.array(path[::-1]).T))
    return _joined(lines, len(words), vocabulary)


#: Marks places of a table that hold no piece.
_NONE = -(1 << 40)


def _long_lines(rows: np.ndarray, codes: np.ndarray, vocabulary: Vocabulary, choose: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every long word, its number and a table of one row with its ids, as _joined takes them."""
    for number, word in zip(rows, codes, strict=True):
        starts, ends, found = vocabulary.places(word)
        begins, chosen = map(np.array, choose(starts, ends, vocabulary.scores[found], len(word)))
        ids = np.append(vocabulary.ids[found], _NONE)[chosen]
        yield np.array([number]), np.where(chosen >= 0, ids, -1 - word[begins].astype("i8"))[None]


def _spelled(values: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The values with those below 0 (-1 - code of a character) replaced by the pieces of their bytes, and how many each gave."""
    sizes = np.ones(len(values), "i8")
    unknown = np.flatnonzero(values < 0)
    if not len(unknown):
        return values, sizes
    codes, places = np.unique(-1 - values[unknown], return_inverse=True)
    spellings = [vocabulary.byte_ids[list(chr(code).encode("utf-8", "replace"))] for code in codes]
    lengths = np.array([len(spelling) for spelling in spellings])
    own = sizes[unknown] = lengths[places]
    out = np.repeat(values, sizes)
    step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    starts = (np.cumsum(sizes) - sizes)[unknown]
    out[np.repeat(starts, own) + step] = np.concatenate(spellings)[np.repeat((np.cumsum(lengths) - lengths)[places], own) + step]
    return out, sizes


def _joined(lines: list[tuple[np.ndarray, np.ndarray]], words: int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All ids in the order of the words, and where each word's begin; lines are words' numbers and tables with a row for each."""
    lengths, parts = np.zeros(words, "i8"), []
    for rows, table in lines:
        filled = table != _NONE
        values, sizes = _spelled(table[filled], vocabulary)
        owners = np.repeat(np.repeat(np.arange(len(rows)), filled.sum(axis=1)), sizes)
        own = np.bincount(owners, minlength=len(rows))
        lengths[rows] = own
        parts.append((rows, own, values))
    begins = np.cumsum([0, *lengths])
    ids = np.empty(begins[-1], "i4")
    for rows, own, values in parts:
        ids[np.arange(len(values)) + np.repeat(begins[rows] - np.cumsum(own) + own, own)] = values
    return ids, begins


def merged_pieces(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Like best_pieces, but by merging: again and again the two neighbours that form the best piece join, leftmost first."""
    lines = []
    for rows in by_length(words, 200_000):
        codes = code_points([words[i] for i in rows]).astype("u8")
        count, length = codes.shape
        if length > LONG:
            lines += _long_lines(rows, codes, vocabulary, long_words.merge)
            continue
        reach = min(length, vocabulary.longest)
        found = np.full((count, length + 1, reach + 1), -1, "i4")
        for start, end, who, row in vocabulary.steps(codes):
            found[who, start, end - start] = row
        scores = np.append(vocabulary.scores, -np.inf)
        ends = np.tile(np.minimum(np.arange(1, length + 3), length), (count, 1))
        whole = np.zeros((count, length + 1), bool)
        whole[:, :length] = True
        every, starts = np.arange(count), np.arange(length + 1)
        joined = np.full((count, length + 1), -np.inf)

        def rate(who: np.ndarray, start: np.ndarray) -> None:
            """Score of joining the piece at a start with the next one."""
            middle = ends[who, start]
            size = ends[who, middle] - start
            fits = whole[who, start] & (middle < length) & (size <= reach)
            joined[who, start] = np.where(fits, scores[found[who, start, np.where(fits, size, 0)]], -np.inf)

        for start in starts[:length]:
            rate(every, np.full(count, start))
        active = every
        while len(active):
            start = joined[active].argmax(axis=1)
            active, start = active[(more := joined[active, start] > -np.inf)], start[more]
            middle = ends[active, start]
            ends[active, start] = ends[active, middle]
            whole[active, middle] = False
            joined[active, middle] = -np.inf
            rate(active, start)
            before = np.where(whole[active] & (starts < start[:, None]), starts, -1).max(axis=1, initial=-1)
            rate(active[before >= 0], before[before >= 0])
        size = np.where(whole, ends[:, : length + 1] - starts, 0)
        row = found[every[:, None], starts, size]
        unknown = np.append(-1 - codes.astype("i8"), np.zeros((count, 1), "i8"), axis=1)
        lines.append((rows, np.where(whole, np.where(row >= 0, vocabulary.ids[row], unknown), _NONE)))
    return _joined(lines, len(words), vocabulary)


def log_likelihoods(words: list[str], vocabulary: Vocabulary, log_weights: np.ndarray) -> np.ndarray:
    """Natural log of the summed probability of all segmentations of each word.

    ``log_weights`` has the log probability of every piece id. A character that is no piece counts
    as its bytes. The empty word has probability 1.
    """
    weights = log_weights[vocabulary.ids]
    totals = np.zeros(len(words))

    def spelled(codes: np.ndarray) -> np.ndarray:
        """Log probability of writing characters as their bytes."""
        known, places = np.unique(codes, return_inverse=True)
        return np.array([log_weights[vocabulary.byte_ids[list(chr(int(c)).encode("utf-8", "replace"))]].sum() for c in known])[places]

    for rows in by_length(words):
        codes = code_points([words[i] for i in rows]).astype("u8")
        if codes.shape[1] > LONG:
            for number, word in zip(rows, codes, strict=True):
                starts, ends, found = vocabulary.places(word)
                alone = np.ones(len(word), bool)
                alone[starts[ends == starts + 1]] = False
                totals[number] = long_words.log_total(starts, ends, weights[found], np.where(alone, spelled(word), -np.inf))
            continue
        forward = np.full((codes.shape[1] + 1, len(rows)), -np.inf)
        forward[0] = 0
        for start, end, who, row in vocabulary.steps(codes):
            forward[end][who] = np.logaddexp(forward[end][who], forward[start][who] + weights[row])
            if end == start + 1 and len(who) < len(rows):
                others = np.setdiff1d(np.arange(len(rows)), who, assume_unique=True)
                forward[end][others] = np.logaddexp(forward[end][others], forward[start][others] + spelled(codes[others, start]))
        totals[rows] = forward[-1]
    return totals
