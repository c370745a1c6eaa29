"""Segmentation of single long words, such as Chinese text or encoded data without blanks.

Each word is handled alone, in time that grows with its length: all places of pieces are looked up
together, and only the choice between them goes character by character.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from math import exp, inf, log1p

import numpy as np


def best_path(starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, length: int, unknown: float) -> tuple[list[int], list[int]]:
    """Where the pieces of the best segmentation begin, and their numbers among the given places; -1 for an unknown character.

    The places are sorted by start. Of equal totals, the one with the longest last piece is taken.
    """
    best, start_of, chosen = [-inf] * (length + 1), [0] * (length + 1), [-1] * (length + 1)
    best[0] = 0.0
    reached = 0
    for number, (start, end, score) in enumerate(zip(starts.tolist(), ends.tolist(), scores.tolist(), strict=True)):
        while reached <= start:
            if best[reached] + unknown > best[reached + 1]:
                best[reached + 1], start_of[reached + 1], chosen[reached + 1] = best[reached] + unknown, reached, -1
            reached += 1
        if best[start] + score > best[end]:
            best[end], start_of[end], chosen[end] = best[start] + score, start, number
    for at in range(reached, length):
        if best[at] + unknown > best[at + 1]:
            best[at + 1], start_of[at + 1], chosen[at + 1] = best[at] + unknown, at, -1
    begins, pieces, at = [], [], length
    while at:
        pieces.append(chosen[at])
        at = start_of[at]
        begins.append(at)
    return begins[::-1], pieces[::-1]


def merge(starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Like best_path, but by merging: the two neighbours that form the best piece join, leftmost first, until none do."""
    width = int((ends - starts).max(initial=1)) + 1
    numbers = np.full(length * width, -1, "i4")
    numbers[starts * width + ends - starts] = np.arange(len(starts))
    # Equal scores share a rank, so that the leftmost of them comes first.
    ranks = np.unique(-scores, return_inverse=True)[1]
    pairs = ends - starts == 2
    size = length * width
    waiting = (ranks[pairs] * size + starts[pairs] * width + 2).tolist()
    heapify(waiting)
    number_at, rank_of = memoryview(numbers), memoryview(np.ascontiguousarray(ranks, "i8"))
    end_of, before = list(range(1, length + 1)), list(range(-1, length))
    while waiting:
        start, reach = divmod(heappop(waiting) % size, width)
        middle = end_of[start]
        end = start + reach
        # Passed over: one of the two has joined another piece since.
        if not start < middle < end or end_of[middle] != end:
            continue
        end_of[start], end_of[middle] = end, -1
        before[end] = start
        for left, right in ((before[start], end), (start, end_of[end] if end < length else -1)):
            if left >= 0 and 0 < right - left < width:
                number = number_at[left * width + right - left]
                if number >= 0:
                    heappush(waiting, rank_of[number] * size + left * width + right - left)
    begins, at = [], 0
    while at < length:
        begins.append(at)
        at = end_of[at]
    return begins, [number_at[at * width + end_of[at] - at] if end_of[at] - at < width else -1 for at in begins]


def log_total(starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, spelled: np.ndarray) -> float:
    """Natural log of the summed probability of all segmentations.

    ``spelled`` has, for every character, the log probability of writing it without a piece, or -inf.
    """
    total = [-inf] * (len(spelled) + 1)
    total[0] = 0.0

    def add(end: int, value: float) -> None:
        more, less = (value, total[end]) if value > total[end] else (total[end], value)
        total[end] = more if less == -inf else more + log1p(exp(less - more))

    alone = spelled.tolist()
    reached = 0
    for start, end, weight in zip(starts.tolist(), ends.tolist(), weights.tolist(), strict=True):
        while reached <= start:
            add(reached + 1, total[reached] + alone[reached])
            reached += 1
        add(end, total[start] + weight)
    for at in range(reached, len(alone)):
        add(at + 1, total[at] + alone[at])
    return total[-1]
