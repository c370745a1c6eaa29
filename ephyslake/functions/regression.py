"""Ordinary least squares from sums of products, in exact arithmetic.

The sums over all rows are whole numbers, which Spark adds up without rounding. What is left is one small
system of equations, however many rows there were. It is solved in fractions, so linearly dependent terms are
told from nearly dependent ones, and no digit is lost to terms of very different size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from ephyslake.functions.distributions import student_tails


def inverse(matrix: Sequence[Sequence[int]]) -> list[list[Fraction]] | None:
    """The inverse of a square matrix of whole numbers; None if it has none."""
    size = len(matrix)
    rows = [[Fraction(v) for v in row] + [Fraction(i == j) for j in range(size)] for i, row in enumerate(matrix)]
    for at in range(size):
        pivot = next((i for i in range(at, size) if rows[i][at]), None)
        if pivot is None:
            return None
        rows[at], rows[pivot] = rows[pivot], rows[at]
        lead = rows[at][at]
        rows[at] = [v / lead for v in rows[at]]
        for i in range(size):
            if i != at and (factor := rows[i][at]):
                rows[i] = [v - factor * w for v, w in zip(rows[i], rows[at], strict=True)]
    return [row[size:] for row in rows]


def fit(products: Sequence[Sequence[int]]) -> list[tuple[float, float, float | None, float | None]] | None:
    """Coefficient, standard error, t and two-sided p-value of each term.

    ``products`` has the sum of products of every two variables: the terms, the first of which is 1 in every
    row, and last the explained variable. None if there are too few rows, if terms depend on each other or
    if the explained variable has one value throughout. A fit without any residual has no t and no p-value.
    """
    terms = len(products) - 1
    rows, target = products[0][0], products[-1][-1]
    shared = [row[-1] for row in products[:-1]]
    if rows <= terms or rows * target == shared[0] ** 2:
        return None
    inverted = inverse([row[:-1] for row in products[:-1]])
    if inverted is None:
        return None
    coefficients = [sum(a * b for a, b in zip(row, shared, strict=True)) for row in inverted]
    degrees = rows - terms
    variance = (target - sum(a * b for a, b in zip(coefficients, shared, strict=True))) / degrees
    found = []
    for i, coefficient in enumerate(coefficients):
        error = math.sqrt(variance * inverted[i][i])
        t = float(coefficient) / error if error else None
        found.append((float(coefficient), error, t, None if t is None else student_tails(t, degrees)))
    return found
