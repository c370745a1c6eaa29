"""Small tables made up for the tests, with the odd rows that every job must bear."""

from __future__ import annotations

import re

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def story(start: int, words: int) -> str:
    """Words that no other story with a distant start has."""
    return " ".join(f"w{start + i}" for i in range(words))


#: Null, empty and blank texts, repeated texts, one word, other scripts, and a very long text.
ODD_TEXTS = [
    None, "", " \t\n", "one", "ONE", "Ünï çode\u00a0text 日本語 😀", story(0, 80), story(0, 80), story(0, 80) + " more",
    story(1000, 30) + " " + story(0, 60) + " " + story(2000, 30), "for " * 300, "for " * 300, story(5000, 30000), "a  b\n\n c\r\n",
    story(9000, 9),
]
SCHEMA = "doc_id long, text string, n_words string, row int, size double, pivot int"


def documents(spark, texts=ODD_TEXTS):
    """Texts with ids from 1, and further columns whose names jobs use themselves."""
    return spark.createDataFrame([(i + 1, text, "kept", None, 0.5, 7) for i, text in enumerate(texts)], SCHEMA)


def by_id(rows, key="doc_id"):
    return {row[key]: row for row in rows.collect()}
