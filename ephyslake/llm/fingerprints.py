"""Fingerprints of texts as Merkle trees over their passages, paragraphs and sections.

The leaves are short passages: at most twelve words, ending with a sentence or a line. The passages of
a line make a paragraph, and some paragraphs a section. Every node's digest covers those of its
children, up to one root for the whole text. So equal roots mean equal texts, and a comparison of
two texts only looks into the branches whose digests differ.

All functions build Column expressions; a null text has the tree of an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ephyslake.llm.tables import saved

#: Up to eleven words that end no sentence or line, then one word more, each with the blanks after it.
PASSAGE = r"(?:\S*+(?<![.!?])[^\S\n]++){0,11}+\S*+\s*+"
#: One paragraph in so many, chosen by its digest, ends a section, wherever in the text it stands.
SECTION = 8


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _grouped(items: Column, closes: Callable[[Column], Column]) -> Column:
    """The items in order, as arrays that each end with an item that closes one, or with the last item."""

    def cut(items: Column) -> Column:
        last = F.size(items) - 1
        ends = F.filter(F.transform(items, lambda item, i: F.when(closes(item) | (i == last), i)), lambda end: end.isNotNull())
        start = lambda ends, j: F.coalesce(F.get(ends, j - 1) + 1, F.lit(0))
        return _bind(ends, lambda ends: F.transform(ends, lambda end, j: F.slice(items, start(ends, j) + 1, end + 1 - start(ends, j))))

    return _bind(items, cut)


def merkle_tree(text: Column) -> Column:
    """A text's tree: root (64 hexadecimal digits) and sections (digest, paragraphs (digest, passages (digests)))."""
    passages = F.array_remove(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0)), "")
    leaves = F.transform(passages, lambda passage: F.struct(F.xxhash64(passage).alias("digest"), passage.endswith("\n").alias("ends")))
    paragraphs = F.transform(
        _grouped(leaves, lambda leaf: leaf["ends"]),
        lambda leaves: F.struct(F.xxhash64(leaves["digest"]).alias("digest"), leaves["digest"].alias("passages")),
    )
    sections = F.transform(
        _grouped(paragraphs, lambda paragraph: F.pmod(paragraph["digest"], F.lit(SECTION)) == 0),
        lambda paragraphs: F.struct(F.xxhash64(paragraphs["digest"]).alias("digest"), paragraphs.alias("paragraphs")),
    )
    root = lambda sections: F.sha2(F.array_join(sections["digest"].cast("array<string>"), ","), 256)
    return _bind(sections, lambda sections: F.struct(root(sections).alias("root"), sections.alias("sections")))


def passages_of(tree: Column) -> Column:
    """The digests of all passages of a tree, in order."""
    return F.flatten(F.transform(tree["sections"], lambda section: F.flatten(section["paragraphs"]["passages"])))


def fingerprint(tree: Column) -> Column:
    """A tree as text: its root, then eight hexadecimal digits for each passage."""
    digits = F.transform(passages_of(tree), lambda digest: F.lower(F.lpad(F.hex(digest.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")))
    return F.concat(tree["root"], F.lit(":"), F.array_join(digits, ""))


def likeness(tree: Column, other: Column) -> Column:
    """The share of the distinct passages of two texts that both have: 1 for equal texts, 0 without a common passage."""
    both = F.struct(F.array_distinct(passages_of(tree)).alias("a"), F.array_distinct(passages_of(other)).alias("b"))
    share = lambda of: 2.0 * F.size(F.array_intersect(of["a"], of["b"])) / (F.size(of["a"]) + F.size(of["b"]))
    return F.when(tree["root"] == other["root"], F.lit(1.0)).otherwise(_bind(both, share))


def edited_places(tree: Column, other: Column) -> Column:
    """Where a text differs from another: (section, paragraph, passages), counted from 0, of each paragraph that the other lacks.

    ``passages`` holds the numbers of those of its passages that occur nowhere in the other text; it
    is empty where known passages were only put together anew. Sections and paragraphs that the other
    text also has aren't looked into. Passages that the other text has besides are found by asking
    the other way round.
    """

    def places(new: Column) -> Column:
        def in_section(section: Column, s: Column) -> Column:
            found = F.transform(section["paragraphs"], lambda paragraph, p: F.when(
                F.array_contains(new["paragraphs"], paragraph["digest"]),
                F.struct(s.alias("section"), p.alias("paragraph"), numbers(paragraph["passages"], new["passages"]).alias("passages")),
            ))
            return F.when(F.array_contains(new["sections"], section["digest"]), F.filter(found, lambda place: place.isNotNull()))

        return F.flatten(F.filter(F.transform(tree["sections"], in_section), lambda found: found.isNotNull()))

    numbers = lambda digests, new: F.filter(F.transform(digests, lambda digest, i: F.when(F.array_contains(new, digest), i)), lambda i: i.isNotNull())
    paragraphs = lambda tree: F.flatten(F.transform(tree["sections"], lambda section: section["paragraphs"]["digest"]))
    return _bind(F.struct(
        F.array_except(tree["sections"]["digest"], other["sections"]["digest"]).alias("sections"),
        F.array_except(paragraphs(tree), paragraphs(other)).alias("paragraphs"),
        F.array_except(passages_of(tree), passages_of(other)).alias("passages"),
    ), places)


def successors(rows: DataFrame, key: str) -> DataFrame:
    """Each row with the next larger key as ``next``, and the smallest one after the largest. Keys must be distinct.

    Rows are dealt to tasks by ranges of the key. What crosses their borders is one key for each task.
    """
    placed = saved(rows.repartitionByRange(key).withColumn("_part", F.spark_partition_id()))
    firsts = placed.groupBy("_part").agg(F.min(key).alias("first"))
    smallest = F.min("first").over(Window.partitionBy())
    after = firsts.select("_part", F.coalesce(F.lead("first").over(Window.orderBy("_part")), smallest).alias("_after"))
    following = F.lead(key).over(Window.partitionBy("_part").orderBy(key))
    return placed.join(F.broadcast(after), "_part").withColumn("next", F.coalesce(following, "_after")).drop("_part", "_after")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts, of edited versions of them, and how alike they are.

    A text is edited by replacing its last quarter with as many characters from the start of the next
    text by ascending key (after the last: the first). Returns the key, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. Rows with a null key are left out; of
    rows that share a key, each is compared with the same next text, the least in text order of those
    with the next key. Other columns are ignored.
    """
    docs = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = docs.withColumn("tree", merkle_tree(F.col("text")))
    quarter = lambda length: F.floor(length / 4).cast("int")
    order = successors(docs.groupBy("doc").agg(F.max(F.length("text")).alias("longest")), "doc")
    links = order.select(F.col("doc").alias("before"), F.col("next").alias("doc"), quarter(F.col("longest")).alias("most"))
    heads = rows.join(links, "doc").groupBy(F.col("before").alias("doc")).agg(F.min(F.struct(F.expr("substring(text, 1, most)").alias("head"), "tree")).alias("next"))
    length = F.length("text")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 4) as int))"), F.expr("substring(next.head, 1, cast(floor(char_length(text) / 4) as int))"))
    both = rows.join(heads, "doc").withColumn("edited", edited).withColumn("edited_tree", merkle_tree(F.col("edited")))
    return both.select(
        F.col("doc").alias(key), length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("tree")).alias("fingerprint"), fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"), likeness(F.col("tree"), F.col("next.tree")).alias("near_next"),
    )
