"""Merkle fingerprints: equal texts, edited ones, and where they differ."""

import hashlib

from pyspark.sql import functions as F
from texts import story

from ephyslake.llm import fingerprints as fp


def _rows(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in texts], "doc_id long, text string, tree string")


def test_edits_and_likeness_match_a_plain_version(spark):
    # Made-up texts, with gaps between the ids, equal texts, and null, empty and very long ones.
    texts = [(3 * i, story(1000 * i, 40 + 9 * i)) for i in range(40)]
    texts += [(1000, None), (1001, ""), (1002, story(5000, 85)), (1003, "ä\U0001f600b" * 5), (1004, "word" * 50_000), (1005, "\n\n \n")]
    found = {row["doc_id"]: row for row in fp.compare_with_edits(_rows(spark, texts)).collect()}
    assert len(found) == len(texts)
    for (key, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        text, following, row = text or "", following or "", found[key]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)
        assert 0 <= row["near_next"] <= 1 and (row["near_edited"] == 1) == (text == edited)
        if len(text.split()) > 60:
            assert row["near_edited"] > 0.5 > row["near_next"]
    assert found[15]["fingerprint"] == found[1002]["fingerprint"] and found[1000]["fingerprint"] == found[1001]["fingerprint"]
    assert len({row["fingerprint"] for row in found.values()}) == len({text or "" for _, text in texts})


def test_repeated_and_missing_keys(spark):
    rows = fp.compare_with_edits(_rows(spark, [(1, "aaaa"), (1, "aaaa"), (2, "cccc"), (2, "bbbb"), (None, "dddd")])).collect()
    assert sorted((row["doc_id"], row["edited_sha256"]) for row in rows) == sorted(
        (key, hashlib.sha256(text.encode()).hexdigest()) for key, text in [(1, "aaab"), (1, "aaab"), (2, "ccca"), (2, "bbba")]
    )
    assert fp.compare_with_edits(_rows(spark, [])).collect() == []


def test_branches_locate_an_edit(spark):
    lines = [story(1000 * i, 30) + "\n" for i in range(60)]
    changed = [*lines[:41], lines[41].replace(" ", " new ", 1), *lines[42:]]
    both = spark.createDataFrame([("".join(lines), "".join(changed))], "a string, b string")
    trees = both.select(fp.merkle_tree(F.col("a")).alias("a"), fp.merkle_tree(F.col("b")).alias("b"))
    places, nothing, sections = trees.select(fp.edited_places(F.col("b"), F.col("a")), fp.edited_places(F.col("a"), F.col("a")), "b.sections").first()
    assert nothing == [] and len(places) == 1 and len(sections) > 2
    before = sum(len(section["paragraphs"]) for section in sections[: places[0]["section"]])
    assert before + places[0]["paragraph"] == 41 and 0 in places[0]["passages"]
