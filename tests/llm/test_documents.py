"""Quality rules, shards, similar documents and repeated passages against plain versions."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from texts import LOWER, ODD_TEXTS, WORD, by_id, documents, story

from ephyslake.llm import jobs, passages, quality, sharding, similar
from ephyslake.llm.components import connected


def measured(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_measurements(spark):
    texts = [*ODD_TEXTS, "a b c d e f\nx #1 | <y>\nx #1 | <y>\na b c d e f", "same line\nsame line\nsame line"]
    found = by_id(quality.rule_ledger(documents(spark, texts)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(row[n] for n in names) for i, row in found.items()} == {i + 1: measured(t) for i, t in enumerate(texts)}
    assert quality.rule_ledger(documents(spark, [])).count() == 0


def test_verdicts_follow_the_measurements(spark, scratch):
    """At each limit of the current policy and just beyond it."""
    plain = [f"word{i}" for i in range(100)]
    repeats = " ".join([*plain[:15], *plain[:5], *plain[20:50]]), " ".join([*plain[:15], *plain[:5], *plain[20:49]])
    symbols = " ".join([*plain[:90], *["#"] * 10]), " ".join([*plain[:89], *["#|"], *["%"] * 9, "x"])
    texts = [None, " ".join(plain[:9]), " ".join(plain[:10]), *repeats, *symbols]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = by_id(jobs.quality_verdicts(spark, scratch))
    for i, text in enumerate(texts):
        words, _, signs, _, repeated = measured(text)
        failed = words < 10 or 5 * repeated > words
        kept = not failed and 10 * signs <= words
        assert (found[i + 1]["base_failed"], found[i + 1]["kept"]) == (failed, kept), text
    assert [found[i + 1]["kept"] for i in range(len(texts))] == [False, False, True, True, False, True, False]


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failure_bits long")
    assert ledger.filter(quality.passes("base")).count() == 2
    found = {row["rule"]: (row["failed"], row["rescued"]) for row in quality.ablation(ledger, "v1").collect()}
    assert found == {"few_words": (3, 2), "repeated_windows": (1, 0), "symbols": (1, 1)}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [*ODD_TEXTS, *(story(i * 100, 5 + i % 40) for i in range(400)), *["copy"] * 50]
    rows = sharding.assign_shards(documents(spark, texts), "doc_id", "text", 4).collect()
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
        text = (texts[row["doc_id"] - 1] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert sorted(row["doc_id"] for row in rows) == list(range(1, len(texts) + 1))
    assert all(sorted(row["slot"] for row in of) == list(range(len(of))) for of in shards.values())
    assert len({row["shard"] for row in rows if texts[row["doc_id"] - 1] == "copy"}) == 1
    assert sharding.assign_shards(documents(spark, []), "doc_id", "text", 4).count() == 0

    rows = sharding.assign_shards(documents(spark, [text for text in texts if len(text or "") < 1000]), "doc_id", "text", 4).collect()
    loads = Counter()
    for row in rows:
        loads[row["shard"]] += row["size"]
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) <= 16 + len("copy")


def test_longest_first_balances():
    placed = sharding.longest_first([(1, 7), (2, 5), (3, 4), (4, 4), (5, 4)], 2)
    loads = Counter()
    for unit, size in [(1, 7), (2, 5), (3, 4), (4, 4), (5, 4)]:
        loads[placed[unit]] += size
    assert sorted(loads.values()) == [11, 13]


def gram_sets(texts, width):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    return sets


def smallest_reachable(sets, percent):
    label = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * len(sets[i] | sets[j]):
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    return [x + 1 for x in label]


@pytest.mark.parametrize("ring_part", [512, 8])
def test_similar_documents_are_all_found(spark, monkeypatch, ring_part):
    """Also with copies edited so that some are similar to the first one only over others."""
    monkeypatch.setattr(similar, "RING_PART", ring_part)
    rng = np.random.default_rng(1)
    texts = [*ODD_TEXTS, *(story(40 * (i % 7), 7 + i % 5) for i in range(40))]
    for _ in range(60):
        words = story(0, 80).split()
        for place in rng.integers(0, 80, rng.integers(0, 6)):
            words[place] = f"x{rng.integers(0, 3)}"
        texts.append(" ".join(words))
    found = by_id(similar.similar_documents(documents(spark, texts), 4, 85))
    sets = gram_sets(texts, 4)
    assert [found[i + 1]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i + 1]["component_id"] for i in range(len(texts))] == smallest_reachable(sets, 85)
    assert similar.similar_documents(documents(spark, []), 4, 85).count() == 0


def test_slices_of_similar_sets_meet():
    similarity, rng = similar.Similarity(80), np.random.default_rng(2)
    for size in [*range(1, 60), 300, 2000]:
        one = np.unique(rng.integers(0, 2**63, size, "u8"))
        lost = similarity.most_different(size)
        two = np.unique(np.append(one, rng.integers(0, 2**63, lost, "u8")))
        assert similarity.holds(len(one), len(one), len(two))
        assert len(np.intersect1d(similarity.slice_keys(one), similarity.slice_keys(two)))


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (41, 50), (60, 60), (None, 3)]
    found = {row["node"]: row["component"] for row in connected(spark.createDataFrame(edges, "a long, b long")).collect() if row["node"] != row["component"]}
    assert found == {i: 0 for i in range(1, 31)} | {50: 40, 41: 40}


def test_repeated_passages_are_found_and_cut(spark):
    docs = documents(spark)
    found = passages.repeated_passages(docs)
    ranges = {(row["doc_id"], row["first_doc"]): (row["start_word"], row["end_word"]) for row in found.collect()}
    assert ranges[8, 7] == ranges[9, 7] == (0, 80)
    assert ranges[10, 7] == (30, 90)
    assert ranges[12, 11] == (0, 300)
    assert set(ranges) == {(8, 7), (9, 7), (10, 7), (12, 11)}
    kept = by_id(passages.without_passages(docs, found))
    assert set(range(1, 16)) - set(kept) == {8, 12}
    assert kept[10]["text"] == story(1000, 30) + " " + story(2000, 30)
    assert kept[9]["text"] == "more" and kept[13]["text"] == ODD_TEXTS[12] and kept[10]["n_words"] == "kept"
    assert passages.repeated_passages(documents(spark, [])).count() == 0


def test_equal_passage_is_found_behind_a_document_with_a_part_of_it(spark):
    texts = []
    for i in range(40):
        at = 100_000 * i
        passage = story(at, 60)
        texts += [story(at, 45) + " " + story(at + 1000, 60), story(at + 2000, 40) + " " + passage, passage + " " + story(at + 3000, 40)]
    found = by_id(passages.repeated_passages(documents(spark, texts)))
    assert {i: (row["start_word"], row["end_word"], row["first_doc"], row["first_start"], row["first_end"]) for i, row in found.items()} == {
        i: (0, 60, i - 1, 40, 100) for i in range(3, 121, 3)
    }


def test_near_passages_are_found_as_by_comparing_all(spark):
    texts = []
    for i in range(300):
        at, length = 100_000 * i, 50 + i % 3 * 5
        passage = story(at, length).split()
        changed = [*passage[: length // 2], f"changed{i}", *passage[length // 2 + 1 :]]
        texts += [" ".join([*part, story(at + 1000 * k, 70)]) for k, part in enumerate((passage[:35], passage, changed), 1)]
    grams = [{tuple(words[k : k + 5]) for k in range(len(words) - 74)} for words in (text.split() for text in texts)]
    alike = {(b + 1, a + 1) for i in range(0, 900, 3) for a, b in combinations(range(i, i + 3), 2) if 5 * len(grams[a] & grams[b]) >= 4 * len(grams[a] | grams[b])}
    found = {(row["doc_id"], row["first_doc"]) for row in passages.repeated_passages(documents(spark, texts)).collect()}
    assert len(alike) == 300 and found <= alike and len(found) >= 299


def test_nearly_equal_passage_is_one_passage():
    first, second = np.arange(200, dtype="u8"), np.arange(1000, 1200, dtype="u8")
    second[20:150] = first[10:140]
    second[80] = 7777
    assert passages.common_passages(first, second, 50, 80)[0] == (20, 150, 10, 140)


def test_rows_that_share_a_key_keep_passages_within_their_texts(spark):
    rows = [(1, story(0, 400)), (2, story(5000, 300) + " " + story(0, 90)), (2, "short"), (2, story(0, 60)), (None, story(0, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(docs)
    assert {(row["doc_id"], row["first_doc"]) for row in found.collect()} == {(2, 1)}
    assert passages.without_passages(docs, found).count() > 0


def test_ranges_outside_others():
    ranges, taken = np.array([(0, 10), (20, 30), (40, 41)]), np.array([(3, 5), (8, 22), (29, 35)])
    assert passages.outside(ranges, taken).tolist() == [[0, 3], [5, 8], [22, 29], [40, 41]]
    assert passages.outside(ranges, taken[:0]).tolist() == ranges.tolist() and len(passages.outside(taken, ranges + [-9, 9])) == 0


def test_overlapping_passages_make_one_stretch(spark):
    rows = [(9, 0, 60, 1, 5, 65), (9, 20, 100, 3, 0, 80), (9, 30, 90, 2, 0, 60), (9, 100, 150, 1, 65, 115), (8, 0, 50, 1, 0, 50)]
    found = spark.createDataFrame(rows, "doc_id long, start_word long, end_word long, first_doc long, first_start long, first_end long")
    assert sorted(map(tuple, passages.repeated_ranges(found).collect())) == [
        (8, 0, 50, 1, 0, 50, [1]), (9, 0, 100, 3, 0, 80, [1, 2, 3]), (9, 100, 150, 1, 65, 115, [1])
    ]
