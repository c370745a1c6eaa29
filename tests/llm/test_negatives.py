"""Hard negatives against a search through all rows, with made-up vectors."""

import numpy as np

from ephyslake.llm.negatives import SuffixIndex, hard_negatives


def _plain(rows, step):
    kept = {}
    for key, vector, label in rows:
        if key is not None and vector is not None and label is not None:
            kept[key] = min(kept.get(key, (label, vector)), (label, vector))
    found = []
    for anchor in (key for key in kept if key % step == 0):
        label, query = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(query, vector)), key, other) for key, (other, vector) in kept.items() if len(vector) == len(query) and key != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [row for row in scored if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score][:3]
            found += [(anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(fits, 1)]
    return sorted(found)


def test_negatives_match_a_full_search(spark):
    random = np.random.default_rng(1)
    centers = random.normal(0, 90, (4, 20))
    labels = random.integers(0, 4, 600)
    vectors = (centers[labels % 2] * random.uniform(0.2, 1.5, (600, 1)) + random.normal(0, 60, (600, 20))).astype(int)
    rows = [(i, vector.tolist(), int(label)) for i, (vector, label) in enumerate(zip(vectors, labels, strict=True))]
    # Ties, repeated rows, missing values, zero vectors, other sizes, numbers too large for doubles, and a label of one row.
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(12)] + [rows[20], (40, [1] * 20, 3), (None, [1] * 20, 1), (2000, None, 1), (2010, [1] * 20, None)]
    rows += [(3000, [0] * 20, 1), (3001, [0] * 20, 1), (3010, [3, 4], 1), (3011, [3, 4], 1), (3012, [3, 3], 2), (3020, [], 1), (3021, [], 1), (3022, [], 2), (3030, [5] * 20, 99)]
    rows += [(3040 + i, [2**31 + i, 7, i], i % 2) for i in range(6)]
    table = spark.createDataFrame([(*row, "x", 1.0) for row in rows], "vec_id long, embedding array<long>, label int, v string, norm double")
    found = sorted(map(tuple, hard_negatives(table, lambda key: key % 10 == 0).collect()))
    assert len(found) > 300 and found == _plain(rows, 10)
    assert hard_negatives(table.limit(0), lambda key: key % 10 == 0).collect() == []


def test_index_finds_all_that_reach_a_threshold():
    random = np.random.default_rng(2)
    vectors = random.integers(-50, 50, (500, 30)).astype("f8") * random.uniform(0, 2, 30).round()
    index = SuffixIndex(vectors)
    for query in vectors[:20]:
        products = vectors @ query
        for least in (np.sort(products)[-3], np.median(products), 0, -np.inf):
            rows, scores = index.reaching(query, least)
            assert rows.tolist() == np.flatnonzero(products >= least).tolist() and scores.tolist() == products[rows].tolist()
