"""Archives, address rules and vector search against plain versions, and the whole pipeline."""

import base64
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import LOWER, ODD_TEXTS, by_id, documents, story

from ephyslake.llm import archives, jobs, urls, vectors

V1 = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 20\n1 0 test\nURL IP ...\n\n"
V2 = b"filedesc://b.arc 0.0.0.0 20010203040506 text/plain 20\n2 0 test\nURL IP ...\n\n"


def record(version: int, key: int | None, payload: bytes, url: str = "http://a/b c") -> bytes:
    head = b"HTTP/1.1 200 OK\r\n" + (b"X-Key: %d\r\n" % key if key is not None else b"") + b"\r\n"
    more = "" if version == 1 else " 200 - - 0 b.arc"
    return f"{url} 1.2.3.4 20010203040506 text/html{more} {len(head) + len(payload)}\n".encode() + head + payload + b"\n"


def test_archives_survive_conversion(spark, scratch):
    """Both versions, equal, empty and binary payloads, a record without a key, and one cut short."""
    payloads = {1: b"same", 2: b"same", 3: b"", 4: b"", 5: b"\xff\x00WARC/1.1\r\n\r\n", 6: b"same"}
    one = V1 + b"".join(record(1, key, payloads[key]) for key in (1, 3, 5)) + b"noise\n"
    two = V2 + b"".join(record(2, key, payloads[key]) for key in (6, 2, 4)) + record(2, None, b"same") + record(2, 7, b"cut off")[:-5]
    files = spark.createDataFrame([("a.arc", bytearray(one)), ("b.arc", bytearray(two)), ("empty.arc", bytearray())], "path string, content binary")
    archives.convert_archives(files, f"{scratch}/warc", "X-Key")
    found = archives.read_warc(spark, f"{scratch}/warc", "X-Key").collect()
    assert len(found) == 8 and [row["record_type"] for row in found if row["key"] is None] == ["response"]
    by_key = {row["key"]: row for row in found if row["key"] is not None}
    for key, payload in payloads.items():
        last = max(k for k, p in payloads.items() if p == payload)
        assert by_key[key]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert by_key[key]["payload_bytes"] == len(payload)
        assert (by_key[key]["record_type"], by_key[key]["refers_to"]) == (("response", None) if key == last else ("revisit", last))
    assert by_key[7]["payload_bytes"] == 3


def test_longest_rule_decides(spark):
    addresses = [
        "http://A.Example.com/en/1", "https://www.example.com/en/?q", "x://example.com", "http://notexample.com/en/", "http://shop.free-bets.example.org/a",
        "http://ok.org/", None, "", "no address", "http://:80/", "http://é.net/es/ü#f",
    ]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(addresses)], "page_id int, url string, rule string")
    found = by_id(urls.judge_urls(pages, rules), "page_id")
    assert [found[i]["rule"] for i in range(11)] == ["example.com/en/", "www.example.com/en/", None, "com/", None, None, None, None, None, None, "net/es/"]
    assert [found[i]["verdict"] for i in range(11)] == ["block", "allow", "allow", "allow", "block", *["allow"] * 5, "block"]
    assert found[0]["host"] == "a.example.com" and found[0]["path"] == "/en/1"


def plain_verdict(url, rules, blocked):
    """By trying every rule, and every blocked host, on the address."""
    _, mark, rest = (url or "").partition("://")
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest if mark else "", re.S).groups()
    host = host.translate(LOWER)
    under = lambda domain: host == domain or host.endswith("." + domain)
    fits = [rule for rule in rules if under(rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
    rule = max(fits, key=lambda rule: (len(rule), rule.index("/")), default=None)
    return host, path, rule, rules[rule] if rule else "block" if any(map(under, blocked)) else "allow"


def test_verdicts_equal_trying_every_rule(spark):
    rng = np.random.default_rng(6)
    pick = lambda *parts: str(rng.choice(parts))
    rules = {"com/": "allow", "b.com/en/": "block", "a.b.com/en/": "allow", "net/es/": "block", "a.net/e": "allow", "b.com/en/x": "allow"}
    blocked = ["a.org", "b.a.org", "c.com", "net"]
    addresses = [
        pick("http://", "x://", "", "://") + pick("", "a.", "B.", "a.b.", "xa.") + pick("a", "b", "C", "") + pick(".com", ".net", ".org", ".")
        + pick("", "/", "/en", "/en/", "/es/", "/e") + pick("", "x", "?/en/", "#://a.org/", "/é\n/")
        for _ in range(1500)
    ]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    found = by_id(urls.judge_urls(pages, rules, blocked), "page_id")
    assert {i: tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) for i in found} == {
        i: plain_verdict(url, rules, blocked) for i, url in enumerate(addresses)
    }


def test_blocked_hosts_come_from_a_list(spark, scratch, monkeypatch):
    spark.createDataFrame([("# unwanted",), (" Bad.Test. ",), ("",), ("worse.test",)], "value string").write.text(f"{scratch}/hosts")
    addresses = ["http://a.bad.test/x", "http://worse.test", "http://good.test/", "http://spam-farm.example.com/"]
    spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    monkeypatch.setenv("BLOCKED_HOSTS", f"{scratch}/hosts")
    monkeypatch.setattr(jobs, "URL_RULES", {"other.test/": "block"})
    found = by_id(jobs.url_verdicts(spark, scratch), "page_id")
    assert [found[i]["verdict"] for i in range(4)] == ["block", "block", "allow", "allow"]


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda text: len(text))
    (tmp_path / "rules").write_bytes(urls.pack(["aa/", "bb/", "c/"]))
    rules = urls.DigestArray.open(str(tmp_path / "rules"))
    assert [rules.text(i) if i >= 0 else None for i in rules.find([b"bb/", b"aa/", b"xx/", b"c/"])] == [b"bb/", b"aa/", None, b"c/"]


@pytest.mark.parametrize("group_rows", [16_384, 20])
def test_highest_products(spark, monkeypatch, group_rows):
    """Unlike lengths, near and far directions, ties, zeros and vectors that take no part."""
    monkeypatch.setattr(vectors, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(4)
    values = rng.normal(size=(150, 6)) * rng.choice([0.01, 1, 30], (150, 1))
    values[40:60] = values[40]
    values[70] = 0
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(500, None), (510, [1.0, None, 0, 0, 0, 0]), (520, [float("nan")] * 6), (530, [float("inf")] * 6), (540, [1.0, 2.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v]) for i, v in rows + odd], "vec_id long, embedding array<double>")
    found = vectors.top_products(vectors.scaled_integers(table, "embedding", 1024), lambda key: F.col(key) % 10 == 0, k=5).collect()
    whole, expected = np.floor(values * 1024), set()
    for query in range(0, 150, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != query][:5]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(row) for row in found} == expected


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    import corpus_pipeline

    clean = [story(100_000 + 1000 * i, 120) for i in range(5)]
    texts = [*ODD_TEXTS, *clean, clean[0] + " again", story(50_000, 60) + " " + clean[1].split(" ", 20)[20] + " " + story(60_000, 60)]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, scratch)
        if name != "packed_sequences":
            assert rows.columns == docs.columns
        rows.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {row["doc_id"] for row in docs.select("doc_id").collect()}
    first = len(ODD_TEXTS) + 1
    assert set(range(first, first + 5)) <= kept["packed_sequences"]
    assert not {1, 2, 3, 4, 5, 11, 12} & kept["quality_rules"]
    assert first + 5 in kept["quality_rules"] - kept["similar_documents"] and {7, 8} & kept["similar_documents"] == {7}
    shorter = by_id(spark.read.parquet(f"{scratch}/repeated_passages"))[first + 6]["text"]
    assert shorter == story(50_000, 60) + " " + story(60_000, 60)
