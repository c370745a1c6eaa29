"""Allow and block rules for web addresses, held as a sorted array of 64-bit digests.

A rule is a host and the start of a path, such as ``example.com/en/``; it fits its host with all
subdomains. The rules' xxhash64 digests lie sorted in one file, which every task maps into memory.
Each address is probed with its possible rules by binary search over whole batches; a hit counts
only if the stored rule text is the same, so colliding digests do no harm.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephyslake.session import checkpoint_root, ship_package, write_bytes

#: An example of hosts refused with all their subdomains where no rule decides, for use without a list of one's own.
BLOCKED_HOSTS = tuple(
    f"{name}.example.{top}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org")
)


def blocked_hosts(spark: SparkSession, path: str | None = None) -> Iterable[str]:
    """The hosts of a text file or a folder of them, one a line; blank lines and those that start with # don't count.

    The path defaults to the environment variable BLOCKED_HOSTS; without either, the example list is used.
    """
    path = path or os.environ.get("BLOCKED_HOSTS")
    if not path:
        return BLOCKED_HOSTS
    host = F.lower(F.regexp_replace("value", r"^\s+|[\s.]+$", ""))
    return [row["host"] for row in spark.read.text(path).select(host.alias("host")).filter("host != '' AND NOT startswith(host, '#')").distinct().collect()]


def pack(texts: Iterable[str]) -> bytes:
    """File of distinct texts by rising digest: their count, digests, where each text ends, and the texts."""
    entries = sorted((xxhash.xxh64_intdigest(text), text) for text in {text.encode() for text in texts})
    ends = np.cumsum([0, *(len(text) for _, text in entries)])
    numbers = np.array([len(entries), *(digest for digest, _ in entries), *ends], "<u8")
    return numbers.tobytes() + b"".join(text for _, text in entries)


@dataclass
class DigestArray:
    """The texts of one such file, mapped into memory, which all tasks of a machine share."""

    digests: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    @classmethod
    def open(cls, path: str) -> DigestArray:
        data = np.memmap(path, "u1", "r")
        n = int(data[:8].view("<u8")[0])
        numbers = data[8 : 8 * (2 * n + 2)].view("<u8")
        return cls(numbers[:n], numbers[n:], data[8 * (2 * n + 2) :])

    def text(self, i: int) -> bytes:
        return self.texts[int(self.ends[i]) : int(self.ends[i + 1])].tobytes()

    def path_lengths(self) -> list[int]:
        """The distinct lengths in bytes of what follows the host."""
        return sorted({len(text) - len(text.partition(b"/")[0]) for text in map(self.text, range(len(self.digests)))})

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Position of each key, or -1."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, keys), "<u8", len(keys))
        first, last = np.searchsorted(self.digests, wanted, "left"), np.searchsorted(self.digests, wanted, "right")
        found = np.full(len(keys), -1)
        for k in np.flatnonzero(first < last):
            found[k] = next((i for i in range(first[k], last[k]) if self.text(i) == keys[k]), -1)
        return found

    def longest(self, hosts: pd.Series, paths: pd.Series, lengths: list[int]) -> list[str | None]:
        """For each host and path, the longest text made of the host or a parent domain and the start of the path."""
        keys, owners = [], []
        for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            domain, path_bytes = host.encode(), path.encode()
            starts = [path_bytes[:n] for n in lengths if n <= len(path_bytes)]
            while domain:
                keys += [domain + start for start in starts]
                owners += [row] * len(starts)
                domain = domain.partition(b".")[2]
        best: list[bytes] = [b""] * len(hosts)
        for k in np.flatnonzero(self.find(keys) >= 0):
            best[owners[k]] = max(best[owners[k]], keys[k], key=len)
        return [text.decode() if text else None for text in best]


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds host (after the first ``://``, A to Z lower-cased) and path (up to ``?`` or ``#``); both empty without ``://``."""
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract("_rest", r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        pages.withColumn("_rest", rest)
        .withColumns({"host": F.translate(host, upper, upper.lower()), "path": F.regexp_extract(F.regexp_replace("_rest", r"^[^/?#]*", ""), r"^[^?#]*", 0)})
        .drop("_rest")
    )


def _shared_file(spark: SparkSession, data: bytes) -> str:
    """Gives every executor the file; returns the name under which tasks find it."""
    name = f"digests-{hashlib.sha1(data).hexdigest()}"
    target = os.path.join(checkpoint_root(spark), f"digests-{spark.sparkContext.applicationId}", name)
    write_bytes(spark, target, data)
    spark.sparkContext.addFile(target)
    return name


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked: Iterable[str] = BLOCKED_HOSTS, url: str = "url") -> DataFrame:
    """Adds host, path, rule and verdict (allow or block) to every row.

    ``rules`` maps a host with the start of a path to its verdict; of those that fit an address, the
    longest decides, of equally long ones that with the longer host. Where none fits, an address on a blocked host or its subdomains is blocked and
    any other, also a null or malformed one, is allowed, with a null rule. Columns named host, path,
    rule or verdict are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rule_file, blocked_file = _shared_file(spark, pack(rules)), _shared_file(spark, pack(blocked))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        given, refused = DigestArray.open(SparkFiles.get(rule_file)), DigestArray.open(SparkFiles.get(blocked_file))
        lengths = given.path_lengths()
        for hosts, paths in batches:
            found = given.longest(hosts, paths, lengths)
            bad = refused.longest(hosts, paths, [0])
            yield pd.DataFrame({"rule": found, "verdict": [rules[f] if f else "block" if b else "allow" for f, b in zip(found, bad, strict=True)]})

    judged = with_host_and_path(pages, url).withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
