"""Conversion of legacy ARC web archives to WARC, and reading WARC files back.

ARC files of version 1 and 2 differ in the fields of their header lines; the version block at the
start of a file names them. Each record is cut out by its declared length and gets what WARC wants
beyond that: an identifier, an ISO timestamp, a record type and digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ephyslake.llm.tables import stored
from ephyslake.session import ship_package

#: Fields of a record's header line, by the version in the file's version block.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"
#: Records in a WARC file at most, so that a reader can hold a whole file.
RECORDS_PER_FILE = 5_000
RECORD_SCHEMA = (
    "record_id string, kind string, uri string, ip string, date string, mime string, key long, truncated boolean, "
    "head binary, payload binary, payload_digest string, block_digest string, head_digest string"
)


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def unzipped(data: bytes) -> bytes:
    """The bytes of a file that may be gzipped, in one member or in many."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data) + member.flush())
        data = member.unused_data
    return b"".join(parts) if parts else data


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes, bool]]:
    """Offset, header fields, content and whether it is cut short, for every record of an ARC file.

    A line that isn't a header (bad length, too few fields) is skipped. Extra blanks in a line
    belong to the address, which comes first.
    """
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        values = data[at:end].rstrip(b"\r").rsplit(b" ", len(fields) - 1)
        if values[0].startswith(b"filedesc:"):
            values = data[at:end].rstrip(b"\r").split(b" ")
            fields = ARC_FIELDS.get(data[end + 1 : end + 2], fields)
            header = dict(zip(("url", "ip", "date", "mime"), (v.decode("utf-8", "replace") for v in values), strict=False))
            header["length"] = values[-1].decode("utf-8", "replace")
        elif len(values) == len(fields):
            header = dict(zip(fields, (v.decode("utf-8", "replace") for v in values), strict=True))
        else:
            at = end + 1
            continue
        if not header["length"].isdecimal():
            at = end + 1
            continue
        length = int(header["length"])
        content = data[end + 1 : end + 1 + length]
        yield at, header, content, len(content) < length
        at = end + 1 + length


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing blank line, and payload; content without a status line is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, blank, payload = content.partition(b"\r\n\r\n")
    return head + blank, payload


def header_value(head: bytes, name: str) -> str | None:
    """Value of the first header line of that name, in any case."""
    wanted = name.lower().encode()
    for line in head.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == wanted:
            return value.strip().decode("utf-8", "replace")
    return None


def iso_date(date: str) -> str:
    """ISO form of an ARC timestamp of 8 to 14 digits; the start of 1970 for anything else."""
    digits = date if date.isdecimal() and 8 <= len(date) <= 14 else "19700101"
    digits = digits.ljust(14, "0")
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def parse_archives(archives: DataFrame, key_header: str) -> DataFrame:
    """One row for each record of ARC files given as (path, content), as read by Spark's binaryFile source.

    key is the whole number in the named HTTP header, null where there is none. Identifiers follow
    from the file's path and the record's place, so a repeated run gives the same ones.
    """
    ship_package(archives.sparkSession)
    columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for offset, header, block, cut in arc_records(unzipped(bytes(content or b""))):
                    head, payload = split_http(block)
                    kind = "warcinfo" if header["url"].startswith("filedesc:") else "response" if head else "resource"
                    key = header_value(head, key_header) or ""
                    rows.append((
                        str(uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset}")), kind, header["url"], header["ip"], iso_date(header["date"]),
                        header["mime"], int(key) if key.lstrip("-").isdecimal() else None, cut, head, payload,
                        digest(payload), digest(block), digest(head),
                    ))
                yield pd.DataFrame(rows, columns=columns).astype({"key": "Int64"})

    return archives.select("path", "content").mapInPandas(parse, RECORD_SCHEMA)


def _header(*lines: tuple[str, Column | str]) -> Column:
    """Header lines, leaving out those with a null value."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit("")) for name, value in lines))


def convert_archives(archives: DataFrame, folder: str, key_header: str, least_bytes: int = 0) -> None:
    """Write the records of ARC files as gzipped WARC files into a new folder.

    Of responses with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    key keeps the payload; the others become revisits that refer to it. Responses without a key
    stay as they are. An empty input writes a folder without records.
    """
    records = stored(parse_archives(archives, key_header))
    shared = F.when((F.col("kind") == "response") & F.col("key").isNotNull() & (F.length("payload") >= least_bytes), F.col("payload_digest"))
    kept = (
        records.select(shared.alias("shared"), "key", "record_id", "uri", "date").filter("shared IS NOT NULL")
        .groupBy("shared").agg(F.max(F.struct("key", "record_id", "uri", "date")).alias("kept"))
    )
    rows = records.withColumn("shared", shared).join(kept, "shared", "left")
    again = F.col("kept").isNotNull() & (F.col("kept.record_id") != F.col("record_id"))
    body = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    urn = lambda name: F.concat(F.lit("<urn:uuid:"), F.col(name), F.lit(">"))
    header = _header(
        ("WARC-Type", F.when(again, "revisit").otherwise(F.col("kind"))),
        ("WARC-Record-ID", urn("record_id")),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.when(F.col("kind") != "warcinfo", F.col("uri"))),
        ("WARC-IP-Address", F.when(F.col("kind") != "warcinfo", F.col("ip"))),
        ("WARC-Refers-To", F.when(again, urn("kept.record_id"))),
        ("WARC-Refers-To-Target-URI", F.when(again, F.col("kept.uri"))),
        ("WARC-Refers-To-Date", F.when(again, F.col("kept.date"))),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("WARC-Truncated", F.when(F.col("truncated"), "length")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.when(again, F.col("head_digest")).otherwise(F.col("block_digest")))),
        ("Content-Type", F.when(F.col("kind") == "response", "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.length(body).cast("string")),
    )
    # Every record ends with two line ends, which the text writer puts after each row.
    record = F.concat(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n")).cast("binary"), body).cast("string")
    rows.select(record.alias("value")).write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(folder)


def warc_records(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of every record of a WARC file, cut by the declared lengths."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start) + 4
        length = int(header_value(data[start:end], "Content-Length") or 0)
        yield data[start:end], data[end : end + length]
        at = end + length


def read_warc(spark: SparkSession, folder: str, key_header: str) -> DataFrame:
    """Responses and revisits of a folder of WARC files: key, payload_bytes, payload_digest, record_type, refers_to.

    Digests of responses are computed from the payload read; a record whose payload doesn't match its
    header raises an error. A revisit has its response's payload size, and refers_to is that response's key.
    """
    ship_package(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for header, block in warc_records(unzipped(bytes(content))):
                    kind = header_value(header, "WARC-Type")
                    if kind not in ("response", "revisit"):
                        continue
                    head, payload = split_http(block)
                    said = (header_value(header, "WARC-Payload-Digest") or "").removeprefix("sha1:")
                    if kind == "response" and digest(payload) != said:
                        raise ValueError(f"damaged record {header_value(header, 'WARC-Record-ID')}")
                    key = header_value(head, key_header)
                    rows.append((header_value(header, "WARC-Record-ID"), header_value(header, "WARC-Refers-To"), key and int(key), len(payload), said, kind))
                yield pd.DataFrame(rows, columns=["record_id", "response_id", "key", "bytes", "payload_digest", "record_type"]).astype({"key": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt.gz").load(folder).select("content")
    records = stored(files.mapInPandas(parse, "record_id string, response_id string, key long, bytes long, payload_digest string, record_type string"))
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("key").alias("refers_to"), F.col("bytes").alias("full_bytes")
    )
    return records.join(responses, "response_id", "left").select(
        "key", F.coalesce("full_bytes", "bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
