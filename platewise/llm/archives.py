"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC archive starts with a ``filedesc`` record that says the version of its
header lines: five fields in version 1, ten in version 2.  Each record has such
a line, then as many bytes as its last field declares.  A WARC record is made of
each, with an identifier that depends only on the archive and the place in it,
the capture time, the block and its digests.

Of records with the same payload of at least ``least`` bytes, the one that ranks
highest becomes a ``response`` and the others ``revisit`` records that refer to
it and hold no payload.  Smaller payloads are always stored.  A line that is no
header of the archive's version, or a record cut off at the end, raises an error
that names the archive and the place.

Archives may be compressed with gzip; those written are.  They are read whole,
one at a time, so an archive has to fit in a task's memory; by custom they have
100 MB.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import keep, new_folder

LEAST_REVISIT = 1000
# Header fields of both versions; all but the first kind have no blanks.
FIELDS = {1: ["url", "ip", "date", "type", "length"],
          2: ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"]}
RECORD = ("archive string, place long, url string, ip string, date string, http binary, payload binary, "
          "payload_bytes long, payload_digest string")
_NAMES = [column.split()[0] for column in RECORD.split(", ")]


def _batch(rows: list[tuple], names: list[str], binary: set[str], whole: set[str]) -> pa.RecordBatch:
    kinds = [pa.binary() if n in binary else pa.int64() if n in whole else pa.string() for n in names]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)


def _in_batches(rows: Iterator[tuple], names: list[str], binary: set[str], whole: set[str],
                size: int = 200) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, names, binary, whole)
            held = []
    if held:
        yield _batch(held, names, binary, whole)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their blank line, and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC archive; see RECORD."""
    place, version = 0, None
    while place < len(content):
        if content[place:place + 1] == b"\n":
            place += 1
            continue
        end = content.find(b"\n", place)
        fields = content[place:end].decode("utf-8", "replace").split(" ")
        if version is None:
            if not fields[0].startswith("filedesc:"):
                raise ValueError(f"{name}: no ARC version block")
            version = int(content[end + 1:].split(b" ", 1)[0])
        elif len(fields) != len(FIELDS[version]):
            raise ValueError(f"{name}: no header of version {version} at byte {place}")
        length = int(fields[-1])
        block = content[end + 1:end + 1 + length]
        if len(block) < length:
            raise ValueError(f"{name}: the record at byte {place} is cut off")
        if not fields[0].startswith("filedesc:"):
            values = dict(zip(FIELDS[version], fields))
            http, payload = _split_http(block)
            yield (name, place, values["url"], values["ip"], values["date"], http, payload, len(payload),
                   hashlib.sha1(payload).hexdigest())
        place = end + 1 + length


def _content(data: pa.Scalar) -> bytes:
    raw = data.as_py()
    return gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC archives under ``path``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                yield from _in_batches(arc_records(name.as_py(), _content(content)), _NAMES,
                                       {"http", "payload"}, {"place", "payload_bytes"})

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(parse, RECORD)


def _warc_time(date: str) -> str:
    digits = (date + "19960101000000"[len(date):])[:14]
    return "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[k:k + 2] for k in range(4, 14, 2)))


def warc_record(row: dict) -> bytes:
    """One WARC record without the two line ends that follow it."""
    name = lambda archive, place: uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{place}").urn
    revisit = row["first"] is not None
    block = row["http"] + (b"" if revisit else row["payload"])
    sha1 = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{name(row['archive'], row['place'])}>"),
               ("WARC-Date", _warc_time(row["date"])), ("WARC-Target-URI", row["url"]), ("WARC-IP-Address", row["ip"]),
               ("WARC-Payload-Digest", sha1), ("X-Payload-Length", row["payload_bytes"]),
               ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode())]
    if revisit:
        first = row["first"]
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", f"<{name(first['archive'], first['place'])}>"),
                    ("WARC-Refers-To-Target-URI", first["url"])]
    headers += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + block


def convert(records: DataFrame, rank: F.Column, least: int = LEAST_REVISIT) -> str:
    """Write ``records`` (see RECORD) as WARC archives and return their folder.
    ``rank`` orders records with equal payloads; the place settles ties."""
    records = records.withColumn("_rank", F.struct(rank.alias("rank"), "archive", "place", "url"))
    same = (records.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
            .agg(F.max("_rank").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Digests first: the join moves no payloads, and a payload that very many
    # records have is one key on its short side.
    short = records.where(F.col("payload_bytes") >= least).select("payload_digest", "archive", "place", "_rank")
    later = keep(short.join(same, "payload_digest").where(F.col("_rank") != F.col("first"))
                 .select("archive", "place", "first"), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_batches(((warc_record(row),) for row in batch.to_pylist()), ["record"], {"record"}, set())

    path = new_folder(records.sparkSession, "warc")
    rows = records.drop("_rank").join(later, ["archive", "place"], "left")
    # Text output writes the bytes as they are, with two line ends after each.
    (rows.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
    return path


def warc_records(name: str, content: bytes) -> Iterator[tuple]:
    """(type, url, refers_to_url, http, payload, payload_bytes, digest in hex)."""
    place = 0
    while place < len(content):
        end = content.index(b"\r\n\r\n", place)
        lines = content[place:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"{name}: no WARC record at byte {place}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        length = int(headers["Content-Length"])
        http, payload = _split_http(content[end + 4:end + 4 + length])
        size = len(payload) if headers["WARC-Type"] == "response" else int(headers["X-Payload-Length"])
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{name}: the payload at byte {place} does not have its digest")
        yield (headers["WARC-Type"], headers["WARC-Target-URI"], headers.get("WARC-Refers-To-Target-URI"), http,
               payload, size, digest)
        place = end + 4 + length + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC archives under ``path``; digests are checked."""
    names = ["record_type", "url", "refers_to_url", "http", "payload", "payload_bytes", "payload_digest"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                yield from _in_batches(warc_records(name.as_py(), _content(content)), names, {"http", "payload"},
                                       {"payload_bytes"})

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(
        parse, "record_type string, url string, refers_to_url string, http binary, payload binary, "
               "payload_bytes long, payload_digest string")
