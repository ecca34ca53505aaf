"""Archives through both formats; all pages are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from platewise.llm import archives

HTTP = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"


def arc(version, records):
    about = f"{version} 0 test\n{' '.join(archives.FIELDS[version])}\n"
    more = "" if version == 1 else "200 - - 0 x.arc "
    out = f"filedesc://x.arc 0.0.0.0 1996 text/plain {more}{len(about)}\n{about}\n".encode()
    for url, block in records:
        out += f"{url} 192.0.2.1 19970203040506 text/html {more}{len(block)}\n".encode() + block + b"\n"
    return out


def test_round_trip(spark, tmp_path):
    same = b"x\r\n\r\nWARC/1.1\r\n\n" * 80  # looks like the end of a record
    pages = {1: same, 2: same, 3: b"", 4: b"small", 5: b"small", 6: "é\0".encode() * 900, 7: same}
    (tmp_path / "a.arc").write_bytes(arc(1, [(f"u:{k}", HTTP + pages[k]) for k in (1, 2, 3, 4)]))
    (tmp_path / "b.arc").write_bytes(arc(2, [(f"u:{k}", HTTP + pages[k]) for k in (7, 5, 6)]))
    records = archives.read_arc(spark, str(tmp_path))
    number = F.split("url", ":")[1].cast("int")
    found = archives.read_warc(spark, archives.convert(records, number)).collect()
    got = {int(r.url[2:]): r for r in found}
    assert len(found) == 7
    assert {k: (r.payload_bytes, r.payload_digest) for k, r in got.items()} == {
        k: (len(p), hashlib.sha1(p).hexdigest()) for k, p in pages.items()}
    assert {k for k, r in got.items() if r.record_type == "revisit"} == {1, 2}
    assert got[1].refers_to_url == got[2].refers_to_url == "u:7"
    assert all(bytes(r.payload) == pages[k] for k, r in got.items() if k not in (1, 2))


@pytest.mark.parametrize("content", [b"no archive\n", arc(1, [("u", b"abc")])[:-3], arc(1, []) + b"a b 3\nabc"])
def test_damaged_archives_are_reported(content):
    with pytest.raises(ValueError, match="name"):
        list(archives.arc_records("name", content))
