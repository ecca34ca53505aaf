"""Repeated passages of lines against a plain version, on rows made up here."""

import random

from platewise.llm.line_dedup import LONG_LINE, remove_repeated_lines


def brute(rows, size=3):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        lines, gone = [x for x in (text or "").split("\n") if x], set()
        span = min(size, len(lines))
        windows = [(k, span) for k in range(len(lines) - span + 1) if span]
        windows += [(k, 1) for k, line in enumerate(lines) if len(line.encode()) >= LONG_LINE and span > 1]
        for k, n in windows:
            window = tuple(lines[k:k + n])
            if window in seen:
                gone |= set(range(k, k + n))
            seen.add(window)
        kept, place = [], 0
        for line in (text or "").split("\n"):
            if not line or place not in gone:
                kept.append(line)
            place += bool(line)
        out[doc] = (text if text is None else "\n".join(kept), len(gone))
    return out


def test_matches_plain_version(spark):
    rnd = random.Random(1)
    rows = [(k, "\n".join(rnd.choices(["a", "B", "b", "é", "", "long line"], k=rnd.randint(0, 25))))
            for k in range(60)]
    rows += [(70, None), (71, ""), (None, "a\nb\nlong line\na")]
    docs = spark.createDataFrame([(d, t, 5) for d, t in rows], "doc_id long, text string, starts int")
    got = remove_repeated_lines(docs)
    assert {r.doc_id: (r.text, r.lines_removed) for r in got.collect()} == brute(rows)
    assert got.columns == ["doc_id", "text", "starts", "lines_removed"]


def test_repeated_rows_keep_their_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc")] * 2, "doc_id long, text string")
    assert [r.text for r in remove_repeated_lines(docs).collect()] == ["a\nb\nc"] * 2


def test_short_texts_and_long_lines(spark):
    long = "many words " * 30
    rows = [(1, "a\nb"), (2, "a\nb"), (3, "a"), (4, f"x\n{long}\ny"), (5, f"p\nq\n{long}\nr"), (6, long), (7, "a\nc\nd"),
            (8, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == dict(rows) | {2: "", 5: "p\nq\nr", 6: "", 8: ""}
    mixed = [(k, "\n".join(random.Random(k).choices(["a", "b", long, long + "x", ""], k=k % 9))) for k in range(60)]
    docs = spark.createDataFrame(mixed, "doc_id long, text string")
    assert {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(docs).collect()} == brute(mixed)
