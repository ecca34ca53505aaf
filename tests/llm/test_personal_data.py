"""Spans against a plain search with Python's patterns.  All addresses, numbers
and credentials here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from platewise.llm import personal_data as p

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute(text):
    spans = [(m.start(), k, kind, m.end()) for k, (kind, x) in enumerate(PATTERNS.items())
             for m in re.finditer(x, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))


def test_base_spans_match_plain_search(spark):
    rnd = random.Random(2)
    bits = ["a@b.c", "x.y@mail.example.org", "_d@e.f", "@", "1.2.3.4", "256.1.1.1", ".5.6", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "é", "😀", " ", " ", "00000000000000", ".", "-", "7", "ab", "\n",
            "0255.0.0.001", "+49 30 1234567890"]
    texts = ["".join(rnd.choices(bits, k=rnd.randint(0, 14))) for _ in range(600)]
    texts += [None, "", "1" * 50_000, "a" * 50_000, "+" + "1 " * 20_000, "99999999999.1.1.1", "1." * 9_000]
    texts += [", ".join(str(k) for k in range(1000, 21_000)), "é a@b.cd, 10.0.0.1; " * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = p.find_personal_data(docs).select("doc_id", p.spans_text(F.col("base")).alias("base"))
    assert {r.doc_id: r.base for r in found.collect()} == {k: brute(t) for k, t in enumerate(texts)}


def test_credentials_are_added(spark):
    rnd = random.Random(4)
    key = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    texts = [f'the token = "{key()}" is' for _ in range(50)] + [f"see chapter-{k}-of-the-long-story" for k in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in p.find_personal_data(docs).select("doc_id", p.spans_text(F.col("spans")).alias("spans")).collect()}
    assert all(found[k] == "secret:13:53" for k in range(50))
    assert not any(found[k] for k in range(50, 100))


def test_report_counts_each_kind(spark, tmp_path):
    texts = [None, "", "a@b.cd and c@d.ef", "1.2.3.4", "4111 1111 1111 1111 or +1 (555) 010-9999, x@y.zz",
             "+1 (555) 010-9999 +49 30 1234567890 10.0.0.1", 'token = "0123456789abcdef0123456789abcdef01234567"']
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in p.personal_data_report(spark, str(tmp_path)).collect():
        spans = brute(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            len(re.findall(kind, spans)) for kind in ("email", "ip", "card", "phone")]
        assert r.n_spans == len([x for x in r.spans.split(",") if x]) >= len([x for x in spans.split(",") if x])
