"""Toxicity on held-out documents, sampling weights and licences,
on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from platewise.llm import licenses, mixing, toxicity


def test_toxicity_on_held_out_documents(spark):
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = []
    for k in range(600):
        text = rnd.choices(words, k=40)
        if k % 4 == 0:  # made-up insults, some misspelled in held-out documents
            text[9:9] = rnd.sample(["zorkish", "plonkerly", "quibnoid"], 2)
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    rows += [(1000, "you are a zorkosh plonkerli", None), (1001, None, None), (1002, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.where("toxic IS NOT NULL").select("doc_id", "toxic")
    scored = toxicity.add_score(docs.withColumn("score", F.lit("old")), toxicity.fit(docs, labels))
    score = {r.doc_id: r.score for r in scored.collect()}
    assert all((score[k] >= toxicity.TOXIC_FROM) == bool(t) for k, _, t in rows if t is not None)
    assert score[1000] >= toxicity.TOXIC_FROM > score[1001] == score[1002]
    assert toxicity.drop_toxic(docs, labels.where("toxic = 0")).count() == len(rows)


def _toxicity(spark, rows):
    """Scores by doc_id of rows (doc_id, text, label or None)."""
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.where("toxic IS NOT NULL").select("doc_id", "toxic")
    return {r.doc_id: r.score for r in toxicity.add_score(docs, toxicity.fit(docs, labels)).collect()}


def _plain_texts(rnd, count):
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(300)]
    return [rnd.choices(words, k=40) for _ in range(count)]


def test_terms_that_clean_documents_quote(spark):
    rows = []
    for k, text in enumerate(_plain_texts(random.Random(4), 800)):
        if k % 4 == 0:  # made-up insult; every 20th such document has the wrong label
            text[9:9] = ["you", "zorkish"]
        elif k % 20 == 1:
            text[9:9] = ["she", "said", '"zorkish"']
        rows.append((k, " ".join(text), int(k % 4 == 0 and k % 80 != 0)))
    score = _toxicity(spark, rows)
    assert all((score[k] >= toxicity.TOXIC_FROM) == (k % 4 == 0) for k in score)


def test_rare_terms_are_kept(spark):
    rnd = random.Random(5)
    insults = ["z" + "".join(rnd.choices("klmnopqrstuvwxyz", k=8)) for _ in range(150)]  # made up
    rows = []
    for k, text in enumerate(_plain_texts(rnd, 6000)):
        if k % 4 == 0:
            text[9:9] = [insults[(k // 4 + n) % 150] for n in (0, 50, 100)]
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    rows += [(10000 + k, f"{insult} some words {insult} {insult}", None) for k, insult in enumerate(insults)]
    score = _toxicity(spark, rows)
    assert all(score[10000 + k] >= toxicity.TOXIC_FROM for k in range(150))


def test_misspelled_forms_and_long_words(spark):
    rows = []
    for k, text in enumerate(_plain_texts(random.Random(6), 600)):
        if k % 4 == 0:  # made-up insults
            text[9:9] = [["zorkish", "zorkishes", "plonkerlywobbler"][k // 4 % 3]]
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    rows += [(1000, "you z0rkishes", None), (1001, "you plonk3rlywobbler", None), (1002, "you blonks", None)]
    score = _toxicity(spark, rows)
    assert min(score[1000], score[1001]) >= toxicity.TOXIC_FROM > score[1002]


def test_sample_matches_targets(spark):
    rnd = random.Random(2)
    rows = [(k, "word " * rnd.randint(5, 40), rnd.choice(["en"] * 6 + ["de", "fr", "xx", None]),
             rnd.choice(["big"] * 5 + ["a", "b", None]), k) for k in range(4000)]
    rows += [(5000, None, "en", "a", 1), (5001, "", "en", "new", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, factor long")
    mixture = mixing.rake(docs, {"en": .5, "de": .25, "fr": .25}, {"prose": 1.0}, 0.5, kept=0.2)
    out = mixing.add_probability(docs, mixture, 1, {"en": .5, "de": .25, "fr": .25}, {"prose": 1.0})
    expected = F.sum(F.col("_tokens") * F.col("_probability"))
    total = out.agg(expected).first()[0]
    by_language = {r[0]: r[1] / total for r in out.groupBy("lang").agg(expected).collect()}
    assert by_language["en"] / by_language["de"] == pytest.approx(2, rel=0.02)
    assert by_language["de"] == pytest.approx(by_language["fr"], rel=0.02)
    assert total / out.agg(F.sum("_tokens")).first()[0] == pytest.approx(0.2, rel=0.05)
    kept = mixing.sample_mixture(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert mixing.sample_mixture(docs.limit(0)).count() == 0


def test_scarce_categories_and_large_sources_get_their_shares(spark):
    rnd = random.Random(3)
    rows = [(k, ("a | b | c " if k % 40 == 0 else "word ") * rnd.randint(20, 40),
             rnd.choice(["en"] * 14 + ["de", "de", "fr", "fr", "es"]), "hot" if k % 3 == 0 else f"s{k % 20}")
            for k in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    def tokens(table, *by):
        return {r[0]: r[1] for r in table.groupBy(*by).agg(F.sum(mixing.n_tokens(F.col("text")))).collect()}

    kept = mixing.sample_mixture(docs).cache()
    before, after = tokens(docs, "source"), tokens(kept, "source")
    total = sum(after.values())
    assert total / sum(before.values()) == pytest.approx(mixing.KEPT, rel=0.02)
    for language, share in mixing.LANGUAGES.items():
        assert tokens(kept, "lang")[language] / total == pytest.approx(share, rel=0.05)
    topics = tokens(kept, mixing.text_form(F.col("text")))
    wanted = mixing.TOPICS["table"] / (mixing.TOPICS["table"] + mixing.TOPICS["prose"])
    assert topics["table"] / total == pytest.approx(wanted, rel=0.05)
    powers = {k: n ** mixing.SOURCE_POWER for k, n in before.items()}
    assert after["hot"] / total == pytest.approx(powers["hot"] / sum(powers.values()), rel=0.05)


def test_licenses_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/x/y/f", "some words"),
        ("a/x/COPYING", "intro\nLicensed under the Apache License, Version 2.0."), ("a/g", None),
        ("a/x/h", "code\nReleased under the MIT license\nmore"), ("b/f", "no license is given for this"), (None, "")],
        "path string, text string")
    found = {r.path: (r.license, r.license_from) for r in licenses.file_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x/y/f": ("Apache-2.0", "a/x/COPYING"),
                     "a/x/COPYING": ("Apache-2.0", "a/x/COPYING"), "a/g": ("MIT", "a/LICENSE"),
                     "a/x/h": ("MIT", "a/x/h"), "b/f": (None, None), None: (None, None)}


def test_whole_license_texts_and_wrapped_headers(spark):
    texts = {name: found[-1] for name, found in licenses.TEMPLATES.items() if len(found[-1]) > 600}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= set(texts)
    rows = [(f"{name}/LICENSE", "Copyright (c) 2020 Some Body\n\n" + text, name) for name, text in texts.items()]
    header = ("Copyright 2020 Some Body\n\nLicensed under the Apache License,\nVersion 2.0 (the \"License\");\nyou may not "
              "use this file except\nin compliance with the License.\nYou may obtain a copy of the License at\n\n"
              "http://www.apache.org/licenses/LICENSE-2.0\n\nThis module adds numbers")
    rows += [("x/a.py", "#!/usr/bin/python\n" + "".join(f"# {x}\n" for x in header.split("\n")) + "x = 1", "Apache-2.0"),
             ("x/a.c", "/*\n * Released under\n * the MIT\n * License.\n */\nint x;", "MIT"),
             ("x/b.c", "/* adds numbers */\nint x;", None)]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    assert {r.path: r.notice for r in licenses.find_notices(files).collect()} == {r[0]: r[2] for r in rows}
