"""Scoring documents for toxic language with a learned lexicon.

Terms are learned from labelled documents: stems that are much likelier in toxic
documents than in others, which may quote them or be labelled wrongly.  Words that start with a term are hits, and so are words one
edit away from a term or from a form of it that toxic documents have.  The words around a hit say how much it counts: in
a quotation or a report of what someone said it counts less, addressed to
somebody more.  A logistic model turns a document's hits into its score.

A null or empty text has no hits and gets the score of such documents.  Rows are
scored one by one, repeated ones alike.  Without labelled documents of both
kinds nothing can be learned, and every score is the share of toxic labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.llm.lexicon import Lexicon, build_lexicon, find_terms
from platewise.llm.ngram_join import shingle_sets
from platewise.llm.storage import keep, read
from platewise.llm.words import hashed_words, text_blocks, word_bytes

# The model is fitted on at most about this many labelled documents.
TRAINING_ROWS = 20_000
# How much likelier a term is in a toxic document than in another, at least.
LEAST_LIFT = 5
TOXIC_FROM = 0.3
CONTEXT_WORDS = 8
# What a misspelled term counts beside one that is spelled right.
MISSPELLED = 0.7

_LETTERS = word_bytes("[0-9A-Za-z]")
_QUOTES = re.compile("|".join('"“”„«»').encode())
_REPORT = re.compile(rb"\b(said|says|wrote|called|calls|quote[ds]?|sagte|schrieb|nannte|a dit|dijo|llam\xc3\xb3)\b", re.I)
_ADDRESS = re.compile(rb"\b(you|your|you're|du|dich|dein|tu|toi|vous|usted|eres)\b", re.I)


class Model(NamedTuple):
    lexicon: Lexicon
    weights: list[float]


def is_held_out(doc_id: F.Column) -> F.Column:
    """A quarter of the documents, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _hit_weight(before: bytes, after: bytes) -> float:
    """How much a hit counts between the texts before and after it."""
    quoted = len(_QUOTES.findall(before)) % 2 == 1 and _QUOTES.search(after)
    weight = 0.25 if quoted else 1.0
    if _REPORT.search(before):
        weight *= 0.5
    if _ADDRESS.search(before) or _ADDRESS.search(after):
        weight *= 1.5
    return weight


def document_features(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, list[list[int]]]:
    """Per text its features, and the hashes of the words taken for misspelled."""
    features, misspelled = [np.zeros((0, 3))], []
    for row, end, data, offsets in text_blocks(texts):
        words = hashed_words(data, offsets, _LETTERS)
        at, found = find_terms(words, lexicon)
        hashes = words.hashes.view(np.int64)
        own = np.searchsorted(words.first, at, side="right") - 1
        sums = np.zeros(end - row)
        lists: list[list[int]] = [[] for _ in range(end - row)]
        for word, hit, doc in zip(at.tolist(), found.tolist(), own.tolist()):
            a = max(word - CONTEXT_WORDS, words.first[doc])
            b = min(word + CONTEXT_WORDS, words.first[doc + 1] - 1)
            weight = _hit_weight(data[words.starts[a]:words.starts[word]].tobytes(),
                                 data[words.ends[word]:min(words.ends[b] + 3, offsets[doc + 1])].tobytes())
            sums[doc] += weight * (MISSPELLED if hit % 2 else 1)
            if hit % 2:
                lists[doc].append(int(hashes[word]))
        count = np.diff(words.first)
        features.append(np.column_stack([np.log1p(sums), 10 * sums / (count + 10),
                                         np.log1p(count) / 10]))
        misspelled += lists
    return np.concatenate(features), misspelled


def training_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, toxic) of labelled documents that are not held out; one of each
    set of copies, so that a text which was copied often counts once."""

    @F.pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        out = []
        for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            shingles, ends = shingle_sets(data, offsets, 3)
            out += [int(shingles[a:b].min()) >> 1 if b > a else 0 for a, b in zip(ends[:-1], ends[1:])]
        return pd.Series(out, dtype="int64")

    known = labels.where("toxic in (0, 1)").where(~is_held_out(F.col("doc_id")))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    return rows.select("text", "toxic", sketch("text").alias("sketch")).dropDuplicates(
        ["toxic", "sketch"]).drop("sketch")


def _long_words() -> F.Column:
    return F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= 4)


def _stems(word: F.Column) -> F.Column:
    return F.transform(F.sequence(F.lit(4), F.least(F.length(word), F.lit(10))),
                       lambda n: F.substring(word, F.lit(1), n))


def learn_terms(rows: DataFrame, toxic: int, total: int) -> list[str]:
    """Stems of at least four letters that mark toxic documents."""
    stems = F.array_distinct(F.flatten(F.transform(_long_words(), _stems)))
    counts = (rows.select("toxic", F.explode(stems).alias("stem"))
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    if toxic == total:
        return []
    inside, outside = F.col("toxic"), F.col("all") - F.col("toxic")
    # Chance puts so many of a stem's documents among the toxic ones with a
    # probability of at most exp(-evidence), too low for a large vocabulary.
    evidence = inside * F.log(inside / F.col("all") * (total / toxic)) + F.when(
        outside > 0, outside * F.log(outside / F.col("all") * (total / (total - toxic)))).otherwise(0.0)
    best = counts.where((inside >= 4) & (inside * (total - toxic) >= LEAST_LIFT * toxic * outside)).withColumn(
        "evidence", evidence).where("evidence >= 16")
    terms: list[str] = []
    chosen, begun = set(), set()  # the terms, and all that a term starts with
    for row in best.orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").select("stem").collect():
        starts = {row.stem[:n] for n in range(4, len(row.stem) + 1)}
        if row.stem not in begun and not starts & chosen:
            terms.append(row.stem)
            chosen.add(row.stem)
            begun |= starts
    return terms


def learn_forms(rows: DataFrame, terms: list[str]) -> list[str]:
    """The terms, and the words of toxic documents that start with one, of at
    least five letters: what misspellings are compared with."""
    words = rows.where("toxic = 1").select(F.explode(_long_words()).alias("word")).distinct()
    known = rows.sparkSession.createDataFrame([(t,) for t in terms], "stem string")
    found = words.select("word", F.explode(_stems(F.col("word"))).alias("stem")).join(F.broadcast(known), "stem")
    return sorted(w for w in {*terms, *[r.word for r in found.collect()]} if len(w) >= 5)


def _fit(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Weights of a logistic model, the constant first; Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return w.tolist()


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Model:
    """Learn terms and weights from at most about ``most`` labelled documents."""
    rows = keep(training_rows(docs, labels, most), "toxicity-training")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return Model(build_lexicon([], []), [30.0 if toxic else -30.0, 0, 0, 0])
    terms = learn_terms(rows, toxic, total)

    def scanned(lexicon: Lexicon) -> pd.DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features, words = document_features(batch.column(0), lexicon)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), pa.array(list(features), pa.list_(pa.float64())),
                     pa.array([sorted(set(w)) for w in words], pa.list_(pa.int64()))],
                    names=["toxic", "features", "words"])
        return rows.mapInArrow(scan, "toxic int, features array<double>, words array<long>").toPandas()

    # What clean documents also contain are words of their own, not misspellings.
    lexicon = build_lexicon(terms, learn_forms(rows, terms))
    seen = scanned(lexicon).explode("words").dropna(subset="words")
    good = seen[seen.toxic == 1].words.value_counts().to_dict()
    bad = seen[seen.toxic == 0].words.value_counts().to_dict()
    own = [w for w, n in bad.items() if good.get(w, 0) * (total - toxic) < LEAST_LIFT * toxic * n]
    lexicon = lexicon._replace(own=np.array(own, np.int64).view(np.uint64))
    sample = scanned(lexicon)
    return Model(lexicon, _fit(np.array(sample.features.tolist()), sample.toxic.to_numpy(float)))


def add_score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1) as column ``into``, replaced if it exists."""
    names = [c for c in docs.columns if c != into]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in batches:
            features, _ = document_features(batch.column(text), model.lexicon)
            score = 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(score)],
                                             names=[*names, into])

    schema = T.StructType([*[docs.schema[c] for c in names], T.StructField(into, T.DoubleType())])
    return docs.mapInArrow(scan, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, whether it was held out from fitting,
    and 1 if its score is at least 0.3."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = add_score(docs, fit(docs, read(spark, root, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.3, with the columns of ``docs``."""
    scored = add_score(docs, fit(docs, labels), into="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")
