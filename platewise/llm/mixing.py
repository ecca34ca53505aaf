"""Sampling documents so that their tokens match target shares.

Every document belongs to a source, a language and a topic.  Iterative
proportional fitting finds a factor for each of them, so that the tokens, times
the factors, have the wanted total in every source, language and topic.  A
document's weight, in proportion to its factors, is how often the sample has it
on average: at 0.3 it is kept with that probability, at 2.3 it is there twice,
and a third time with probability 0.3.  So a category that has fewer tokens than
its target asks for still gets its share.

Sources are many, so their factors stay in a table with one row per source;
only those of languages and topics, a few of each, go through the driver.
Values without a target of their own share the category ``other``, which keeps
the share it has.  Null sources are a source of their own.  A null text has no
tokens, so it is never repeated, and kept with the weight of its category.
Repeated rows are kept or left together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import keep, read

# Shares of the tokens by language and by form of the text.
LANGUAGES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
TOPICS = {"prose": 0.86, "table": 0.07, "symbols": 0.07}
# A source with t tokens gets a share in proportion to t ** SOURCE_POWER, which
# holds large sources back.
SOURCE_POWER = 0.8
# Tokens of the sample, repeated ones included, as a share of all tokens.
KEPT = 0.7
ROUNDS, TOLERANCE = 100, 1e-4


class Mixture(NamedTuple):
    """Factors: ``sources`` is a table (source, factor), the others by value.
    A document's weight is their product over ``scale``."""

    sources: DataFrame
    languages: dict[str, float]
    topics: dict[str, float]
    scale: float


def text_form(text: F.Column) -> F.Column:
    """What a text looks like: a table, symbols, or prose."""
    value = F.coalesce(text, F.lit(""))
    n = F.length(value) + 1

    def share(marks: str) -> F.Column:
        return (n - 1 - F.length(F.translate(value, marks, ""))) / n

    return F.when(share("|\t") > 0.02, "table").when(share("$%&#*<>{}=") > 0.05, "symbols").otherwise("prose")


def n_tokens(text: F.Column) -> F.Column:
    """About the number of tokens: one for four bytes."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("double")


def with_categories(docs: DataFrame, languages: dict[str, float], topics: dict[str, float]) -> DataFrame:
    """``docs`` with the columns _source, _cell (language and topic) and _tokens."""
    def known(value: F.Column, targets: dict[str, float]) -> F.Column:
        return F.when(value.isin(*targets), value).otherwise("other")

    return docs.withColumns({
        "_source": F.coalesce(F.col("source"), F.lit("\0null")), "_tokens": n_tokens(F.col("text")),
        "_cell": F.concat_ws("\t", known(F.col("lang"), languages), known(text_form(F.col("text")), topics))})


def _shares(targets: dict[str, float], tokens: dict[str, float]) -> dict[str, float]:
    """Targets of the values that have tokens, adding up to 1."""
    total = sum(tokens.values())
    rest = tokens.get("other", 0) / total
    own = {k: v for k, v in targets.items() if tokens.get(k)}
    out = {k: v * (1 - rest) / sum(own.values()) for k, v in own.items()}
    return out | ({"other": rest} if rest else {})


def rake(docs: DataFrame, languages: dict[str, float] = LANGUAGES, topics: dict[str, float] = TOPICS,
         source_power: float = SOURCE_POWER, kept: float = KEPT) -> Mixture | None:
    """Fit the factors to the tokens of ``docs``; None if there are no tokens."""
    cells = keep(with_categories(docs, languages, topics).groupBy("_source", "_cell")
                 .agg(F.sum("_tokens").alias("tokens")), "token-counts")
    total_of = {r["_cell"]: r["tokens"] for r in
                cells.groupBy("_cell").agg(F.sum("tokens").alias("tokens")).where("tokens > 0").collect()}
    if not total_of:
        return None
    names = sorted(total_of)
    pairs = [name.split("\t") for name in names]
    tokens = np.array([total_of[name] for name in names])
    targets, kinds = [], []
    for axis, wanted in enumerate((languages, topics)):
        values = sorted({p[axis] for p in pairs})
        kind = np.array([values.index(p[axis]) for p in pairs])
        sums = dict(zip(values, np.bincount(kind, tokens)))
        shares = _shares(wanted, sums)
        kinds.append((values, kind))
        targets.append(np.array([shares.get(v, 0.0) for v in values]))

    # One row per source, with its tokens by cell in a fixed order.
    table = cells.where("tokens > 0").groupBy("_source").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("_cell") == n, F.col("tokens"))), F.lit(0.0))
                  for n in names]).alias("n"), F.sum("tokens").alias("tokens"))
    table = keep(table.withColumn("wanted", F.pow("tokens", F.lit(source_power))), "source-tokens")
    wanted = table.agg(F.sum("wanted")).first()[0]
    factors = [np.ones(len(t)) for t in targets]

    def weighted(cell: np.ndarray) -> DataFrame:
        """``table`` with the factor that gives each source its share."""
        sums = F.aggregate(F.zip_with("n", F.array(*map(F.lit, cell.tolist())), lambda a, b: a * b),
                           F.lit(0.0), lambda a, b: a + b)
        return table.withColumn("factor", F.col("wanted") / wanted / sums)

    for _ in range(ROUNDS):
        cell = factors[0][kinds[0][1]] * factors[1][kinds[1][1]]
        row = weighted(cell).agg(*[F.sum(F.col("n")[k] * F.col("factor")) for k in range(len(names))]).first()
        now, off = np.array(row) * cell, 0.0
        for axis, (_, kind) in enumerate(kinds):
            step = targets[axis] / np.bincount(kind, now)
            off = max(off, np.abs(step - 1).max())
            factors[axis] = factors[axis] * step
            now = now * step[kind]
        if off < TOLERANCE:
            break
    cell = factors[0][kinds[0][1]] * factors[1][kinds[1][1]]
    # Tokens times factors add up to 1.
    return Mixture(weighted(cell).select("_source", "factor"), *[
        dict(zip(values, f.tolist())) for (values, _), f in zip(kinds, factors)], 1 / (kept * float(tokens.sum())))


def add_probability(docs: DataFrame, mixture: Mixture | None, seed: int = 1,
                    languages: dict[str, float] = LANGUAGES, topics: dict[str, float] = TOPICS) -> DataFrame:
    """``docs`` with the columns _tokens, _topic, _repeats (how often the sample
    has the document in any case), _probability (of once more) and _copies (how
    often it has it)."""
    rows = with_categories(docs, languages, topics)
    if mixture is None:
        weight = F.lit(1.0)
    else:
        cells = {f"{a}\t{b}": x * y / mixture.scale for a, x in mixture.languages.items()
                 for b, y in mixture.topics.items()}
        by_cell = F.create_map(*[F.lit(x) for pair in cells.items() for x in pair])
        rows = rows.join(mixture.sources.withColumnRenamed("factor", "_factor"), "_source", "left")
        weight = F.coalesce(F.col("_factor") * F.try_element_at(by_cell, "_cell"), F.lit(1.0))
        weight = F.when(F.col("_tokens") > 0, weight).otherwise(F.least(F.lit(1.0), weight))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rows = rows.withColumns({"_weight": weight, "_topic": F.split("_cell", "\t")[1]})
    rows = rows.withColumns({"_repeats": F.floor("_weight"), "_probability": F.col("_weight") - F.floor("_weight")})
    return rows.withColumn("_copies", F.col("_repeats") + (draw < F.col("_probability")).cast("long")).drop(
        "_source", "_cell", "_factor", "_weight")


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The sample, with the columns of ``docs``; a document is there as often as
    its weight says."""
    rows = add_probability(docs, rake(docs)).where("_copies > 0")
    names = [F.col(f"`{c}`") for c in docs.columns]
    return rows.select(*names, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).select(*names)


def mixture_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its tokens, topic, and how often the sample has it:
    ``repeats`` times in any case, once more with ``probability``, and after the
    draw ``copies`` times."""
    docs = read(spark, root, "documents")
    rows = add_probability(docs, rake(docs))
    return rows.select("doc_id", "source", "lang", *[F.col(f"_{c}").alias(c) for c in (
        "topic", "tokens", "repeats", "probability", "copies")])
