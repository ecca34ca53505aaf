"""Document fingerprints from terms of medium frequency, with column functions only.

Terms in more than ``most`` of the documents say little about one of them, and
those in fewer than ``least`` of them vary with every edit; the lexicon has the
rest.  A document's distinct lexicon terms are split by their hashes into many
random subsets, each subset's sorted terms are hashed, and the hashes together
are the fingerprint.  An edit changes the subsets that it touches and leaves the
others, so the share of equal hashes says how alike two texts are.

Long texts use thinner subsets than short ones, so that a subset has about one
term of the text; the fingerprint holds the hashes for two neighbouring
degrees, which lets texts of somewhat different length be compared.

A text with fewer than FEW_TERMS lexicon terms uses all its terms.  A null text
is an empty one; its fingerprint has no hashes.  Equal texts have equal
fingerprints, repeated rows as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.storage import keep, read

# Band of document frequencies.  At most (mean distinct terms of a document) /
# LEAST terms can be in so many documents, whatever the size of the corpus.
LEAST, MOST = 0.002, 0.2
WIDE = 4
SUBSETS = 16
# The lexicon is sent to the tasks as this many bits (64 KB); a rare term that
# shares its bit with a lexicon term counts as one, in all documents alike.
BITS = 1 << 19
# Documents next to each other in id order that one task handles together.
RUN_ROWS = 4096
# Quantiles of the ids between which runs have equal widths; a power of two.
QUANTILES = 256


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon_bits(docs: DataFrame, text: str = "text", least: float = LEAST, most: float = MOST) -> Column:
    """The lexicon of ``docs`` as one value, an array of BITS / 64 numbers."""
    total = docs.count()
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    band = counts.where(F.col("n").between(least * total, most * total))
    bit = F.pmod("term", F.lit(BITS))
    words = band.select(F.call_function("div", bit, F.lit(64)).alias("id"), F.expr(
        f"shiftleft(1L, cast(pmod(pmod(term, {BITS}), 64) AS int))").alias("bits"))
    every = docs.sparkSession.range(0, BITS // 64, 1, 1).select("id", F.lit(0).cast("long").alias("bits"))
    words = keep(words.unionByName(every).groupBy("id").agg(F.bit_or("bits").alias("bits")), "lexicon")
    return words.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda w: w["bits"])).scalar()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, lexicon: Column) -> Column:
    """Two digits for the degree, 16 for each wide subset, then four for each
    thin one in both degrees."""
    def known(t: Column) -> Column:
        bit = F.pmod(t, F.lit(BITS)).cast("int")
        return F.getbit(F.get(lexicon, F.shiftright(bit, 6)), bit.bitwiseAND(63)) == 1

    def wide(own: Column) -> Column:
        """Hash per wide subset; a term is missing from one of them."""
        def without(sorted_terms: Column, k: int) -> Column:
            kept = F.filter(sorted_terms, lambda t: F.pmod(F.shiftright(t, 44), F.lit(WIDE)) != k)
            return F.lpad(F.hex(F.xxhash64(kept)), 16, "0")

        return _let(F.array_sort(own), lambda every: F.concat(*[without(every, k) for k in range(WIDE)]))

    def subset_hash(own: Column) -> Column:
        return F.when(F.size(own) > 0, F.right(F.concat(F.lit("000"), F.hex(F.xxhash64(F.array_sort(own)))), F.lit(4))
                      ).otherwise("----")

    def hashed(own: Column, parts: Column) -> Column:
        """Hash per subset; a term belongs to one of ``parts``, and the first
        SUBSETS of them are used."""
        place = lambda t: F.pmod(F.shiftright(t, 20), parts)
        return _let(F.filter(own, lambda t: place(t) < SUBSETS), lambda few: F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
            lambda k: _let(F.filter(few, lambda t: place(t) == k), subset_hash)), ""))

    def whole(own: Column) -> Column:
        degree = F.greatest(F.lit(4), F.ceil(F.log2(F.size(own) + F.lit(1)))).cast("int")
        return _let(F.struct(degree.alias("degree"), F.pow(F.lit(2), degree).cast("long").alias("parts")), lambda d: F.concat(
            F.lpad(d["degree"].cast("string"), 2, "0"), wide(own), hashed(own, d["parts"]), hashed(own, d["parts"] * 2)))

    return _let(terms(F.coalesce(text, F.lit(""))), lambda every: _let(
        F.filter(every, known), lambda own: _let(F.when(F.size(own) > 0, own).otherwise(every), whole)))


def likeness(a: Column, b: Column) -> Column:
    """How alike the texts of two fingerprints are, 0 to 1: the share of equal
    thin subsets, and at least the kept part of the lexicon if a wide one is equal."""
    size, thin = 4 * SUBSETS, 3 + 16 * WIDE
    first, second = F.substring(a, 1, 2).cast("int"), F.substring(b, 1, 2).cast("int")
    # The degree that both have: the higher of the two.
    x = F.when(first >= second, F.substring(a, thin, size)).otherwise(F.substring(a, thin + size, size))
    y = F.when(second >= first, F.substring(b, thin, size)).otherwise(F.substring(b, thin + size, size))
    part = lambda s, k: F.substring(s, k * 4 + 1, F.lit(4))
    places = F.filter(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: (part(x, k) != "----") | (part(y, k) != "----"))
    equal = F.filter(places, lambda k: part(x, k) == part(y, k))
    share = (F.when(F.abs(first - second) > 1, 0.0).when(F.size(places) == 0, 0.0)
             .otherwise(F.size(equal) / F.size(places)))
    # A subset without terms of the text has this hash; it shows no likeness.
    nothing = F.lpad(F.hex(F.xxhash64(F.array().cast("array<long>"))), 16, "0")
    copies = F.lit(False)
    for k in range(WIDE):
        own = F.substring(a, 3 + 16 * k, 16)
        copies |= (own == F.substring(b, 3 + 16 * k, 16)) & (own != nothing)
    return F.when(a == b, 1.0).when(copies, F.greatest(share, F.lit(1 - 1 / WIDE))).otherwise(share)


def run_number(rows: DataFrame, tie: str) -> Column:
    """Splits ``rows`` into runs of RUN_ROWS or so, numbered by falling doc_id.

    Between two quantiles of the ids runs have equal widths, so ids far off do
    not gather the others in one run.  Null ids, which come last, and ids so
    frequent that they fill whole quantiles are split by ``tie``."""
    cuts, count = rows.agg(F.percentile_approx("doc_id", [k / QUANTILES for k in range(QUANTILES)], 100 * QUANTILES),
                           F.count("*")).first()
    cuts = cuts or [0] * QUANTILES
    slices = count // RUN_ROWS + 1
    widths = slices // QUANTILES + 1
    lows = F.lit(cuts + [cuts[-1]]).cast("array<bigint>")
    steps = F.lit([QUANTILES >> k for k in range(1, QUANTILES.bit_length())])
    doc_id = F.col("doc_id").cast("long")
    # Binary search for the last quantile that is not above the id.
    at = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(lows, at + step) <= doc_id, step).otherwise(0))

    def within(k: Column) -> Column:
        low, high = F.get(lows, k).cast("double"), F.get(lows, k + 1).cast("double")
        part = F.floor((doc_id - low) / F.greatest(high - low, F.lit(1.0)) * widths)
        # An id equal to the quantile has a run of its own.
        return k.cast("long") * (widths + 1) + F.when(doc_id <= F.get(lows, k), 0).otherwise(
            F.least(part, F.lit(widths - 1)) + 1)

    last = QUANTILES * (widths + 1)
    frequent = sorted({x for x, y in zip(cuts, cuts[1:]) if x == y})
    piece = F.least(F.floor((F.col(tie).cast("double") / 2.0 ** 64 + 0.5) * slices), F.lit(slices - 1))
    split = F.col("doc_id").isNull() | (F.col("doc_id").isin(frequent) if frequent else F.lit(False))
    run = F.when(doc_id.isNull(), last + 1).otherwise(last - _let(at, within))
    return run * slices + F.when(split, piece).otherwise(0)


def with_next(rows: DataFrame, value: str, tie: str) -> DataFrame:
    """``rows`` with the column next: ``value`` of the next row by falling
    doc_id; the first follows the last.  Null ids come last, and equal ids go by
    ``tie``, a 64-bit hash.

    Each task goes through one run of rows; the value that starts a run is
    brought to the run before.  Only the runs' numbers are put in order in one
    place, one row per run."""
    rows = rows.withColumn("run", run_number(rows, tie))
    own = F.struct(-F.col("doc_id"), tie)
    order = Window.orderBy("run")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Each run's first row, and the run before it.
    runs = keep(rows.groupBy("run").agg(F.min(own).alias("first")).withColumn(
        "before", F.coalesce(F.lag("run").over(order), F.last("run").over(every))), "runs")
    start = (rows.select("run", own.alias("own"), F.col(value).alias("start")).join(runs, "run")
             .where(F.col("own").eqNullSafe(F.col("first"))).select(F.col("before").alias("run"), "start")
             .dropDuplicates(["run"]))
    within = Window.partitionBy("run").orderBy(F.desc_nulls_last("doc_id"), F.asc(tie))
    placed = rows.withColumn("next", F.lead(value).over(within))
    return placed.join(keep(start, "run-starts"), "run").withColumn("next", F.coalesce("next", "start")).drop("run", "start")


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, that of an edited copy whose second half
    comes from the next document, and how alike they and the next one are."""
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = lexicon_bits(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    rows = with_next(docs.withColumn("tie", F.xxhash64("text")), "text", "tie")
    rows = keep(rows.withColumns({"edited": edited, "lexicon": lexicon}).select(
        "doc_id", "tie", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text"), F.col("lexicon")).alias("fingerprint"),
        fingerprint(F.col("edited"), F.col("lexicon")).alias("edited_fingerprint")), "fingerprints")
    return with_next(rows, "fingerprint", "tie").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))
