"""Finding personal data and credentials in texts, with column functions only.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Credentials have no certain form, so long mixes of letters and
digits are candidates on which three labelers vote: the form of the value, a
list of known key prefixes, and the words in front.  Expectation maximisation
estimates from all votes how reliable each labeler is and how likely a
candidate is a credential; a logistic classifier trained on those estimates
then decides by the value's features.

Positions count code points from 0, the end exclusive.  A null text is an empty
one and has no spans; repeated rows get equal results.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import keep, read

# A match can only start where a run of its first characters starts or where
# the match before has ended; saying so keeps long runs from being tried anew at
# each character.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
SECRET = r"(?:\G|(?<![A-Za-z0-9_/+-]))[A-Za-z0-9_/+-]{16,}+"

KINDS = ["email", "ip", "card", "phone", "secret"]
KEY_PREFIXES = ["AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza"]
KEY_WORDS = r"(?i)(?:token|passwor[dt]|passwd|secret|credential|api.?key|access.?key|auth|pwd)\W{0,4}$"
# Matches of a text that are placed together.
BLOCK = 64
FEATURES = ["hexadecimal", "long", "many_digits", "known_prefix", "key_word", "quoted"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 14 to 19 digits have the check sum of a card number."""
    number = F.reverse(_digits(value))
    ok = F.length(number).between(14, 19)
    places = F.sequence(F.lit(1), F.when(ok, F.length(number)).otherwise(1))

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(number, k, F.lit(1)).cast("int") * (2 - k % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return ok & (F.aggregate(places, F.lit(0), add) % 10 == 0)


def _ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3)
                    & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def spans_of(text: Column, kind: int, pattern: str, valid: Callable[[Column], Column] | None) -> Column:
    """Array of (first, kind, last, value) of a pattern's matches in ``text``.

    Each step of an aggregate copies what it has gathered, so matches are placed
    in blocks of BLOCK, and the blocks are then moved to where they start."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(matches.alias("m"), F.split(text, pattern, -1).alias("g"))
    none = F.array().cast("array<struct<first:int,kind:int,last:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def span(first: Column, last: Column, value: Column) -> Column:
        return F.struct(first.alias("first"), F.lit(kind).alias("kind"), last.alias("last"), value.alias("value"))

    def place(so_far: Column, piece: Column) -> Column:
        first = so_far["at"] + F.length(piece["g"])
        last = first + F.coalesce(F.length(piece["m"]), F.lit(0))
        return F.struct(last.alias("at"), F.concat(so_far["spans"], F.array(span(first, last, piece["m"]))).alias("spans"))

    def checked(block: Column) -> Column:
        return F.struct(block["at"].alias("at"), F.filter(block["spans"], lambda s: s["value"].isNotNull() & (
            valid(s["value"]) if valid else F.lit(True))).alias("spans"))

    def blocks(every: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda k: F.aggregate(F.slice(every, k * BLOCK + 1, BLOCK), start, place, checked))

    def joined(placed: Column) -> Column:
        starts = F.aggregate(placed, F.array(F.lit(0)), lambda so_far, block: F.concat(
            so_far, F.array(F.element_at(so_far, -1) + block["at"])))
        return F.flatten(F.zip_with(placed, F.slice(starts, F.lit(1), F.size(placed)), lambda block, at: F.transform(
            block["spans"], lambda s: span(at + s["first"], at + s["last"], s["value"]))))

    # One-element arrays, so that each value is worked out once.
    spans = F.transform(F.transform(F.array(pieces), blocks), joined)[0]
    return F.when(text.rlike(pattern), spans).otherwise(none)


def base_spans(text: Column) -> Column:
    """The spans of the four certain kinds, by place and then by kind."""
    found = [F.when(F.contains(text, F.lit("@")), spans_of(text, 0, EMAIL, None)),
             spans_of(text, 1, IP, _ip), spans_of(text, 2, CARD, _luhn),
             F.when(F.contains(text, F.lit("+")), spans_of(text, 3, PHONE, _phone))]
    none = F.array().cast("array<struct<first:int,kind:int,last:int,value:string>>")
    return F.array_sort(F.concat(*[F.coalesce(x, none) for x in found]))


def candidates(text: Column) -> Column:
    """Possible credentials: (first, kind, last, one flag for each of FEATURES)."""
    mixed = spans_of(text, 4, SECRET, lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"))

    def described(s: Column) -> Column:
        value = s["value"]
        before = F.substring(text, F.greatest(s["first"] - 23, F.lit(1)), F.least(s["first"], F.lit(24)))
        flags = [value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), F.length(value) >= 32,
                 F.length(_digits(value)) * 5 >= F.length(value),
                 value.rlike("^(?:" + "|".join(KEY_PREFIXES) + ")"), before.rlike(KEY_WORDS), before.rlike("[\"'`]$")]
        return F.struct(s["first"], s["kind"], s["last"], *[f.alias(n) for f, n in zip(flags, FEATURES)])

    return F.transform(mixed, described)


# Votes of the labelers: 1 for a credential, 0 against, null for no opinion.
LABELERS = {
    "form": "CASE WHEN hexadecimal AND long OR hexadecimal AND many_digits THEN 1 WHEN NOT many_digits THEN 0 END",
    "gazetteer": "CASE WHEN known_prefix THEN 1 END",
    "context": "CASE WHEN key_word THEN 1 WHEN NOT quoted THEN 0 END",
}


def estimate_labels(votes: list[tuple[tuple, int]], rounds: int = 50) -> dict[tuple, float]:
    """Expectation maximisation over the counts of vote patterns: how likely a
    candidate with each pattern is a credential."""
    reliability, share = [[0.8, 0.2] for _ in LABELERS], 0.5  # vote 1 if it is one, if not
    likely: dict[tuple, float] = {}
    for _ in range(rounds):
        for pattern, _ in votes:
            yes, no = share, 1 - share
            for vote, (a, b) in zip(pattern, reliability):
                if vote is not None:
                    yes, no = yes * (a if vote else 1 - a), no * (b if vote else 1 - b)
            likely[pattern] = yes / (yes + no)
        total = sum(n for _, n in votes)
        share = min(0.99, max(0.01, sum(n * likely[p] for p, n in votes) / total))
        for k in range(len(reliability)):
            for side in (0, 1):
                # One added vote of each kind keeps the rates off 0 and 1, and
                # the start values keep "yes" the meaning of a vote of 1.
                voted = [(p[k], n * (1 - likely[p] if side else likely[p])) for p, n in votes if p[k] is not None]
                ones = sum(n for vote, n in voted if vote) + (0.2 if side else 0.8)
                reliability[k][side] = min(0.99, max(0.01, ones / (sum(n for _, n in voted) + 1)))
    return likely


def train_classifier(rows: list[tuple[tuple, float, int]], steps: int = 3000) -> list[float]:
    """Weights (the constant first) of a logistic model over flag patterns, from
    (flags, likelihood, count)."""
    weights = [0.0] * (len(FEATURES) + 1)
    total = sum(n for *_, n in rows)
    for _ in range(steps):
        change = [-0.001 * w for w in weights]
        for flags, likely, n in rows:
            x = (1, *flags)
            p = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x))))
            for k, f in enumerate(x):
                change[k] += n / total * (likely - p) * f
        weights = [w + c for w, c in zip(weights, change)]
    return weights


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, base and spans, arrays of (first, kind,
    last); kinds are places in KINDS, and spans also has the credentials."""
    value = F.coalesce(F.col(text), F.lit(""))
    found = keep(docs.select("doc_id", F.transform(base_spans(value), lambda s: F.struct(
        s["first"], s["kind"], s["last"])).alias("base"), candidates(value).alias("candidates")), "spans")
    # At most 2 ** 6 flag patterns, each with its votes, however many candidates.
    patterns = found.select(F.inline("candidates")).groupBy(*FEATURES).agg(F.count("*").alias("n"))
    rows = patterns.select(*FEATURES, "n", *[F.expr(v).alias(k) for k, v in LABELERS.items()]).collect()
    chosen = F.array().cast("array<struct<first:int,kind:int,last:int>>")
    if rows:
        votes = [tuple(r[k] for k in LABELERS) for r in rows]
        likely = estimate_labels([(v, r["n"]) for v, r in zip(votes, rows)])
        weights = train_classifier([(tuple(int(r[f]) for f in FEATURES), likely[v], r["n"])
                                    for v, r in zip(votes, rows)])
        chosen = F.transform(F.filter("candidates", lambda c: sum(
            (c[f].cast("int") * w for f, w in zip(FEATURES, weights[1:])), F.lit(weights[0])) > 0),
            lambda c: F.struct(c["first"], c["kind"], c["last"]))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", chosen)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of all spans, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["first"].cast("string"), s["last"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many addresses, cards and phone numbers it has, a
    digest of where they are, and all spans with those of credentials."""
    found = find_personal_data(read(spark, root, "documents"))

    def count(k: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")

    return found.select("doc_id", *[count(k) for k in range(4)],
                        F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))
