"""Exact integer and decimal arithmetic for averages, rates and speeds.

Float sums depend on row order, so sums are kept exact in two parts, whole
numbers and fractions: Spark would round a product or sum that needs more than
38 digits, and neither part does.  Rounding is an exact division at the end.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers of up to 20 digits before the point and 18 after it.
EXACT_DECIMAL = "decimal(38,18)"
# Numbers below this one are not split into whole ones and a fraction.
SMALL = 1000


class Exact(NamedTuple):
    """A non-negative number as two columns, the second of which holds what is
    left after (some of) the whole ones: less than SMALL."""

    whole: Column
    fraction: Column


def exact(c: Column) -> Exact:
    """An EXACT_DECIMAL column in two parts.  Most numbers are below SMALL and stay
    in one piece, since splitting one costs more than summing it."""
    small = c < SMALL
    return Exact(F.when(small, F.lit(0).cast("decimal(20,0)")).otherwise(F.floor(c).cast("decimal(20,0)")),
                 F.when(small, c).otherwise(c % F.lit(1)).cast("decimal(25,18)"))


def exact_sum(c: Exact, weight: Column | None = None) -> Exact:
    """Aggregate: the sum of ``c``, each row counted ``weight`` times."""
    whole, fraction = c.whole.cast("decimal(25,0)"), c.fraction.cast("decimal(25,18)")
    if weight is not None:
        # Digits are so dealt out that no product needs more than 38.
        times = weight.cast("decimal(12,0)")
        whole, fraction = F.when(whole == 0, F.lit(0)).otherwise(whole * times), fraction * times
    rest = exact(F.sum(fraction.cast(EXACT_DECIMAL)))
    return Exact((F.sum(whole.cast("decimal(38,0)")) + rest.whole).cast("decimal(38,0)"), rest.fraction)


def int_div(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator truncated toward zero; NULL for a zero divisor."""
    return F.call_function("div", numerator, F.when(denominator != 0, denominator))


def tenths_half_up(value: Exact, factor: int, denominator: Column) -> Column:
    """round(value * factor / denominator, 1) scaled by 10, as a whole decimal.

    Halves round away from zero.  A zero or NULL denominator gives NULL.
    """
    # Numbers that fit a bigint, as most do, are divided as such: that is much faster.
    times = F.floor(value.fraction * F.lit(20 * factor).cast("decimal(8,0)"))
    few = F.when(denominator != 0, denominator).cast("bigint")
    quick = int_div(times.cast("bigint") + few, few * 2)
    d = F.when(denominator != 0, denominator).cast("decimal(28,0)")
    twenty = F.lit(20 * factor).cast("decimal(8,0)")
    # The denominator is whole, so what the fraction adds below 1 never counts.
    n = (value.whole.cast("decimal(28,0)") * twenty + times + d).cast("decimal(38,0)")
    d = (d * 2).cast("decimal(29,0)")
    return F.when((value.whole == 0) & denominator.between(1, 10**18), quick.cast("decimal(31,0)")).otherwise(
        ((n - n % d) / d).cast("decimal(31,0)"))


def tenths_to_double(tenths: Column) -> Column:
    return tenths.cast("double") / 10


def tenths_to_text(tenths: Column) -> Column:
    """Plain text of tenths/10 without exponent or a trailing '.0' ('60', '37.5')."""
    return F.regexp_replace((tenths / 10).cast("decimal(32,1)").cast("string"), r"\.0$", "")


def speed_tenths(distance_km: Column, minutes: Column) -> Column:
    """Speed in km/h for one trip, rounded half up to 0.1, scaled by 10; NULL for
    a zero or NULL duration.  ``distance_km`` is an EXACT_DECIMAL."""
    return tenths_half_up(exact(distance_km), 60, minutes)
