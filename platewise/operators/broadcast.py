"""Broadcasting a join side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (menu, products, toppings, recipes) stay far below this.
DEFAULT_MAX_ROWS = 100_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows now (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    A larger side is returned unmarked, so Spark plans a shuffle join (and
    adaptive execution may still broadcast it if it turns out small).
    """
    return F.broadcast(df) if fits(df, max_rows) else df
