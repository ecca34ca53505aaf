"""Turning comma-separated id lists into rows or into name lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.cleaning import list_pieces
from platewise.operators.broadcast import fits


def explode_list(df: DataFrame, keep: Sequence[str], list_col: str, piece: str,
                 position: str | None = None) -> DataFrame:
    """One row per comma-separated piece of ``list_col``, trimmed.

    ``''`` gives one row with piece ``''``; a NULL list gives none.  With
    ``position`` the 0-based place of the piece in the list is kept, so
    later aggregations can restore list order after a shuffle.
    """
    pieces = list_pieces(F.col(list_col))
    if position:
        return df.select(*keep, F.posexplode(pieces).alias(position, piece))
    return df.select(*keep, F.explode(pieces).alias(piece))


def id_text(c: Column) -> Column:
    """The decimal text of an integer id, the form list pieces must equal."""
    return c.cast("string")


def names_in_list(list_col: Column, lookup: Column) -> Column:
    """Names of the pieces of a cleaned list, in list order.

    ``lookup`` is a map from id text to name.  Pieces that are not keys of
    the map (blanks, junk, unknown ids) are skipped; repeated ids repeat.
    """
    names = F.transform(list_pieces(list_col), lambda p: F.try_element_at(lookup, p))
    # Most lists are empty, and need no look at the map.
    return F.when(list_col == "", F.array().cast("array<string>")).otherwise(
        F.filter(names, lambda x: x.isNotNull()))


def with_list_names(df: DataFrame, lists: dict[str, str], lookup: DataFrame,
                    max_lookup_rows: int = 100_000, sort_by: str | None = None) -> DataFrame:
    """Add, per ``list column -> output column``, the array of names of the
    pieces that match ``lookup`` (columns ``id_text``, ``name``), in list
    order, repeats kept.  The list columns must not be NULL.

    A lookup table of checked, bounded size becomes one map, applied within
    each row: ``df`` isn't shuffled.  A larger one is joined instead: the
    pieces of each distinct list are exploded with their positions, joined,
    and folded back in position order.

    The result is sorted by ``sort_by``, if given.  A sort reads its rows twice, so
    it comes before the names are looked up where no join follows.
    """
    if fits(lookup, max_lookup_rows):
        mapping = lookup.select(
            F.map_from_entries(F.collect_list(F.struct("id_text", "name")))).scalar()
        out = (df.orderBy(sort_by) if sort_by else df).withColumn("_lookup", mapping)
        for src, dst in lists.items():
            out = out.withColumn(dst, names_in_list(F.col(src), F.col("_lookup")))
        return out.drop("_lookup")
    out = df
    for src, dst in lists.items():
        pieces = explode_list(df.select(src).distinct(), [src], src, "id_text", position="_pos")
        folded = (pieces.join(lookup, "id_text").groupBy(src)
                  .agg(F.sort_array(F.collect_list(F.struct("_pos", "name"))).alias("_named")))
        out = (out.join(folded, src, "left")
               .withColumn(dst, F.coalesce(F.transform("_named", lambda s: s["name"]),
                                           F.array().cast("array<string>")))
               .drop("_named"))
    return out.orderBy(sort_by) if sort_by else out
