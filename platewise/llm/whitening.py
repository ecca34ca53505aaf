"""Whitening embeddings: projecting them on the principal directions of the
distinct vectors, each scaled to variance 1.

The entries are first rounded down to a fixed grid, as whole numbers.  Sums are
then exact, so the mean doesn't depend on how rows are spread over tasks.
Every task reduces its centred rows to one triangular matrix by QR, block after
block, and these are stacked and reduced in turn.  The last one has the same
covariance as all rows; its singular values and vectors (see ``singular``) are
the scales and directions.  It has as many rows as a vector has entries.

Vectors that are null, or hold null or non-finite entries, are left out, as are
those of another length than most.  Repeated vectors count once in the fit and
are all projected.  Directions without variance are left out, so equal vectors
alone, or an empty table, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.singular import right_singular
from platewise.llm.storage import keep, read

# Steps of the grid in a unit, and what is added to make all entries positive.
STEPS, OFFSET = 64, 1_000_000
# Rows reduced at once, and triangular matrices stacked by one task.
BLOCK_ROWS, STACKED = 4096, 32


class Whitening(NamedTuple):
    """A fit: number of distinct vectors, their sums per entry, the directions as
    columns, and the variance along each and in total."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, x): the usable vectors on the grid."""
    entry = lambda c: c.cast("double")
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(entry(c)) & (F.abs(entry(c)) != float("inf")))
    rows = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(whole, F.lit(False)))
    lengths = rows.groupBy(F.size(vector).alias("n")).count()
    usual = lengths.agg(F.max(F.struct("count", "n"))["n"]).scalar()
    return rows.where(F.size(vector) == usual).select("vec_id", F.transform(
        vector, lambda c: F.floor(entry(c) * STEPS) + OFFSET).alias("x"))


def _added(parts: DataFrame, name: str) -> np.ndarray:
    """Sums over all rows of each place of a list column."""
    places = parts.select(F.posexplode(name).alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in places.orderBy("place").collect()])


def _triangle(rows: DataFrame) -> np.ndarray:
    """The triangular matrix of all rows of the list column ``r``."""

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = _matrix(batch.column(0).slice(start, BLOCK_ROWS))
                r = np.linalg.qr(block if r is None else np.vstack((r, block)), "r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([_lists(r)], names=["r"])

    reduce = lambda df: keep(df.mapInArrow(reduce_rows, "r array<double>"), "triangles")
    rows = reduce(rows)
    while (count := rows.count()) > STACKED * (width := len(rows.first()["r"])):
        rows = reduce(rows.repartition(-(-count // (STACKED * width))))
    return np.linalg.qr(np.array([r["r"] for r in rows.collect()]), "r")


def fit_whitening(distinct: DataFrame, most: int) -> Whitening | None:
    """The fit to the vectors ``x`` of ``distinct``, with up to ``most`` directions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.append(_matrix(b.column(0)).sum(axis=0), len(b)) for b in batches if len(b))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([_lists(total[None])], names=["sums"])

    *sums, count = _added(distinct.select("x").mapInArrow(add, "sums array<long>"), "sums").tolist() or [0]
    if not count:
        return None
    sums = np.array(sums, np.int64)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([_lists((_matrix(batch.column(0)) * count - sums) / count)], names=["r"])

    r = _triangle(distinct.select("x").mapInArrow(centre, "r array<double>"))
    square = np.zeros((len(sums), len(sums)))
    square[:len(r)] = r
    values, directions = right_singular(square, most)
    return Whitening(count, sums, directions, values / count, float((square ** 2).sum()) / count)


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) per row of ``vectors``: the coordinates along
    the fit's directions, and the squared distance from the mean in grid steps times
    count ** 2 (null if it exceeds a long)."""
    scaled = fit.directions / np.sqrt(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = _matrix(batch.column(1)) * fit.count - fit.sums
                fits = (far.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array((far * far).sum(axis=1), mask=~fits), _lists(far / fit.count @ scaled)],
                    names=["vec_id", "deviation", "whitened"])

    rows = vectors.select(F.col("vec_id").cast("long"), "x")
    return rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """Largest difference of the whitened vectors' covariance from the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = np.column_stack((_matrix(batch.column(2)), np.ones(len(batch))))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([_lists(total.reshape(1, -1))], names=["products"])

    rows = whitened(distinct.select(F.lit(0).alias("vec_id"), "x"), fit)
    width = len(fit.variances)
    moments = _added(rows.mapInArrow(products, "products array<double>"), "products").reshape(width + 1, width + 1) / fit.count
    means = moments[:width, width]
    return float(np.abs(moments[:width, :width] - np.outer(means, means) - np.eye(width)).max())


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the 16 strongest directions, with the share of
    the variance that each explains."""
    vectors = keep(usable_vectors(read(spark, root, "embeddings")), "grid-vectors")
    distinct = keep(vectors.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, 16)
    if fit is None or not len(fit.variances):
        return vectors.limit(0).selectExpr("vec_id", "1 component", "1L n", "1L deviation", "1D whitened",
                                           "1D explained", "1D identity_error")
    error = identity_error(distinct, fit)
    shares = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances])
    return whitened(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"))
