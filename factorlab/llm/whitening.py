"""Whiten embeddings with distributed block matrices.

Distinct vectors are centred exactly, numbered, and laid out as rows of a block matrix.
Its transpose times itself is the scatter matrix, small enough to be decomposed in one
place; the block matrix times the whitening matrix gives every vector's components.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.storage import run_folder, write_table

#: Rows of a block; all columns of a vector are in one block.
BLOCK_ROWS = 4096
#: Components with less than this share of the largest variance hold only rounding errors.
MIN_RELATIVE_VARIANCE = 1e-12
#: Tasks that add up a scatter matrix, at most; their sums meet in one.
MAX_PARTIAL_SUMS = 1000
#: Low bits of monotonically_increasing_id that count the rows of a partition.
ROW_BITS = 33


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite entries."""
    return vectors.where(F.coalesce(F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False)))


def on_grid(vector: Column, steps: int = 64, origin: int = 1_000_000) -> Column:
    """Entries as whole numbers of 1/steps, counted from origin: sums and repeats are then exact."""
    return F.transform(vector, lambda c: F.floor(steps * c.cast("double")).cast("long") + origin)


def _numbered(distinct: DataFrame, folder: str) -> DataFrame:
    """`distinct` with `row`, numbers from 0 without gaps: places within the partitions that wrote
    the rows, after the rows of the partitions before."""
    stored = write_table(distinct.withColumn("place", F.monotonically_increasing_id()), f"{folder}/distinct")
    part = F.shiftright("place", ROW_BITS)
    sizes = [(r.part, r.n) for r in stored.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()]
    first = dict(zip((p for p, _ in sizes), np.cumsum([0] + [n for _, n in sizes]).tolist()))
    offsets = distinct.sparkSession.createDataFrame(list(first.items()), "part long, first long")
    row = F.col("first") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    return stored.join(F.broadcast(offsets), part == F.col("part")).withColumn("row", row).drop("part", "first", "place")


def _block_matrix(rows: DataFrame, vector: Column, n: int, width: int) -> BlockMatrix:
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n, width).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """matrix.T @ matrix, added up from up to MAX_PARTIAL_SUMS tasks that each take some blocks of rows."""
    splits = max(1, min(matrix.numRowBlocks, MAX_PARTIAL_SUMS))
    # The Scala method's last argument has no counterpart in Python; without it, one task gets all rows.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, max_components: int = 16, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """Project integer vectors on their principal components, each scaled to variance 1.

    The mean and covariance are those of the distinct vectors.  One row per row of `vectors`:
    its id, n (distinct vectors), deviation (the squared distance from the mean, times n
    squared, exact), whitened and explained (arrays by component, by falling variance; a
    component's share of the total variance) and identity_error (largest entry, by size, of
    the whitened covariance minus the identity).

    Components without variance are left out, so equal vectors have none.  Null vectors are
    dropped and an empty table gives no rows; vectors of different lengths are an error."""
    folder = run_folder(vectors.sparkSession, "whitening")
    rows = vectors.where(F.col(vector_col).isNotNull()).select(id_col, F.col(vector_col).alias("x"))
    distinct = _numbered(rows.select("x").distinct(), folder)
    totals = distinct.select(F.posexplode("x").alias("at", "entry")).groupBy("at").agg(
        F.sum("entry").alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    if len({t.n for t in totals}) > 1:
        raise ValueError("vectors have different lengths")
    n, width = (totals[0].n if totals else 0), len(totals)
    from_mean = F.zip_with("x", F.array(*(F.lit(t.total).cast("long") for t in totals)), lambda x, total: n * x - total)

    matrix = _block_matrix(distinct, F.transform(from_mean, lambda d: d / n), n, width) if n else None
    covariance = _scatter(matrix) / n if n else np.zeros((1, 1))
    variances, directions = np.linalg.eigh(covariance)
    chosen = [k for k in range(width - 1, -1, -1) if variances[k] > MIN_RELATIVE_VARIANCE * variances[-1]][:max_components]
    if not chosen:
        whitened, error = distinct.select("row", F.array().cast("array<double>").alias("whitened")), 0.0
    else:
        scaled = directions[:, chosen] / np.sqrt(variances[chosen])
        blocks = vectors.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel(order="F")))], 1)
        projected = matrix.multiply(BlockMatrix(blocks, width, len(chosen), width, len(chosen)))
        error = float(np.abs(_scatter(projected) / n - np.eye(len(chosen))).max())
        indexed = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
        whitened = indexed.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))

    exact = "decimal(38,0)"
    deviation = F.aggregate(from_mean, F.lit(0).cast(exact), lambda total, d: (total + (d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))).cast(exact))
    fitted = distinct.join(whitened, "row").select("x", deviation.alias("deviation"), "whitened")
    explained = [float(variances[k] / np.trace(covariance)) for k in chosen]
    return rows.join(fitted, "x").select(
        id_col, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
