"""Whitening embeddings with distributed block matrices.

The centred vectors become the rows of a block matrix. Its transpose times itself gives the
scatter matrix, whose eigenvectors are found on the driver, as it is only as large as a vector is
long. The blocks times the whitening matrix give every vector's uncorrelated components.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.sources.workspace import land

#: Rows of a block, and of one block matrix, which counts its rows with 32 bits.
BLOCK_ROWS, MATRIX_ROWS = 1024, 1 << 30
#: Components with less than this share of the largest variance are rounding errors.
LEAST_SHARE = 1e-10


def fixed_point(vectors: DataFrame, vector_col: str, steps: int, zero: int) -> DataFrame:
    """``vectors`` with entries c as whole numbers floor(steps * c) + zero. Vectors that are null
    or hold a null, infinite or undefined entry are left out; other columns stay."""
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is larger
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * steps).cast("long") + zero)
    # Within the condition, as Spark may otherwise compute it for unusable vectors, where it overflows.
    return vectors.withColumn(vector_col, F.when(usable, whole)).where(F.col(vector_col).isNotNull())


def whiten(points: DataFrame, id_col: str, vector_col: str, components: int = 16) -> DataFrame:
    """The whitened components of vectors of whole numbers, those with the most variance first.

    Mean and covariance count each different vector once. One row per vector: ``id_col``,
    ``whitened`` (array of double, as many components as have any variance), ``explained`` (their
    shares of the total variance), ``n`` (different vectors), ``deviation`` (the sum over all
    dimensions of (n * x - sum of x)^2, exact) and ``identity_error``, by how much the covariance
    of the whitened vectors differs from the identity at most. Vectors shorter than the longest
    are left out, null ones too. Repeated rows and ids each keep their row; other columns are
    dropped. Without two different vectors there is no variance, and the arrays are empty.
    """
    numbered = _numbered(points.where(F.col(vector_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")))
    fit = land(numbered.groupBy("x").agg(F.min("row").alias("row")), "fit-list")
    sums = [r.total for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).sort("pos").collect()]
    n, rows = fit.count(), numbered.count()

    centred = lambda frame: frame.select("row", array_to_vector(F.zip_with("x", _longs(sums), lambda x, s: (x * n - s) / n)).alias("vector"))
    scatter = sum((_transpose_times_itself(m) for m in _matrices(centred(fit), rows, len(sums))), np.zeros((len(sums),) * 2))
    variances, directions = np.linalg.eigh(scatter / max(n, 1))
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_SHARE * variances.max()]
    whitening = directions[:, order] / np.sqrt(variances[order])
    explained = F.lit([float(v) for v in variances[order] / variances.sum()]).cast("array<double>") if order else F.array().cast("array<double>")

    if order:
        whitened = land(_projected(_matrices(centred(numbered), rows, len(sums)), whitening), "whitened")
        error = _identity_error(whitened.join(fit.select("row"), "row"), len(order))
    else:
        whitened, error = numbered.select("row", F.array().cast("array<double>").alias("whitened")), None
    far = lambda x, s: (x * n - s).cast("decimal(19,0)")
    deviation = F.aggregate(F.zip_with("x", _longs(sums), far), F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return numbered.join(whitened, "row").select(
        F.col("id").alias(id_col), "whitened", explained.alias("explained"), F.lit(n).cast("long").alias("n"),
        deviation.alias("deviation"), F.lit(error).cast("double").alias("identity_error"))


def _longs(values: list[int]):
    return F.array(*[F.lit(v).cast("long") for v in values]).cast("array<bigint>")


def _numbered(points: DataFrame) -> DataFrame:
    """The longest vectors with consecutive numbers ``row``, from how many each task wrote."""
    longest = points.agg(F.max(F.size("x"))).first()[0]
    written = land(points.where(F.size("x") == (longest or 0)).withColumn("mark", F.monotonically_increasing_id()), "points")
    task, place = F.shiftright("mark", 33), F.col("mark").bitwiseAND((1 << 33) - 1)
    before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = written.groupBy(task.alias("task")).count().select("task", F.coalesce(before, F.lit(0)).alias("start"))  # a row for each task
    return land(written.withColumn("task", task).join(F.broadcast(starts), "task").select("id", "x", (F.col("start") + place).alias("row")), "numbered")


def _matrices(rows: DataFrame, count: int, width: int) -> list[tuple[int, BlockMatrix]]:
    """(first row, block matrix) of (row, vector) rows, in as many matrices as their size needs."""
    made = []
    for first in range(0, count, MATRIX_ROWS):
        part = rows.where((F.col("row") >= first) & (F.col("row") < first + MATRIX_ROWS)).select((F.col("row") - first).alias("row"), "vector")
        size = min(MATRIX_ROWS, count - first)
        made.append((first, IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(part, "vector"), size, width).toBlockMatrix(BLOCK_ROWS, width)))
    return made


def _transpose_times_itself(numbered: tuple[int, BlockMatrix]) -> np.ndarray:
    matrix = numbered[1]
    # The result is one block; without splits of the long side a single task would get all rows.
    # The Python method has no argument for them, so this calls the one below it.
    splits = max(1, matrix.blocks.getNumPartitions())
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrices: list[tuple[int, BlockMatrix]], whitening: np.ndarray) -> DataFrame:
    """(row, whitened) for every row of the matrices."""
    found = None
    for first, matrix in matrices:
        block = Matrices.dense(*whitening.shape, whitening.ravel(order="F"))
        factor = BlockMatrix(matrix.blocks.context.parallelize([((0, 0), block)], 1), *whitening.shape)
        product = matrix.multiply(factor).toIndexedRowMatrix()
        part = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
        part = part.select((F.col("index") + first).alias("row"), vector_to_array("vector").alias("whitened"))
        found = part if found is None else found.union(part)
    return found


def _identity_error(whitened: DataFrame, size: int) -> float:
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
