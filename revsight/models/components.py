"""Principal components of sparse vectors of any width.

One pass over the rows sums the products of every pair of entries that occur
together. With indicators for categories these are few, and the full covariance
is never built: it is the matrix of these sums less the product of the means.
Its leading components come from subspace iteration on random directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.feature import PCAModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.ml.param import TypeConverters
from pyspark.ml.util import Identifiable
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.models.stages import _param, _Persist

ROWS_AT_A_TIME = 512
SUMS_AT_A_TIME = 1 << 20
FIRST_DIRECTIONS = 128
MAX_TURNS = 300


def vector_entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of every stored entry of an unwrapped vector column."""
    values, indices = vectors.field("values"), vectors.field("indices")
    lengths = np.asarray(values.value_lengths())
    row = np.repeat(np.arange(len(vectors)), lengths)
    slot = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)  # right for dense vectors
    slot[~np.asarray(indices.is_null())[row]] = indices.drop_null().flatten().to_numpy()
    return row, slot, values.flatten().to_numpy()


def dense_blocks(batch: pa.RecordBatch, column: str, rows: int = ROWS_AT_A_TIME) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of an unwrapped vector column: first row, the vector slots in use, and their values as a matrix."""
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)[column]
        if part.field("indices").null_count == len(part):  # dense vectors, all of one length
            block = part.field("values").flatten().to_numpy().reshape(len(part), -1)
            yield start, np.arange(block.shape[1]), block
            continue
        row, slot, values = vector_entries(part)
        used, place = np.unique(slot, return_inverse=True)
        block = np.zeros((len(part), len(used)))
        block[row, place] = values
        yield start, used, block


def unwrapped(df: DataFrame, vector_column: str, *others) -> DataFrame:
    """``vector`` as a plain struct that Arrow can carry, next to other columns."""
    return df.select(F.unwrap_udt(vector_column).alias("vector"), *others)


def _project(batches: Iterable[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, slot, values = vector_entries(batch["vector"])
        inputs = np.column_stack([np.bincount(row, values * column[slot], batch.num_rows) for column in weights.T])
        ends = np.arange(batch.num_rows + 1, dtype=np.int32) * inputs.shape[1]
        vector = pa.StructArray.from_arrays([pa.nulls(batch.num_rows, pa.list_(pa.int32())),
                                             pa.ListArray.from_arrays(ends, inputs.ravel())], ["indices", "values"])
        yield batch.set_column(batch.schema.get_field_index("vector"), "vector", vector)


def projected(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Rows with an unwrapped ``vector``, which becomes its product with each column of ``weights``."""
    columns = [f"`{f.name}` " + ("struct<indices: array<int>, values: array<double>>" if f.name == "vector"
                                 else f.dataType.simpleString()) for f in rows.schema.fields]
    return rows.mapInArrow(lambda batches: _project(batches, weights), ", ".join(columns))


def _compressed(keys: list[np.ndarray], sums: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(place, np.concatenate(sums), len(key))


def _pair_sums(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sums of x[i] * x[j] with i <= j; slot ``width`` is 1 in every row, which gives sums and the row count."""
    keys, sums = [np.empty(0, np.int64)], [np.empty(0)]
    for batch in batches:
        for _, used, block in dense_blocks(batch, "vector"):
            slots = np.append(used, width)
            block = np.column_stack([block, np.ones(len(block))])
            products = np.triu(block.T @ block)
            i, j = np.nonzero(products)
            keys.append(slots[i] * (width + 1) + slots[j])
            sums.append(products[i, j])
        if sum(map(len, keys)) > SUMS_AT_A_TIME:
            key, total = _compressed(keys, sums)
            keys, sums = [key], [total]
    key, total = _compressed(keys, sums)
    yield pa.RecordBatch.from_pydict({"i": key // (width + 1), "j": key % (width + 1), "total": total})


class Covariance(NamedTuple):
    """Population covariance: ``values`` at (i, j), both ways round, less the product of the means."""

    i: np.ndarray
    j: np.ndarray
    values: np.ndarray
    mean: np.ndarray

    def variances(self) -> np.ndarray:
        on_diagonal = self.i == self.j
        out = -self.mean ** 2
        out[self.i[on_diagonal]] += self.values[on_diagonal]
        return np.maximum(out, 0.0)

    def of(self, slots: np.ndarray) -> Covariance:
        """The covariance of some slots only, numbered anew."""
        number = np.full(len(self.mean), -1)
        number[slots] = np.arange(len(slots))
        kept = (number[self.i] >= 0) & (number[self.j] >= 0)
        return Covariance(number[self.i[kept]], number[self.j[kept]], self.values[kept], self.mean[slots])

    def times(self, directions: np.ndarray) -> np.ndarray:
        products = [np.bincount(self.i, self.values * column[self.j], len(self.mean)) for column in directions.T]
        return np.column_stack(products) - np.outer(self.mean, self.mean @ directions)


def covariance(df: DataFrame, vector_column: str, width: int) -> Covariance:
    sums = (unwrapped(df, vector_column).mapInArrow(lambda batches: _pair_sums(batches, width), "i long, j long, total double")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas())
    i, j, total = (sums[c].to_numpy() for c in ("i", "j", "total"))
    counted = (i == width) & (j == width)
    rows = total[counted].sum() or 1.0
    mean = np.zeros(width)
    of_one = (j == width) & (i < width)
    mean[i[of_one]] = total[of_one] / rows
    pairs = j < width
    i, j, total = i[pairs], j[pairs], total[pairs] / rows
    mirrored = i != j
    return Covariance(np.concatenate([i, j[mirrored]]), np.concatenate([j, i[mirrored]]),
                      np.concatenate([total, total[mirrored]]), mean)


def leading_components(matrix: Covariance, share: float, tolerance: float = 1e-7) -> tuple[np.ndarray, np.ndarray]:
    """The fewest leading components that explain ``share`` of the variance, as columns, and each one's share.

    The largest weight of every component is positive. As many random directions
    as slots span everything, so narrow matrices are solved exactly in one turn.
    """
    width, total = len(matrix.mean), matrix.variances().sum()
    if not total:
        return np.eye(width, min(width, 1)), np.zeros(min(width, 1))
    rng, size = np.random.default_rng(0), min(width, FIRST_DIRECTIONS)
    basis = rng.standard_normal((width, size))
    while True:
        for _ in range(MAX_TURNS):
            basis, _ = np.linalg.qr(basis)
            image = matrix.times(basis)
            strength, turn = np.linalg.eigh(basis.T @ image)
            strength, turn = strength[::-1], turn[:, ::-1]
            components, image = basis @ turn, image @ turn
            reached = np.flatnonzero(np.round(np.cumsum(strength) / total, 9) >= share)
            count = reached[0] + 1 if len(reached) else size
            error = np.linalg.norm(image[:, :count] - components[:, :count] * strength[:count], axis=0)
            if size == width or (error <= tolerance * strength[0]).all():
                break
            basis = image
        if len(reached) or size == width:
            break
        size = min(width, 2 * size)
        basis = np.column_stack([components, rng.standard_normal((width, size - components.shape[1]))])
    components = components[:, :count]
    components = components * np.sign(components[np.abs(components).argmax(axis=0), np.arange(count)])
    return components, strength[:count] / total


class SparseVariancePCA(Estimator, _Persist):
    """PCA keeping the fewest leading components whose explained variance reaches a share.

    Components are learned on centred features but applied without centring,
    which only moves each by a constant and lets sparse vectors stay sparse.
    """

    inputCol = _param("inputCol", "input vector column")
    outputCol = _param("outputCol", "output vector column")
    varianceShare = _param("varianceShare", "share of variance to keep", TypeConverters.toFloat)

    def __init__(self, inputCol="selected", outputCol="components", varianceShare=0.95):
        super().__init__()
        self._setDefault(inputCol="selected", outputCol="components", varianceShare=0.95)
        self._set(inputCol=inputCol, outputCol=outputCol, varianceShare=varianceShare)

    def _fit(self, df):
        column = self.getOrDefault(self.inputCol)
        first = df.select(column).first()
        weights, shares = leading_components(covariance(df, column, len(first[0]) if first else 0),
                                             self.getOrDefault(self.varianceShare))
        return projection(weights, shares, column, self.getOrDefault(self.outputCol))


def projection(weights: np.ndarray, shares: np.ndarray, input_column: str, output_column: str) -> PCAModel:
    """Spark's own PCA model with the given components."""
    java_model = JavaParams._new_java_obj(
        "org.apache.spark.ml.feature.PCAModel", Identifiable().uid.replace("Identifiable", "PCA"),
        DenseMatrix(*weights.shape, weights.ravel(order="F")), Vectors.dense(shares))
    model = PCAModel(java_model)
    model._resetUid(java_model.uid())
    return model._set(k=len(shares), inputCol=input_column, outputCol=output_column)
