"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of the vectors it has seen, around
their mean. A vector changes the scatter by a matrix of rank one; the new eigenvalues are the roots
of a secular equation, one between each pair of old ones. The spectra of all tasks are
combined by the same updates. The axes found that way are then refined on all vectors at once
(Rayleigh-Ritz): the covariance is measured along them and diagonalised.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.tables import read_text_table
from voltcast.session import cut_lineage

COMPONENTS = 32
_EPS = np.finfo(float).eps
# Halvings of the interval that holds a root. Later passes over the vectors make up for the rest.
_HALVINGS = 45
# Partial results that one task combines.
_FAN_IN = 16
_MAX_REFINEMENTS = 4


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distance of each root of 1 + sum(weights / (poles - x)) from each pole, (root, pole).

    The poles rise. Distances are kept relative to the nearer pole of a root, so that they
    stay exact for roots that almost touch it.
    """
    n = len(poles)
    gap = np.r_[np.diff(poles), weights.sum()]
    from_left = poles[None, :] - poles[:, None]
    middle = 1 + (weights / (from_left - gap[:, None] / 2)).sum(axis=1)
    left = (middle > 0) | (np.arange(n) == n - 1)
    origin = np.where(left, np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
    apart = poles[None, :] - poles[origin][:, None]
    low = np.where(left, 0.0, -gap / 2)
    high = np.where(left, gap / 2, 0.0)
    high[-1] = gap[-1]
    for _ in range(_HALVINGS):
        x = (low + high) / 2
        above = 1 + (weights / (apart - x[:, None])).sum(axis=1) > 0
        high, low = np.where(above, x, high), np.where(above, low, x)
    return (low + high)[:, None] / 2 - apart


@dataclass
class Spectrum:
    """Number and mean of some vectors, with the eigenvalues (rising) and axes of their scatter."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add_outer(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself to the scatter."""
        z, values = v @ self.axes, self.values
        small = 8 * _EPS * max(values[-1], z @ z)
        # Axes of equal eigenvalues may be turned freely: one of them takes all of z.
        cuts = np.flatnonzero(np.diff(values) > small) + 1
        for a, b in zip([0, *cuts], [*cuts, len(z)]):
            if b - a > 1:
                mirror = z[a:b].copy()
                length = np.linalg.norm(mirror)
                mirror[-1] += np.copysign(length, mirror[-1])
                if norm := mirror @ mirror:
                    own = self.axes[:, a:b]
                    own -= np.outer(own @ mirror, 2 * mirror / norm)
                    length = -np.copysign(length, z[b - 1])
                z[a:b - 1], z[b - 1] = 0, length
        moving = np.flatnonzero(z * z > small * _EPS)
        if not len(moving):
            return
        poles = values[moving]
        away = _secular_roots(poles, z[moving] ** 2)
        # The vector for which these roots are exact gives axes at right angles.
        between = poles[:, None] - poles[None, :]
        np.fill_diagonal(between, 1.0)
        exact = np.copysign(np.sqrt(np.abs((away / between).prod(axis=0))), z[moving])
        turn = exact / away
        turn /= np.linalg.norm(turn, axis=1)[:, None]
        self.axes[:, moving] = self.axes[:, moving] @ turn.T
        values[moving] = poles + np.diagonal(away)
        order = np.argsort(values, kind="stable")
        self.values, self.axes = values[order], self.axes[:, order]

    def absorb(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Take in ``n`` vectors whose scatter is the sum of the outer products of ``directions``."""
        total = self.n + n
        apart = mean - self.mean
        for v in (*directions, apart * np.sqrt(self.n * n / total)):
            if v.any():
                self.add_outer(v)
        self.mean = self.mean + apart * (n / total)
        self.n = total

    def absorb_rows(self, rows: np.ndarray) -> None:
        """Take in vectors. Many are first reduced to as many directions as they have entries."""
        mean = rows.mean(axis=0)
        centred = rows - mean
        self.absorb(len(rows), mean, np.linalg.qr(centred, mode="r") if len(rows) > len(mean) else centred)


def _merge_spectra(a: Spectrum, b: Spectrum) -> Spectrum:
    a.absorb(b.n, b.mean, (b.axes * np.sqrt(np.maximum(b.values, 0))).T)
    return a


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _reduced(vectors: DataFrame, start: Callable, add: Callable, merge: Callable):
    """Fold the vectors of each task, then combine the results in small groups; None if there are none."""
    def fold(batches):
        state = None
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                state = add(start(rows.shape[1]) if state is None else state, rows)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()],
                                              "state": [pickle.dumps(state)]})

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(pickle.loads, group.sort_values("part")["state"])
        for other in others:
            first = merge(first, other)
        return pd.DataFrame({"part": [group["part"].min() // _FAN_IN], "state": [pickle.dumps(first)]})

    schema = "part long, state binary"
    parts = cut_lineage(vectors.mapInArrow(fold, schema))
    while parts.count() > 1:
        parts = cut_lineage(parts.groupBy(F.floor(F.col("part") / _FAN_IN)).applyInPandas(combine, schema))
    row = parts.first()
    return row and pickle.loads(row.state)


@dataclass
class Whitening:
    """``n`` vectors' mean, and their principal axes (columns) by falling variance.

    ``explained`` is an axis' share of the whole variance. ``identity_error`` is the largest
    difference between the covariance of the whitened vectors, as measured, and the identity.
    """

    n: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries, and as many as most such vectors."""
    def finite(c: Column) -> Column:
        return F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c)

    rows = rows.where(F.forall(column, finite) & (F.size(column) > 0))
    sizes = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    most = sizes.first()
    return rows.where(F.size(column) == (most.size if most else 0))


def fit(rows: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the vectors in ``column``, which ``usable`` has passed; None for an empty table.

    Axes without variance are left out, so there can be fewer than ``components``.
    """
    vectors = rows.select(F.col(column).cast("array<double>"))

    def add(spectrum: Spectrum, block: np.ndarray) -> Spectrum:
        spectrum.absorb_rows(block)
        return spectrum

    spectrum = _reduced(vectors, Spectrum.empty, add, _merge_spectra)
    if spectrum is None:
        return None
    n, mean = spectrum.n, spectrum.mean
    axes = np.linalg.qr(spectrum.axes[:, ::-1])[0]
    for _ in range(_MAX_REFINEMENTS):
        def measure(total: np.ndarray, block: np.ndarray, axes=axes) -> np.ndarray:
            along = (block - mean) @ axes
            return total + along.T @ along

        covariance = _reduced(vectors, lambda size: np.zeros((size, size)), measure, np.add) / n
        variances = np.diagonal(covariance)
        kept = np.flatnonzero(variances > variances.max() * _EPS * len(mean))[:components]
        scale = np.sqrt(variances[kept])
        error = np.abs(covariance[np.ix_(kept, kept)] / np.outer(scale, scale) - np.eye(len(kept))).max(initial=0)
        if error < 1e-12 and (np.diff(variances[kept]) <= 0).all():
            break
        turned = np.linalg.eigh(covariance)[1][:, ::-1]
        best, axes = axes, np.linalg.qr(axes @ turned)[0]
    else:
        axes = best
    own = axes[:, kept]
    own = own * np.sign(own[np.abs(own).argmax(axis=0), np.arange(len(kept))])
    return Whitening(n, mean, own, variances[kept], variances[kept] / variances.sum(), float(error))


def whiten(rows: DataFrame, column: str, model: Whitening, into: str = "whitened") -> DataFrame:
    """Add the vectors' coordinates along the axes, each with variance one; ``into`` is replaced."""
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        along = (_matrix(vectors) - model.mean) @ model.axes / np.sqrt(model.variances)
        return pa.ListArray.from_arrays(np.arange(len(along) + 1, dtype=np.int32) * along.shape[1], along.ravel())

    return rows.withColumn(into, project(F.col(column).cast("array<double>")))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the strongest components, one row for each.

    Entries are first coded as whole numbers, 64 steps to the unit. ``deviation`` is the exact
    squared distance from the mean, scaled by the squared number of vectors; it is null where
    that doesn't fit into a long. Rows with a missing or non-finite entry are left out.
    """
    code = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))
    rows = usable(read_text_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = rows.select("vec_id", code.alias("x"))
    model = fit(rows, "x")
    columns = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    if model is None:
        return spark.createDataFrame([], columns)
    sums = rows.agg(*[F.sum(F.get("x", F.lit(i))) for i in range(len(model.mean))]).first()
    n = F.lit(model.n).cast("decimal(20,0)")
    apart = F.zip_with("x", F.lit(list(sums)), lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                            lambda total, e: (total + e.cast("decimal(19,0)") * e.cast("decimal(19,0)"))
                            .cast("decimal(38,0)"))
    return (whiten(rows, "x", model).withColumn("deviation", deviation.try_cast("long"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(F.lit(model.explained.tolist()), F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
