"""Whitening embeddings with an incremental eigendecomposition.

Every partition keeps the spectrum (mean, eigenvalues, eigenvectors) of the
vectors it has seen and updates it by one centred vector at a time. Spectra
are combined a few at a time, again by rank-one updates: one for each
eigenvector of the other and one for the distance between the means. Rounding
errors of many updates are then removed by a Rayleigh-Ritz step: Spark
measures the covariance along the eigenvectors found, which is all but
diagonal, and its small remainder turns them into place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm.rank_one import add_rank_one
from haze.llm.tables import staged
from haze.session import ship_package
from haze.sources.tables import read_table

STEPS = 256  # vectors are rounded down to this part of one
COMPONENTS = 4
FAN_IN = 8  # spectra that one task combines
NO_VARIANCE = 1e-12  # an eigenvalue below this share of the largest counts as zero
SPECTRUM = "part int, n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole steps, of every row whose vector is complete and finite."""
    entry = F.col("embedding")
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return embeddings.filter(F.when(F.size(entry) > 0, ~bad)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(entry, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of vectors of ``measure``, an array whose length depends on the dimension only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_vectors(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    rows = fit.select("x").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(rows.collect(), key=lambda r: r["at"])])


def _row(part: int, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "n": [n], "mean": [mean], "eigenvalues": [values], "eigenvectors": [vectors.ravel()]})


def _partition_spectrum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n = 0
    for batch in batches:
        for x in batch["x"]:
            if not n:
                mean, values, vectors = np.zeros(len(x)), np.zeros(len(x)), np.eye(len(x))
            away = x - mean
            values, vectors = add_rank_one(values, vectors, away, n / (n + 1))
            n += 1
            mean = mean + away / n
    if n:
        yield _row(TaskContext.get().partitionId(), n, mean, values, vectors)


def _combined_spectrum(spectra: pd.DataFrame) -> pd.DataFrame:
    """One spectrum of up to FAN_IN."""
    n = 0
    for s in spectra.itertuples():
        own = s.eigenvectors.reshape(len(s.mean), -1)
        if not n:
            n, mean, values, vectors = s.n, s.mean, s.eigenvalues, own
            continue
        for value, direction in zip(s.eigenvalues, own.T):
            if value > 0:
                values, vectors = add_rank_one(values, vectors, direction, value)
        away = s.mean - mean
        values, vectors = add_rank_one(values, vectors, away, n * s.n / (n + s.n))
        mean = mean + away * (s.n / (n + s.n))
        n += s.n
    return _row(int(spectra["part"].iloc[0]) // FAN_IN, n, mean, values, vectors)


def principal_components(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """n, per-dimension sums, falling eigenvalues and eigenvectors (columns) of the covariance of ``x``.

    ``fit`` has at least one row, and all its vectors have one length.
    """
    ship_package(fit.sparkSession)
    spectra = staged(fit.select("x").mapInPandas(_partition_spectrum, SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = staged(spectra.groupBy(F.floor(F.col("part") / FAN_IN).alias("group"))
                         .applyInPandas(_combined_spectrum, SPECTRUM), "spectra")
    found = spectra.first()
    n, sums = found["n"], _total(fit, lambda x: x.sum(0), "long")
    basis = np.linalg.qr(np.array(found["eigenvectors"]).reshape(len(sums), -1))[0]
    values, turn = np.linalg.eigh(_covariance(fit, n, sums, basis))
    return n, sums, np.maximum(values[::-1], 0), basis @ turn[:, ::-1]


def _covariance(fit: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all vectors along the columns of ``basis``."""
    def products(x: np.ndarray) -> np.ndarray:
        along = (x - sums / n) @ basis
        return along.T @ along

    return _total(fit, products, "double").reshape(basis.shape[1], -1) / n


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each embedding along the strongest components, scaled to unit variance.

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out, and so are vectors of another length than most have. Each distinct
    vector counts once towards the components, so copies carry no weight. A
    component without variance has null in ``whitened``; ``deviation`` is null
    if it exceeds a long. There are at most as many components as dimensions.
    """
    spark = embeddings.sparkSession
    rows = grid_vectors(embeddings)
    size = rows.agg(F.mode(F.size("x"), True)).first()[0]
    if size is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.filter(F.size("x") == size)
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    n, sums, values, vectors = principal_components(fit)
    components = min(components, size)
    varied = values[:components] > NO_VARIANCE * values[0]
    scaled = vectors[:, :components] / np.sqrt(np.where(varied, values[:components], np.inf))
    error = float(np.abs(_covariance(fit, n, sums, scaled) - np.diag(varied)).max())
    explained = values[:components] / (values.sum() or 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch)
            with np.errstate(over="ignore"):
                deviation = ((n * x - sums) ** 2).sum(1)
            too_large = ((float(n) * x - sums) ** 2).sum(1) >= 2.0**63
            whitened = (x - sums / n) @ scaled
            count = batch.num_rows * components
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), components))),
                pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(count, n)),
                pa.array(np.repeat(deviation, components), mask=np.repeat(too_large, components)),
                pa.array(whitened.ravel(), mask=np.tile(~varied, batch.num_rows)),
                pa.array(np.tile(explained, batch.num_rows)),
                pa.array(np.full(count, error))], [part.split()[0] for part in RESULT.split(", ")])

    return rows.mapInArrow(run, RESULT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four strongest components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
