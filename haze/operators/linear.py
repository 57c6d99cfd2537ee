"""Least-squares linear forecaster on flattened windows, fitted by distributed QR.

The design matrix holds an intercept column and the window's inputs,
flattened oldest row first. Instead of forming the normal equations (whose
condition number is the square of the data's), every task reduces its rows
to the triangular factor R of a QR decomposition of [X | y], updating it one
Arrow batch at a time; factors are then combined in a tree of further QR
steps (each combine stacks a bounded number of 98 x 98 factors). The driver
receives a few small factors and solves R b = c, taking the minimum-norm
solution by SVD when the fit is not unique. Scoring is a JVM-side dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.session import checkpoint_root, ship_package

# Factors combined per tree node, and the number of nodes the driver collects at most.
COMBINE_FANIN = 64


def _reduce(block: np.ndarray) -> np.ndarray:
    """The R factor of ``block`` (rows x k), as a k x k matrix (zero rows padded)."""
    k = block.shape[1]
    r = np.linalg.qr(block, mode="r")
    if r.shape[0] < k:
        r = np.vstack([r, np.zeros((k - r.shape[0], k))])
    return r


def _factor_rows(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    r = np.zeros((0, width))
    for pdf in frames:
        if len(pdf) == 0:
            continue
        x = np.stack(pdf["xf"].to_numpy()).astype(np.float64)
        block = np.column_stack([np.ones(len(pdf)), x, pdf["y"].to_numpy(dtype=np.float64)])
        r = _reduce(np.vstack([r, block]))
    if r.shape[0]:
        yield pd.DataFrame({"r": [r.ravel()]})


def fit_least_squares(windows: DataFrame, x_col: str = "x", y_col: str = "y") -> np.ndarray:
    """Coefficients [intercept, w_1, ..., w_p] of the least-squares fit of y on flattened x."""
    spark = windows.sparkSession
    ship_package(spark)
    flat = windows.select(F.flatten(x_col).alias("xf"), F.col(y_col).alias("y"))
    first = flat.select(F.size("xf")).first()
    if first is None:
        raise ValueError("no training windows")
    p = int(first[0])
    width = p + 2

    checkpoint_root(spark)
    # One small factor per task; stored so that counting and combining do not refactor.
    factors = flat.mapInPandas(lambda it: _factor_rows(it, width), "r array<double>").checkpoint()
    # Tree combine: group factors into nodes of at most COMBINE_FANIN until few remain.
    n = factors.count()
    while n > COMBINE_FANIN:
        groups = max(1, -(-n // COMBINE_FANIN))
        keyed = factors.withColumn("g", F.pmod(F.xxhash64("r"), F.lit(groups)))

        def combine(pdf: pd.DataFrame) -> pd.DataFrame:
            stack = np.vstack([np.asarray(r).reshape(width, width) for r in pdf["r"]])
            return pd.DataFrame({"r": [_reduce(stack).ravel()]})

        factors = keyed.groupBy("g").applyInPandas(combine, "r array<double>").checkpoint()
        n = factors.count()
    stack = np.vstack([np.asarray(r["r"]).reshape(width, width) for r in factors.collect()])
    r = _reduce(stack)
    coef, *_ = np.linalg.lstsq(r[:width - 1, :width - 1], r[:width - 1, width - 1], rcond=None)
    return coef


def linear_prediction(x_col: str, coef: np.ndarray) -> Column:
    """intercept + sum_i w_i * x_i over the flattened ``x_col``, evaluated in the JVM."""
    weights = F.array(*[F.lit(float(w)) for w in coef[1:]])
    terms = F.zip_with(F.flatten(x_col), weights, lambda a, b: a * b)
    return F.aggregate(terms, F.lit(float(coef[0])), lambda acc, t: acc + t)
