"""Eigenvalues and eigenvectors of a symmetric matrix after a rank-one update."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - x)), one right of each pole, all found side by side.

    ``poles`` rise and differ, ``weights`` are positive. Also returns every pole
    less every root (poles down, roots across), exact even where both almost
    agree, because each root is held as its distance from the nearer pole.
    """
    right = np.append(poles[1:], poles[-1] + 2 * weights.sum())
    half = (right - poles) / 2
    apart = poles[:, None] - poles
    near_left = 1 + weights @ (1 / (apart - half)) >= 0
    origin = np.where(near_left, poles, right)
    apart = poles[:, None] - origin
    low, high = np.where(near_left, 0, -half), np.where(near_left, half, 0)
    left, right = poles - origin, right - origin
    up_to = np.tri(len(poles)).T  # the poles left of each root
    at = (low + high) / 2
    for _ in range(80):
        inverse = 1 / (apart - at)
        inverse_left = inverse * up_to
        total, total_left = weights @ inverse, weights @ inverse_left
        value = 1 + total
        done = np.abs(value) <= 4 * EPS * (1 + total - 2 * total_left)
        if done.all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Interpolate by one pole on either side, with the slopes of the poles there.
        slope_all, slope_left = weights @ (inverse * inverse), weights @ (inverse_left * inverse)
        a, b = left - at, right - at
        c = value - a * slope_left - b * (slope_all - slope_left)
        p, q = (a + b) * value - a * b * slope_all, a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = at + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        at = np.where(done, at, np.where((step > low) & (step < high), step, (low + high) / 2))
    return origin + at, apart - at


def add_rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and eigenvectors (columns) of the matrix plus factor * change * change'.

    Deflation keeps eigenvectors that the change does not touch: directions of
    an equal eigenvalue are turned until the change meets only one of them.
    """
    z = change @ vectors
    length = np.sqrt(z @ z)
    tolerance = 8 * EPS * max(values[-1], factor * length * length)
    if factor * length * length <= tolerance:
        return values, vectors
    close = np.flatnonzero(np.diff(values) <= tolerance)
    if len(close):
        vectors = vectors.copy()
        for run in np.split(close, np.flatnonzero(np.diff(close) > 1) + 1):
            part = slice(run[0], run[-1] + 2)
            mirror = z[part].copy()
            size = np.sqrt(mirror @ mirror)
            if size > 0:
                end = -size if mirror[-1] > 0 else size
                mirror[-1] -= end
                vectors[:, part] -= np.outer(vectors[:, part] @ mirror, mirror) * (2 / (mirror @ mirror))
                z[part] = 0
                z[run[-1] + 1] = end
    live = factor * length * np.abs(z) > tolerance
    roots, apart = secular_roots(values[live], factor * z[live] ** 2)
    # The change for which these roots are exact gives orthogonal eigenvectors.
    poles = values[live]
    gaps = poles - poles[:, None]
    np.fill_diagonal(gaps, 1)
    exact = np.sqrt(np.abs(np.prod(apart / gaps, axis=1))) * np.sign(z[live])
    turn = exact[:, None] / apart
    turn /= np.sqrt((turn * turn).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[live], vectors[:, live] = roots, vectors[:, live] @ turn
    order = np.argsort(values)
    return values[order], vectors[:, order]
