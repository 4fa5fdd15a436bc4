"""Eigenvectors of a symmetric matrix: single-precision ones, corrected by matrix products in extended precision.

A correction compares X'X with the identity and X'AX with a diagonal, and takes from both how far every
vector leans towards the others (Ogita and Aishima 2018).  Each one doubles the number of right digits.
That works only between eigenvalues further apart than the remaining error.  Vectors of closer ones
span the right space but are turned within it: a small eigenproblem of that space alone, shifted by the
common eigenvalue so that their differences count in full, turns them back (Ogita and Aishima 2019).
"""

from __future__ import annotations

import numpy as np

STEPS = 20


def corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One correction: new vectors, eigenvalues, which pairs are too close to tell apart, and the largest change."""
    size = len(matrix)
    lack = np.eye(size, dtype=matrix.dtype) - vectors.T @ vectors
    turned = vectors.T @ (matrix @ vectors)
    turned = (turned + turned.T) / 2
    values = np.diag(turned) / (1 - np.diag(lack))
    off = turned - np.diag(values)
    near = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(matrix.astype(float), 2) * np.linalg.norm(lack.astype(float)))
    apart = values[None, :] - values[:, None]
    close = np.abs(apart) <= near
    lean = np.where(close, lack / 2, (turned + values[None, :] * lack) / np.where(close, 1, apart))
    return vectors + vectors @ lean, values, close, float(np.abs(lean).max())


def clusters(values: np.ndarray, close: np.ndarray) -> list[np.ndarray]:
    """Groups of two and more neighbouring eigenvalues that are too close to tell apart."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(~close[order[:-1], order[1:]]) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and vectors as right as the matrix's own number type allows."""
    noise, before = 100 * len(matrix) * np.finfo(matrix.dtype).eps, np.inf
    for _ in range(STEPS):
        vectors, values, close, change = corrected(matrix, vectors)
        turned = False
        for group in clusters(values, close):
            own = vectors[:, group]
            inner = own.T @ (matrix @ own - values[group].mean() * own)
            size = np.abs(inner).max()
            if size > noise:  # else the eigenvalues are equal as far as the matrix can tell
                vectors[:, group] = own @ np.linalg.eigh((inner / size).astype(float))[1][:, ::-1]
                turned = True
        if not turned and (change < noise or change > before / 4):
            break
        before = change
    return values, vectors


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit vectors as columns, right to double precision.

    Vectors of equal eigenvalues are some orthonormal basis of their space.
    """
    scale = np.abs(matrix).max() or 1
    matrix = np.asarray(matrix, np.longdouble) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1]
    for precision in (np.float64, np.longdouble):
        values, vectors = refined(matrix.astype(precision), vectors.astype(precision))
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]
