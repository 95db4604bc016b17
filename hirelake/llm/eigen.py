"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The factors L D L^T of a shifted matrix have as many positive pivots in D as the
matrix has eigenvalues above the shift.  Such counts halve an interval until it
holds one eigenvalue only; Rayleigh quotient iteration then converges cubically
to it, and a last pair of counts certifies which number the eigenvalue has.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17 ** 0.5) / 8
_EPS = np.finfo(float).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are above ``shift``.

    Pivots are single entries or blocks of two, chosen so that no factor grows
    much (Bunch and Kaufman); a block of two always has one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        below = np.abs(a[1:, 0])
        other = int(below.argmax()) + 1 if len(below) else 0
        most = below[other - 1] if other else 0.0
        pair = False
        if abs(a[0, 0]) < _PIVOT * most:
            reach = np.abs(np.delete(a[other], other)).max()
            if abs(a[0, 0]) * reach < _PIVOT * most ** 2:
                pair = abs(a[other, other]) < _PIVOT * reach
                place = int(pair)
                a[[place, other]] = a[[other, place]]
                a[:, [place, other]] = a[:, [other, place]]
        if pair:
            above += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            above += a[0, 0] > 0
            a = a[1:, 1:] - (np.outer(a[1:, 0], a[0, 1:] / a[0, 0]) if most else 0.0)
    return int(above)


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, scale: float) -> np.ndarray:
    while True:
        try:
            return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += _EPS * scale


def _refine(matrix: np.ndarray, shift: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to those found before."""
    known = np.array(found).reshape(len(found), len(matrix))
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    best = (np.inf, shift, vector)
    for step in range(30):
        vector = _solve(matrix, shift, vector, scale)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - value * vector)
        if step > 2 and error >= best[0]:
            break
        best = min(best, (error, value, vector), key=lambda x: x[0])
        if step:  # the first steps keep the shift, so that the vector turns to the nearest eigenvalue
            shift = value
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    The matrix has no negative eigenvalues but for rounding.  Those that rounding
    can't tell from zero are left out.  Equal eigenvalues get vectors at right angles.
    """
    scale = float(np.abs(matrix).sum(1).max(initial=0.0))
    least = 8 * len(matrix) * _EPS * scale
    values, vectors = [], []
    for number in range(1, min(count, count_above(matrix, least)) + 1):
        low, high = least, values[-1] + least if values else scale + least
        low_count, high_count = None, None
        while True:
            narrow = high - low <= least
            if narrow or (low_count == number and high_count == number - 1):
                value, vector = _refine(matrix, (low + high) / 2, vectors, scale)
                if narrow or low < value <= high:
                    break
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= number:
                low, low_count = middle, above
            else:
                high, high_count = middle, above
        if not count_above(matrix, value + least) < number <= count_above(matrix, value - least):
            raise ArithmeticError(f"eigenvalue {number} was not isolated")
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(vectors), len(matrix))
