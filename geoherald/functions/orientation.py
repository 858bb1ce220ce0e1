"""Exact, vectorised orientation test that determines which side of a line a point lies on.

No tolerance is used: the test uses floating point where its error bound allows (Shewchuk, 1997)
and falls back to integer arithmetic otherwise.
"""

import numpy as np

# Relative error bound of a 2 x 2 determinant of rounded differences, and an absolute bound for underflow.
_RELATIVE_ERROR, _ABSOLUTE_ERROR = 3.4e-16, 1e-300


def integer_shift(values: np.ndarray) -> int:
    """Return a shift such that multiplying by ``2 ** shift`` scales all the values, and 1, to integers."""
    return 53 - int(np.frexp(values)[1].min(initial=0))


def as_integers(values: np.ndarray, shift: int) -> np.ndarray:
    """Return ``values * 2 ** shift`` as exact Python integers."""
    mantissa, exponent = np.frexp(values)
    return (mantissa * 2.0**53).astype(np.int64).astype(object) << (
        exponent + shift - 53
    ).astype(object)


def cross_product(ax, ay, bx, by, px, py):
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def orientation_sign(ax, ay, bx, by, px, py) -> np.ndarray:
    """Return 1, 0 or -1 for each point left of, on or right of the line from a to b. Accepts floats or integers."""
    if px.dtype == object:
        return np.sign(cross_product(ax, ay, bx, by, px, py))
    with np.errstate(all="ignore"):
        left = (bx - ax) * (py - ay)
        right = (by - ay) * (px - ax)
        is_certain = (
            np.abs(left - right)
            > _RELATIVE_ERROR * (np.abs(left) + np.abs(right)) + _ABSOLUTE_ERROR
        )
    sign = np.where(is_certain, np.where(left > right, 1, -1), 0)
    on_line = ((bx == ax) | (py == ay)) & ((by == ay) | (px == ax)) | (px == bx) & (
        py == by
    )
    uncertain = np.flatnonzero(~is_certain & ~on_line)
    if len(uncertain):
        coords = np.stack([coord[uncertain] for coord in (ax, ay, bx, by, px, py)])
        sign[uncertain] = orientation_sign(*as_integers(coords, integer_shift(coords)))
    return sign
