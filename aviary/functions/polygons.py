"""Plane geometry of small shapes on NumPy arrays: clip a polygon to a convex cell, unite overlapping pieces.

A ring is an (n, 2) array of corner points, first point not repeated. A
list of rings covers the points that an odd number of them enclose, so a
polygon with holes is its outer ring and its hole rings in one list.
"""

from __future__ import annotations

import numpy as np


def ring_area(ring: np.ndarray) -> float:
    """Area enclosed by a ring, whatever its direction."""
    if len(ring) < 3:
        return 0.0
    x, y = (ring - ring[0]).T
    return abs(float(x @ np.roll(y, -1) - y @ np.roll(x, -1))) / 2


def clip_half_plane(ring: np.ndarray, a: float, b: float, c: float) -> np.ndarray:
    """The part of a ring where ``a*x + b*y <= c``; pieces stay joined along the cut line."""
    if len(ring) == 0:
        return ring
    side = ring @ np.array([a, b]) - c
    after, next_side = np.roll(ring, -1, axis=0), np.roll(side, -1)
    crosses = side * next_side < 0
    share = np.where(crosses, side / np.where(crosses, side - next_side, 1.0), 0.0)
    cuts = ring + share[:, None] * (after - ring)
    points = np.stack([ring, cuts], axis=1).reshape(-1, 2)
    return points[np.stack([side <= 0, crosses], axis=1).ravel()]


def clip_convex(ring: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """The part of a ring inside a convex cell whose corners run counter-clockwise."""
    for (x1, y1), (x2, y2) in zip(cell, np.roll(cell, -1, axis=0)):
        a, b = y2 - y1, x1 - x2
        ring = clip_half_plane(ring, a, b, a * x1 + b * y1)
    return ring


def _levels(edges: np.ndarray) -> np.ndarray:
    """Heights at which the order of the edges can change: their ends and their crossings."""
    x1, y1, x2, y2 = edges.T
    dx, dy = x2 - x1, y2 - y1
    turn = dx[:, None] * dy[None, :] - dy[:, None] * dx[None, :]
    off_x, off_y = x1[None, :] - x1[:, None], y1[None, :] - y1[:, None]
    with np.errstate(all="ignore"):
        at = (off_x * dy[None, :] - off_y * dx[None, :]) / turn
        other = (off_x * dy[:, None] - off_y * dx[:, None]) / turn
    meets = (at > 0) & (at < 1) & (other > 0) & (other < 1)
    return np.unique(np.concatenate([y1, y2, (y1[:, None] + at * dy[:, None])[meets]]))


def unite(shapes: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The union of shapes (each a list of rings) as trapezoids that share no inner point."""
    edges = np.array([
        (*p, *q, owner) for owner, rings in enumerate(shapes) for ring in rings
        for p, q in zip(ring, np.roll(ring, -1, axis=0)) if p[1] != q[1]
    ]).reshape(-1, 5)
    levels = _levels(edges[:, :4])
    out = []
    for low, high in zip(levels, levels[1:]):
        middle = (low + high) / 2
        here = edges[(np.minimum(edges[:, 1], edges[:, 3]) < middle) & (np.maximum(edges[:, 1], edges[:, 3]) > middle)]
        x1, y1, x2, y2, owner = here.T
        at_low, at_middle, at_high = (x1 + (x2 - x1) * (y - y1) / (y2 - y1) for y in (low, middle, high))
        inside: set[float] = set()
        start = None
        for i in np.argsort(at_middle, kind="stable"):
            inside ^= {owner[i]}
            if inside and start is None:
                start = i
            elif not inside:
                out.append(np.array([
                    (at_low[start], low), (at_low[i], low), (at_high[i], high), (at_high[start], high)]))
                start = None
    return out
