"""Land made of overlapping polygons, and hexagons cut to it."""

from __future__ import annotations

import random

import numpy as np

from aviary import schemas
from aviary.functions.polygons import ring_area, unite
from aviary.operators import geo

SHELL = [(0.05, 0.05), (1.7, 0.1), (1.6, 1.5), (0.9, 0.9), (0.1, 1.6)]
HOLE = [(0.5, 0.3), (1.1, 0.35), (0.8, 0.7)]
# Covers a part of the mainland, of its hole and of the sea.
OVERLAP = [(0.9, 0.2), (2.1, 0.4), (1.9, 1.2), (1.0, 0.6)]
ISLAND = [(0.4, 1.75), (0.7, 1.7), (0.6, 1.95)]


def encloses(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def on_land(x, y):
    mainland = encloses(SHELL, x, y) and not encloses(HOLE, x, y)
    return mainland or encloses(OVERLAP, x, y) or encloses(ISLAND, x, y)


def border(spark):
    rings = [(1, 0, SHELL), (1, 1, HOLE), (2, 0, OVERLAP), (3, 0, ISLAND)]
    return spark.createDataFrame(
        [("X", p, r, [{"x": x, "y": y} for x, y in [*ring, ring[0]]]) for p, r, ring in rings], schemas.BOUNDARIES)


def test_land_is_the_union_of_its_polygons(spark):
    rnd = random.Random(5)
    points = [(rnd.random() * 2.4 - 0.1, rnd.random() * 2.2 - 0.1) for _ in range(1500)]
    flagged = geo.flag_in_land(spark.createDataFrame(points, "x double, y double"), border(spark)).collect()
    assert len(flagged) == len(points)
    assert all(r.inside == on_land(r.x, r.y) for r in flagged)


def test_cut_cells_cover_exactly_the_land_inside_them(spark):
    rings = border(spark)
    grid = geo.make_grid(rings, 0.4)
    cells = geo.hex_grid(rings, 0.4).selectExpr("row", "col", "1L AS count")
    kept = geo.clip_cells(cells, rings, grid)
    cut = geo.cut_cells(kept, rings, grid).collect()
    assert len(cut) == kept.count() > 20
    rnd = random.Random(8)
    for cell in cut:
        shape = [[(p.x, p.y) for p in ring] for ring in cell.rings]
        assert all(ring[0] == ring[-1] for ring in shape)
        cx = grid.min_x + cell.col * 2 * grid.r + (1.5 * grid.r if cell.row % 2 else 0.0)
        cy = grid.min_y + cell.row * grid.h
        hits = trials = 0
        for _ in range(600):
            dx, dy = (rnd.random() * 2 - 1) * grid.r, (rnd.random() * 2 - 1) * grid.h / 2
            in_cell = 3**0.5 * abs(dx) + abs(dy) <= 3**0.5 * grid.r
            in_shape = sum(encloses(ring[:-1], cx + dx, cy + dy) for ring in shape) % 2 == 1
            assert in_shape == (in_cell and on_land(cx + dx, cy + dy))
            hits, trials = hits + in_shape, trials + 1
        box = 2 * grid.r * grid.h
        assert abs(cell.area - box * hits / trials) < 0.1 * box


def test_union_area_of_squares():
    def square(x, y):
        return [np.array([(x, y), (x + 2.0, y), (x + 2.0, y + 2), (x, y + 2)])]

    assert abs(sum(map(ring_area, unite([square(0, 0), square(1, 1)]))) - 7) < 1e-12
    assert abs(sum(map(ring_area, unite([square(0, 0), square(0, 0)]))) - 4) < 1e-12
    assert abs(sum(map(ring_area, unite([square(0, 0), square(2, 0)]))) - 8) < 1e-12
