"""Spatial operators of the density job: hexagon grid, point counts, border tests.

Points are never joined with the grid: a point's candidate cells follow
from arithmetic on its coordinates, so counting is one narrow step and a
partial aggregation. Border tests use a latitude-strip index of the border
edges: each strip lists the edges crossing it, points join their strip
by equality (the strip table is broadcast after a size check) and a ray
test runs over that short edge list. No point is compared with the whole
border and no all-pairs join is formed.

The grid leaves gaps: columns are 2r apart and rows sqrt(3)*r, with odd
rows shifted by 1.5r, so about a quarter of the plane lies in no cell. A
point on a shared edge counts in both cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aviary.functions.polygons import clip_convex, clip_half_plane, ring_area, unite
from aviary.operators.dimensions import fits_broadcast, materialized
from aviary.settings import DENSITY_COUNTRY, HEX_SIZE_DEGREES

SQRT3 = math.sqrt(3.0)
# Slack for points that sit exactly on an edge, in degrees.
EDGE_EPS = 1e-12
# Pieces of less area (square degrees) than this are contacts, not land.
MIN_AREA = 1e-12
# Height of a latitude strip of the border index, in degrees.
STRIP_DEGREES = 0.05


@dataclass(frozen=True)
class HexGrid:
    """Origin, cell radius and size of the density grid."""

    min_x: float
    min_y: float
    r: float
    rows: int
    cols: int

    @property
    def h(self) -> float:
        return SQRT3 * self.r


def boundary_rings(boundaries: DataFrame, name: str = DENSITY_COUNTRY) -> DataFrame:
    """One country's rings, copies of a (polygon, ring) collapsed."""
    return boundaries.where(F.col("name") == name).dropDuplicates(["polygon_id", "ring_id"])


def boundary_bounds(rings: DataFrame) -> DataFrame:
    """Envelope over every point of every ring."""
    pts = rings.select(F.explode("ring").alias("p"))
    return pts.agg(
        F.min("p.x").alias("min_x"), F.min("p.y").alias("min_y"),
        F.max("p.x").alias("max_x"), F.max("p.y").alias("max_y"),
    )


def make_grid(rings: DataFrame, hex_size: float = HEX_SIZE_DEGREES) -> HexGrid:
    """Grid parameters from the border envelope (one aggregated row)."""
    b = boundary_bounds(rings).first()
    r = hex_size / 2.0
    cols = int((b["max_x"] - b["min_x"]) / (2 * r)) + 2
    rows = int((b["max_y"] - b["min_y"]) / (SQRT3 * r)) + 2
    return HexGrid(b["min_x"], b["min_y"], r, rows, cols)


def _centre(grid: HexGrid, row: Column, col: Column) -> tuple[Column, Column]:
    shift = F.when(row % 2 == 1, F.lit(1.5 * grid.r)).otherwise(F.lit(0.0))
    cx = F.lit(grid.min_x) + col.cast("double") * F.lit(2 * grid.r) + shift
    cy = F.lit(grid.min_y) + row.cast("double") * F.lit(grid.h)
    return cx, cy


def _vertices(grid: HexGrid, cx: Column, cy: Column) -> Column:
    return F.array(*[
        F.struct(
            (cx + F.lit(grid.r * math.cos(math.radians(60 * k)))).alias("x"),
            (cy + F.lit(grid.r * math.sin(math.radians(60 * k)))).alias("y"),
        )
        for k in range(6)
    ])


def hex_grid(spark_rings: DataFrame, hex_size: float = HEX_SIZE_DEGREES) -> DataFrame:
    """Every cell of the grid with its centre and six vertices."""
    grid = make_grid(spark_rings, hex_size)
    spark = spark_rings.sparkSession
    cells = spark.range(grid.rows * grid.cols).select(
        (F.col("id") / grid.cols).cast("int").alias("row"), (F.col("id") % grid.cols).cast("int").alias("col")
    )
    cx, cy = _centre(grid, F.col("row"), F.col("col"))
    return cells.select("row", "col", cx.alias("center_x"), cy.alias("center_y")).select(
        "row", "col", "center_x", "center_y", _vertices(grid, F.col("center_x"), F.col("center_y")).alias("vertices")
    )


def assign_cells(points: DataFrame, grid: HexGrid, x: str = "x", y: str = "y") -> DataFrame:
    """Each point once per closed cell containing it (columns ``row``, ``col`` added).

    A point lies between two row centres; in each of those rows it can be
    in one of the two nearest columns. Those four candidates are tested
    exactly; points in the gaps get no row.
    """
    r, h = grid.r, grid.h
    dx = F.col(x) - F.lit(grid.min_x)
    dy = F.col(y) - F.lit(grid.min_y)
    base = F.floor(dy / F.lit(h)).cast("int")
    cands = []
    for dr in (0, 1):
        row = base + F.lit(dr)
        shift = F.when(row % 2 == 1, F.lit(1.5 * r)).otherwise(F.lit(0.0))
        c0 = F.floor((dx - shift) / F.lit(2 * r)).cast("int")
        for dc in (0, 1):
            cands.append(F.struct(row.alias("row"), (c0 + F.lit(dc)).alias("col")))
    exploded = points.withColumn("_cand", F.explode(F.array(*cands)))
    row, col = F.col("_cand.row"), F.col("_cand.col")
    cx, cy = _centre(grid, row, col)
    rx = F.abs(F.col(x) - cx)
    ry = F.abs(F.col(y) - cy)
    inside = (
        row.between(0, grid.rows - 1) & col.between(0, grid.cols - 1)
        & (ry <= F.lit(h / 2 + EDGE_EPS))
        & (F.lit(SQRT3) * rx + ry <= F.lit(SQRT3 * r + EDGE_EPS))
    )
    return exploded.where(inside).withColumn("row", row).withColumn("col", col).drop("_cand")


def hex_counts(points: DataFrame, grid: HexGrid, x: str = "x", y: str = "y", by: list[str] | None = None) -> DataFrame:
    """Points per cell (and per ``by`` columns), non-empty cells only."""
    keys = (by or []) + ["row", "col"]
    return assign_cells(points, grid, x, y).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- border index

def border_edges(rings: DataFrame) -> DataFrame:
    """Every edge of every ring: polygon_id, x1, y1, x2, y2."""
    n = F.size("ring")
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.transform(idx, lambda i: F.struct(
        F.element_at("ring", i + 1).alias("a"), F.element_at("ring", ((i + 1) % n) + 1).alias("b")
    ))
    return rings.select("polygon_id", F.explode(pairs).alias("e")).select(
        "polygon_id",
        F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"),
    )


def strip_index(rings: DataFrame, strip: float = STRIP_DEGREES) -> DataFrame:
    """Latitude strip -> per polygon, the border edges whose y-range meets the strip."""
    edges = border_edges(rings)
    lo = F.floor(F.least("y1", "y2") / F.lit(strip)).cast("long")
    hi = F.floor(F.greatest("y1", "y2") / F.lit(strip)).cast("long")
    return (
        edges.select(
            "polygon_id", F.explode(F.sequence(lo, hi)).alias("strip"), F.struct("x1", "y1", "x2", "y2").alias("edge")
        )
        .groupBy("strip", "polygon_id").agg(F.collect_list("edge").alias("edges"))
        .groupBy("strip").agg(F.collect_list("edges").alias("polygons"))
    )


def _on_segment(px: Column, py: Column, e: Column) -> Column:
    x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    scale = F.abs(x2 - x1) + F.abs(y2 - y1) + F.lit(1.0)
    return (
        (F.abs(cross) <= F.lit(EDGE_EPS) * scale)
        & (px >= F.least(x1, x2) - F.lit(EDGE_EPS)) & (px <= F.greatest(x1, x2) + F.lit(EDGE_EPS))
        & (py >= F.least(y1, y2) - F.lit(EDGE_EPS)) & (py <= F.greatest(y1, y2) + F.lit(EDGE_EPS))
    )


def _crosses(px: Column, py: Column, e: Column) -> Column:
    x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
    straddles = (y1 > py) != (y2 > py)
    return straddles & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1)


def flag_in_land(points: DataFrame, rings: DataFrame, x: str = "x", y: str = "y", out: str = "inside",
                 strip: float = STRIP_DEGREES) -> DataFrame:
    """Add ``out``: the point is in land (shells minus holes) or on its border.

    Even-odd ray casting over the rings of each polygon gives its shell minus
    its holes; land is the union of the polygons, which may overlap. Points on
    an edge count as inside.
    """
    # The index holds the edges in lists, so its size is judged by their number.
    index = strip_index(rings, strip)
    if fits_broadcast(border_edges(rings)):
        index = F.broadcast(index)
    keyed = points.withColumn("strip", F.floor(F.col(y) / F.lit(strip)).cast("long"))
    joined = keyed.join(index, on="strip", how="left")
    px, py = F.col(x), F.col(y)

    def holds(edges: Column) -> Column:
        crossings = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(_crosses(px, py, e), 1).otherwise(0))
        return (crossings % 2 == 1) | F.exists(edges, lambda e: _on_segment(px, py, e))

    return joined.withColumn(out, F.coalesce(F.exists("polygons", holds), F.lit(False))).drop("strip", "polygons")


# ---------------------------------------------------------------- clipping

def _segments_touch(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> Column:
    """Closed segments p and q share a point (orientation test with slack)."""
    def orient(ax, ay, bx, by, cx, cy):
        return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    d1 = orient(q1x, q1y, q2x, q2y, p1x, p1y)
    d2 = orient(q1x, q1y, q2x, q2y, p2x, p2y)
    d3 = orient(p1x, p1y, p2x, p2y, q1x, q1y)
    d4 = orient(p1x, p1y, p2x, p2y, q2x, q2y)
    eps = F.lit(EDGE_EPS)
    proper = (((d1 > eps) & (d2 < -eps)) | ((d1 < -eps) & (d2 > eps))) & (
        ((d3 > eps) & (d4 < -eps)) | ((d3 < -eps) & (d4 > eps))
    )

    def on(ax, ay, bx, by, cx, cy, d):
        return (F.abs(d) <= eps) & (cx >= F.least(ax, bx) - eps) & (cx <= F.greatest(ax, bx) + eps) & (
            cy >= F.least(ay, by) - eps) & (cy <= F.greatest(ay, by) + eps)

    return proper | on(q1x, q1y, q2x, q2y, p1x, p1y, d1) | on(q1x, q1y, q2x, q2y, p2x, p2y, d2) | on(
        p1x, p1y, p2x, p2y, q1x, q1y, d3) | on(p1x, p1y, p2x, p2y, q2x, q2y, d4)


def clip_cells(cells: DataFrame, rings: DataFrame, grid: HexGrid) -> DataFrame:
    """Keep cells whose closed hexagon shares a point with land.

    A cell touches land when a vertex of it lies in land, or a border edge
    meets the hexagon (an end inside it or a crossing with one of its
    edges). Border edges reach only the cells their bounding box covers,
    found arithmetically and joined by (row, col).
    """
    cells = materialized(cells)
    keys = cells.select("row", "col")
    cx, cy = _centre(grid, F.col("row"), F.col("col"))
    verts = keys.select("row", "col", F.explode(_vertices(grid, cx, cy)).alias("v")).select(
        "row", "col", F.col("v.x").alias("x"), F.col("v.y").alias("y")
    )
    by_vertex = flag_in_land(verts, rings).where("inside").select("row", "col")

    r, h = grid.r, grid.h
    edges = border_edges(rings)
    row_lo = F.floor((F.least("y1", "y2") - F.lit(grid.min_y)) / F.lit(h) - 0.5).cast("int")
    row_hi = F.ceil((F.greatest("y1", "y2") - F.lit(grid.min_y)) / F.lit(h) + 0.5).cast("int")
    col_lo = F.floor((F.least("x1", "x2") - F.lit(grid.min_x)) / F.lit(2 * r) - 1.5).cast("int")
    col_hi = F.ceil((F.greatest("x1", "x2") - F.lit(grid.min_x)) / F.lit(2 * r) + 0.5).cast("int")
    near = (
        edges.withColumn("row", F.explode(F.sequence(F.greatest(row_lo, F.lit(0)), F.least(row_hi, F.lit(grid.rows - 1)))))
        .withColumn("col", F.explode(F.sequence(F.greatest(col_lo, F.lit(0)), F.least(col_hi, F.lit(grid.cols - 1)))))
        .join(keys, on=["row", "col"], how="left_semi")
    )
    ncx, ncy = _centre(grid, F.col("row"), F.col("col"))
    near = near.withColumn("vs", _vertices(grid, ncx, ncy)).withColumn("_cx", ncx).withColumn("_cy", ncy)

    def in_hex(px: Column, py: Column) -> Column:
        rx = F.abs(px - F.col("_cx"))
        ry = F.abs(py - F.col("_cy"))
        return (ry <= F.lit(h / 2 + EDGE_EPS)) & (F.lit(SQRT3) * rx + ry <= F.lit(SQRT3 * r + EDGE_EPS))

    vs = F.col("vs")
    touches = in_hex(F.col("x1"), F.col("y1")) | in_hex(F.col("x2"), F.col("y2")) | F.exists(
        F.sequence(F.lit(0), F.lit(5)),
        lambda k: _segments_touch(
            F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
            vs[k]["x"], vs[k]["y"], vs[(k + 1) % 6]["x"], vs[(k + 1) % 6]["y"],
        ),
    )
    by_edge = near.where(touches).select("row", "col")
    touching = by_vertex.unionByName(by_edge).distinct()
    return cells.join(touching, on=["row", "col"], how="left_semi")


def _land_in_cell(cell: np.ndarray, polygons: list[list[np.ndarray]]) -> tuple[float, list[np.ndarray]]:
    """Area and rings of the land in one convex cell."""
    shapes = []
    for rings in polygons:
        shell, *holes = (clip_convex(ring, cell) for ring in rings)
        holes = [hole for hole in holes if ring_area(hole) > MIN_AREA]
        area = ring_area(shell) - sum(map(ring_area, holes))
        if area > MIN_AREA:
            shapes.append((area, [shell, *holes]))
    if len(shapes) > 1:
        pieces = [ring for ring in unite([rings for _, rings in shapes]) if ring_area(ring) > 0]
        area = sum(map(ring_area, pieces))
        # Polygons apart from each other keep their own rings.
        if area < sum(a for a, _ in shapes) - MIN_AREA:
            return area, pieces
    return sum(a for a, _ in shapes), [ring for _, rings in shapes for ring in rings]


def cut_cells(cells: DataFrame, rings: DataFrame, grid: HexGrid) -> DataFrame:
    """Add the shape that is left of each cell when it is cut to the land: ``area`` and closed ``rings``.

    A point lies in the shape when an odd number of the rings enclose it.
    Cells that only touch land have area 0 and no rings. The work is split by
    grid row: each row gets its cells and the polygons that reach it.
    """
    half = grid.h / 2

    def cut_row(cells: pd.DataFrame, land: pd.DataFrame) -> pd.DataFrame:
        if cells.empty:
            return pd.DataFrame()
        polygons = []
        middle = grid.min_y + cells["row"].iloc[0] * grid.h
        for _, polygon in land.sort_values("ring_id").groupby("polygon_id"):
            band = []
            for ring in polygon["ring"]:
                points = np.array([(p["x"], p["y"]) for p in ring], dtype=float).reshape(-1, 2)
                points = clip_half_plane(points, 0.0, 1.0, middle + half + EDGE_EPS)
                band.append(clip_half_plane(points, 0.0, -1.0, half - middle + EDGE_EPS))
            polygons.append(band)
        corners = np.array([(math.cos(math.radians(60 * k)), math.sin(math.radians(60 * k))) for k in range(6)])
        areas, shapes = [], []
        for row, col in zip(cells["row"], cells["col"]):
            centre = (grid.min_x + col * 2 * grid.r + (1.5 * grid.r if row % 2 else 0.0), middle)
            area, pieces = _land_in_cell(centre + grid.r * corners, polygons)
            areas.append(area)
            shapes.append([[{"x": x, "y": y} for x, y in [*ring, ring[0]]] for ring in pieces])
        return cells.assign(area=areas, rings=shapes)

    def row_of(y: Column) -> Column:
        return (y - F.lit(grid.min_y)) / F.lit(grid.h)

    ys = F.transform("ring", lambda p: p["y"])
    # A polygon goes to a row with all its rings, so the rows follow from its outer ring.
    reach = rings.where("ring_id = 0").select("polygon_id", F.explode(F.sequence(
        F.floor(row_of(F.array_min(ys)) - 0.5).cast("int"), F.ceil(row_of(F.array_max(ys)) + 0.5).cast("int")
    )).alias("row"))
    land = rings.join(reach, on="polygon_id").select("row", "polygon_id", "ring_id", "ring")
    point = T.StructType().add("x", "double").add("y", "double")
    schema = T.StructType([*cells.schema.fields]).add("area", "double").add("rings", T.ArrayType(T.ArrayType(point)))
    return cells.groupBy("row").cogroup(land.groupBy("row")).applyInPandas(cut_row, schema)
