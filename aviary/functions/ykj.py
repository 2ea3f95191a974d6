"""WGS84 latitude/longitude to the Finnish uniform grid (KKJ, EPSG:2393).

The transformation is the standard published one, available both as an
Arrow-batched NumPy function (the default for tables) and as Spark column
expressions:

1. WGS84 geodetic (height 0) to geocentric X, Y, Z.
2. The inverse of the KKJ -> WGS84 seven-parameter position-vector Helmert
   transformation.
3. Geocentric to geodetic on the International 1924 ellipsoid (Bowring).
4. Transverse Mercator on that ellipsoid with the Krueger series to sixth
   order in the third flattening (Karney 2011): central meridian 27 E,
   scale 1, false easting 3,500,000 m.

Accuracy is at the millimetre level over the country, well inside the
metre that decides between neighbouring 10 km squares.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
# International 1924 (Hayford) ellipsoid of KKJ.
INTL_A = 6378388.0
INTL_INV_F = 297.0
# KKJ -> WGS84 position-vector Helmert parameters: translations (m),
# rotations (arc seconds) and scale (parts per million).
HELMERT_T = (-96.062, -82.428, -121.753)
HELMERT_R_ARCSEC = (4.801, 0.345, -1.376)
HELMERT_SCALE_PPM = 1.496
# Uniform grid projection: central meridian, scale factor, false easting/northing.
YKJ_LON0 = 27.0
YKJ_K0 = 1.0
YKJ_FALSE_EASTING = 3_500_000.0
YKJ_FALSE_NORTHING = 0.0

_ARCSEC = math.pi / (180.0 * 3600.0)


def _krueger_alpha(n: float) -> list[float]:
    """Forward Krueger coefficients alpha_1..alpha_6 (Karney 2011, eq. 35)."""
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    return [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]


def _lit(x: float) -> Column:
    return F.lit(float(x))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Written as a transform over a one-element array. Inside the body the
    value is a variable reference, so an expression that uses a stage many
    times stays linear in size even when the optimizer substitutes it into
    pushed-down filters or join conditions.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def ykj_coordinates(lat: str | Column = "lat", lon: str | Column = "lon") -> Column:
    """Struct ``(northing, easting)`` in metres (EPSG:2393) of WGS84 degrees ``lat``, ``lon``."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon

    f_w = 1.0 / WGS84_INV_F
    e2_w = f_w * (2 - f_w)
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (r * _ARCSEC for r in HELMERT_R_ARCSEC)
    m = 1.0 + HELMERT_SCALE_PPM * 1e-6
    f_i = 1.0 / INTL_INV_F
    a_i = INTL_A
    b_i = a_i * (1 - f_i)
    e2_i = f_i * (2 - f_i)
    ep2_i = e2_i / (1 - e2_i)
    n = f_i / (2 - f_i)
    e_i = math.sqrt(e2_i)
    big_a = a_i / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    alpha = _krueger_alpha(n)

    def transverse_mercator(t: Column) -> Column:
        # 4. Transverse Mercator (Krueger series) from conformal latitude terms.
        xi, eta = t["xip"], t["etap"]
        for j, a_j in enumerate(alpha, start=1):
            xi = xi + _lit(a_j) * F.sin(_lit(2 * j) * t["xip"]) * F.cosh(_lit(2 * j) * t["etap"])
            eta = eta + _lit(a_j) * F.cos(_lit(2 * j) * t["xip"]) * F.sinh(_lit(2 * j) * t["etap"])
        return F.struct(
            (_lit(YKJ_K0 * big_a) * xi + _lit(YKJ_FALSE_NORTHING)).alias("northing"),
            (_lit(YKJ_K0 * big_a) * eta + _lit(YKJ_FALSE_EASTING)).alias("easting"),
        )

    def conformal(g: Column) -> Column:
        s = F.sin(g["phi"])
        dlam = g["lam"] - _lit(math.radians(YKJ_LON0))
        return let(
            F.struct(
                # Tangent of the conformal latitude.
                F.sinh(F.atanh(s) - _lit(e_i) * F.atanh(_lit(e_i) * s)).alias("t"),
                dlam.alias("dlam"),
            ),
            lambda c: let(
                F.struct(
                    F.atan2(c["t"], F.cos(c["dlam"])).alias("xip"),
                    F.atanh(F.sin(c["dlam"]) / F.sqrt(_lit(1.0) + c["t"] * c["t"])).alias("etap"),
                ),
                transverse_mercator,
            ),
        )

    def geodetic_kkj(x: Column) -> Column:
        # 3. Geocentric -> geodetic on International 1924 (Bowring 1976).
        p = F.sqrt(x["x"] * x["x"] + x["y"] * x["y"])
        return let(
            F.struct(p.alias("p"), F.atan2(x["z"] * _lit(a_i), p * _lit(b_i)).alias("theta")),
            lambda q: let(
                F.struct(
                    F.atan2(
                        x["z"] + _lit(ep2_i * b_i) * F.pow(F.sin(q["theta"]), 3),
                        q["p"] - _lit(e2_i * a_i) * F.pow(F.cos(q["theta"]), 3),
                    ).alias("phi"),
                    F.atan2(x["y"], x["x"]).alias("lam"),
                ),
                conformal,
            ),
        )

    def helmert(w: Column) -> Column:
        # 2. Inverse Helmert: remove translation and scale, then rotate back (transpose).
        return let(
            F.struct(
                ((w["x"] - _lit(tx)) / _lit(m)).alias("dx"),
                ((w["y"] - _lit(ty)) / _lit(m)).alias("dy"),
                ((w["z"] - _lit(tz)) / _lit(m)).alias("dz"),
            ),
            lambda d: let(
                F.struct(
                    (d["dx"] + _lit(rz) * d["dy"] - _lit(ry) * d["dz"]).alias("x"),
                    (_lit(-rz) * d["dx"] + d["dy"] + _lit(rx) * d["dz"]).alias("y"),
                    (_lit(ry) * d["dx"] - _lit(rx) * d["dy"] + d["dz"]).alias("z"),
                ),
                geodetic_kkj,
            ),
        )

    # 1. WGS84 geodetic (height 0) -> geocentric.
    return let(
        F.struct(F.radians(lat).alias("phi"), F.radians(lon).alias("lam")),
        lambda a: let(
            F.struct(
                F.sin(a["phi"]).alias("sphi"), F.cos(a["phi"]).alias("cphi"),
                F.sin(a["lam"]).alias("slam"), F.cos(a["lam"]).alias("clam"),
            ),
            lambda b: let(
                F.struct((_lit(WGS84_A) / F.sqrt(_lit(1.0) - _lit(e2_w) * b["sphi"] * b["sphi"])).alias("nu")),
                lambda c: let(
                    F.struct(
                        (c["nu"] * b["cphi"] * b["clam"]).alias("x"),
                        (c["nu"] * b["cphi"] * b["slam"]).alias("y"),
                        (c["nu"] * _lit(1 - e2_w) * b["sphi"]).alias("z"),
                    ),
                    helmert,
                ),
            ),
        ),
    )


def ykj_numpy(lat, lon):
    """The same transformation on NumPy arrays: (northing, easting) in metres."""
    import numpy as np

    lat = np.asarray(lat, dtype="float64")
    lon = np.asarray(lon, dtype="float64")
    with np.errstate(all="ignore"):
        # 1. WGS84 geodetic (height 0) -> geocentric.
        f_w = 1.0 / WGS84_INV_F
        e2_w = f_w * (2 - f_w)
        phi, lam = np.radians(lat), np.radians(lon)
        sphi = np.sin(phi)
        nu = WGS84_A / np.sqrt(1.0 - e2_w * sphi * sphi)
        x_w = nu * np.cos(phi) * np.cos(lam)
        y_w = nu * np.cos(phi) * np.sin(lam)
        z_w = nu * (1 - e2_w) * sphi
        # 2. Inverse Helmert: remove translation and scale, then rotate back (transpose).
        tx, ty, tz = HELMERT_T
        rx, ry, rz = (r * _ARCSEC for r in HELMERT_R_ARCSEC)
        m = 1.0 + HELMERT_SCALE_PPM * 1e-6
        dx, dy, dz = (x_w - tx) / m, (y_w - ty) / m, (z_w - tz) / m
        x = dx + rz * dy - ry * dz
        y = -rz * dx + dy + rx * dz
        z = ry * dx - rx * dy + dz
        # 3. Geocentric -> geodetic on International 1924 (Bowring 1976).
        f_i = 1.0 / INTL_INV_F
        a_i = INTL_A
        b_i = a_i * (1 - f_i)
        e2_i = f_i * (2 - f_i)
        ep2_i = e2_i / (1 - e2_i)
        p = np.sqrt(x * x + y * y)
        theta = np.arctan2(z * a_i, p * b_i)
        phi_k = np.arctan2(z + ep2_i * b_i * np.sin(theta) ** 3, p - e2_i * a_i * np.cos(theta) ** 3)
        lam_k = np.arctan2(y, x)
        # 4. Transverse Mercator (Krueger series).
        n = f_i / (2 - f_i)
        e_i = math.sqrt(e2_i)
        big_a = a_i / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
        s = np.sin(phi_k)
        t = np.sinh(np.arctanh(s) - e_i * np.arctanh(e_i * s))
        dlam = lam_k - math.radians(YKJ_LON0)
        xi_p = np.arctan2(t, np.cos(dlam))
        eta_p = np.arctanh(np.sin(dlam) / np.sqrt(1.0 + t * t))
        xi, eta = xi_p.copy(), eta_p.copy()
        for j, a_j in enumerate(_krueger_alpha(n), start=1):
            xi += a_j * np.sin(2 * j * xi_p) * np.cosh(2 * j * eta_p)
            eta += a_j * np.cos(2 * j * xi_p) * np.sinh(2 * j * eta_p)
    return YKJ_K0 * big_a * xi + YKJ_FALSE_NORTHING, YKJ_K0 * big_a * eta + YKJ_FALSE_EASTING


def _ykj_batch(lat, lon):
    import pandas as pd

    northing, easting = ykj_numpy(lat.to_numpy(dtype="float64", na_value=float("nan")),
                                  lon.to_numpy(dtype="float64", na_value=float("nan")))
    return pd.DataFrame({"northing": northing, "easting": easting})


def ykj_coordinates_batched(lat: str | Column = "lat", lon: str | Column = "lon") -> Column:
    """Struct ``(northing, easting)`` computed on Arrow batches with NumPy.

    The fast path for large tables: one vectorised call per batch of rows.
    It is declared nondeterministic to keep the optimizer from copying the
    call into every filter on a grid square.
    """
    from pyspark.sql.functions import pandas_udf

    udf = pandas_udf(_ykj_batch, "northing double, easting double").asNondeterministic()
    return udf(F.col(lat) if isinstance(lat, str) else lat, F.col(lon) if isinstance(lon, str) else lon)


def with_ykj_coordinates(
    df: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    northing: str = "northing",
    easting: str = "easting",
    vectorized: bool = True,
) -> DataFrame:
    """Add ``northing`` and ``easting`` (m, EPSG:2393) for WGS84 degrees ``lat``, ``lon``.

    ``vectorized`` uses the Arrow-batched NumPy version; otherwise the
    transformation is built from Spark expressions.
    """
    g = "_ykj"
    coords = ykj_coordinates_batched(lat, lon) if vectorized else ykj_coordinates(lat, lon)
    return df.withColumn(g, coords).select(
        *df.columns, F.col(f"{g}.northing").alias(northing), F.col(f"{g}.easting").alias(easting)
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(1e15))


def grid_cell(metres: Column, size: int) -> Column:
    """``floor(metres / size)`` as int; null when the coordinate is not finite."""
    return F.when(_finite(metres), F.floor(metres / F.lit(float(size))).cast("int"))
