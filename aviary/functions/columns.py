"""Scalar column expressions: null/NaN tests, dates, slugs and square keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aviary.settings import NATIONAL_BOX, BoundingBox


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True for a value that is neither null nor NaN.

    Spark orders NaN above every number, so a NaN would pass a ``>=``
    threshold; every threshold filter therefore tests this first.
    """
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def at_least(c: str | Column, threshold: float) -> Column:
    """``c >= threshold`` where null and NaN fail."""
    return is_present(c) & (_col(c) >= F.lit(threshold))


def above(c: str | Column, threshold: float) -> Column:
    """``c > threshold`` where null and NaN fail."""
    return is_present(c) & (_col(c) > F.lit(threshold))


def in_box(lat: str | Column = "lat", lon: str | Column = "lon", box: BoundingBox = NATIONAL_BOX) -> Column:
    """Inclusive bounding-box test; null and NaN positions fail."""
    lat, lon = _col(lat), _col(lon)
    return (
        is_present(lat) & is_present(lon)
        & lat.between(F.lit(box.lat_min), F.lit(box.lat_max))
        & lon.between(F.lit(box.lon_min), F.lit(box.lon_max))
    )


def date_parts(date: str | Column = "date") -> tuple[Column, Column, Column]:
    """Year, month and day of a ``Y-M-D`` text date as integers.

    The date is split on ``-`` and each part cast to int; the calendar is
    not checked, so month 13 passes. A null date gives nulls. Under ANSI
    mode a non-null date without three integer parts fails the job, as a
    malformed export should.
    """
    parts = F.split(_col(date), "-")
    year = F.element_at(parts, 1).cast("int")
    month = F.element_at(parts, 2).cast("int")
    day = F.element_at(parts, 3).cast("int")
    return year, month, day


def calendar_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date of three integers, or null when the calendar (years 1 to 9999) has no such day."""
    year, month, day = _col(year), _col(month), _col(day)
    first = F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.when(day.between(1, F.day(F.last_day(first))), F.date_add(first, day - 1))


def slug(c: str | Column) -> Column:
    """File-safe name: each character outside ASCII letters and digits becomes ``_``."""
    return F.regexp_replace(_col(c), r"[^a-zA-Z0-9]", "_")


def square_key(n: str | Column, e: str | Column, sep: str = ":") -> Column:
    """``n:e`` for display and requests, ``n_e`` for file names."""
    return F.concat_ws(sep, _col(n).cast("string"), _col(e).cast("string"))


def square_file_name(n: str | Column, e: str | Column) -> Column:
    """The stored document name ``{n}_{e}.json`` of a square."""
    return F.concat(square_key(n, e, "_"), F.lit(".json"))


def square_from_file_name(file_name: str | Column = "file_name") -> tuple[Column, Column]:
    """Grid keys ``n`` and ``e`` parsed from a ``{n}_{e}.json`` file name."""
    fn = _col(file_name)
    pattern = r"^(-?\d+)_(-?\d+)\.json$"
    n = F.regexp_extract(fn, pattern, 1)
    e = F.regexp_extract(fn, pattern, 2)
    return (
        F.when(n != "", n.cast("int")).alias("n"),
        F.when(e != "", e.cast("int")).alias("e"),
    )


def round_expectation(c: str | Column, digits: int = 2) -> Column:
    """Round a reported atlas expectation (half to even on exact ties)."""
    return F.bround(_col(c), digits)
