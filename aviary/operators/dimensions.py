"""Joins of fact tables with dimension tables.

A dimension is broadcast to every task only after its rows and bytes have
been checked against bounds; above them the join is left to a shuffle
(sort-merge, with adaptive execution free to switch strategy at run
time). The check runs on the dimension alone, which is small by nature
(a label list, a name file, the national grid), so it is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary.settings import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and its values, written as text, ``BROADCAST_MAX_BYTES``."""
    rows, size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when its size is proven small, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact table with a dimension, broadcasting the dimension when it is small."""
    return fact.join(sized_broadcast(dim, max_rows), on=on, how=how)


def materialized(dim: DataFrame) -> DataFrame:
    """Store a small derived table once in the session's checkpoint folder.

    For tables that are cheap to keep but costly to derive (JSON parsing,
    several joins, or an aggregate over the whole fact table): a reliable
    checkpoint computes them once, later size checks, broadcasts and
    joins read the stored rows, and a lost executor recomputes nothing.
    """
    return dim.checkpoint(eager=True)
