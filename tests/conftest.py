"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from aviary.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aviary-test-")
    session = build_session(
        "local[4]", "aviary-tests", shuffle_partitions=4,
        extra={"spark.driver.memory": "6g", "spark.checkpoint.dir": scratch},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def norm(value):
    """Comparable form of a cell: floats rounded, NaN and lists normalised."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def as_bag(rows) -> list:
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)
