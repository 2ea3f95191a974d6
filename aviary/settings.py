"""Thresholds, bounds and fixed values shared by the jobs.

Every job takes these as defaults; callers may pass other values.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude/longitude box around the country (WGS84 degrees)."""

    lat_min: float = 59.719384
    lat_max: float = 70.095071
    lon_min: float = 19.032174
    lon_max: float = 31.587662


NATIONAL_BOX = BoundingBox()

# Confidence thresholds of the three job families.
INGEST_MIN_CONFIDENCE = 0.7  # preparation keeps prediction >= 0.7
STATS_MIN_CONFIDENCE = 0.9  # statistics keep prediction > 0.9 (strict)
ATLAS_MIN_CONFIDENCE = 0.95  # atlas comparison keeps prediction >= 0.95

# Breeding season used by the atlas comparison and the species maps.
ATLAS_FIRST_MONTH = 5
ATLAS_LAST_MONTH = 7
SUMMER_MONTHS = (5, 6, 7)

# An atlas expectation must reach this value for a species to be plausible.
ATLAS_MIN_EXPECTATION = 1.0
ATLAS_PREDICTION_DIGITS = 2

# Atlas classes A to D of the square documents.
ATLAS_CLASSES_A_TO_D = (
    "MY.atlasClassEnumA",
    "MY.atlasClassEnumB",
    "MY.atlasClassEnumC",
    "MY.atlasClassEnumD",
)

# How many listed squares an atlas run processes at most.
SQUARE_LIMIT = 10_000

# Size of a national grid square in metres.
GRID_SQUARE_METRES = 10_000

# Hexagon size (across, degrees) of the density grid and its country.
HEX_SIZE_DEGREES = 0.2
DENSITY_COUNTRY = "Finland"

# Development samples.
SAMPLE_HEAD_ROWS = 100_000
SAMPLE_RANDOM_ROWS = 10_000
SAMPLE_RANDOM_SEED = 42

# Top lists of the density report.
TOP_K = 10

# Confidence histogram bins.
HISTOGRAM_BINS = 100

# Largest dimension that jobs broadcast to every task; bigger
# dimensions are joined with a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256_000_000
