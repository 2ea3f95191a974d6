"""Preparation of the observation fact table and its standard filters.

prepare_observations  confident identifications + recordings + taxon
add_grid              national 10 km grid square of each positioned row
clean_observations    rows fit for statistics
atlas_prefilter       breeding-season, atlas-grade rows for the atlas comparison
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary import schemas
from aviary.functions.columns import above, at_least, date_parts, in_box, is_present
from aviary.functions.ykj import grid_cell, with_ykj_coordinates
from aviary.operators.dimensions import join_dimension
from aviary.settings import (
    ATLAS_FIRST_MONTH,
    ATLAS_LAST_MONTH,
    ATLAS_MIN_CONFIDENCE,
    GRID_SQUARE_METRES,
    INGEST_MIN_CONFIDENCE,
    NATIONAL_BOX,
    STATS_MIN_CONFIDENCE,
    BoundingBox,
)

_RECORDING_COLUMNS = ("user_anon", "date", "time", "rec_type", "point_count_loc", "lat", "lon", "url")


def join_recordings(identifications: DataFrame, recordings: DataFrame) -> DataFrame:
    """Pair each identification with every recording of equal ``rec_id``.

    Identifications without a recording (or without a ``rec_id``) keep one
    row with null recording columns; recordings without an identification
    drop out. Both sides are hash-partitioned on the key. Identifications
    with a null ``rec_id`` cannot match, so instead of piling onto the one
    partition that null hashes to they are keyed by their own ``result_id``
    and a flag that the recording side never carries.
    """
    ids = (
        identifications
        .withColumn("_no_rec", F.col("rec_id").isNull())
        .withColumn("_rec_key", F.coalesce(F.col("rec_id"), F.col("result_id")))
    )
    recs = recordings.select(
        F.col("rec_id").alias("_rec_key"),
        F.lit(False).alias("_no_rec"),
        *(c for c in recordings.columns if c != "rec_id"),
    )
    return ids.join(recs, on=["_rec_key", "_no_rec"], how="left").drop("_rec_key", "_no_rec")


def enrich_taxon(df: DataFrame, species_list: DataFrame) -> DataFrame:
    """Add ``finbif_species`` and ``identifier`` from the species list (exact label match)."""
    dim = species_list.select("species", "finbif_species", "identifier")
    return join_dimension(df, dim, on="species", how="left")


def prepare_observations(
    recordings: DataFrame,
    identifications: DataFrame,
    species_list: DataFrame,
    min_confidence: float = INGEST_MIN_CONFIDENCE,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The 20-column observation fact table, followed by the recordings' columns named in ``carry``.

    Confident identifications (prediction >= ``min_confidence``) joined to
    their recordings and to the species list, with integer date parts.
    Repeated rows on either side are kept, so pairs multiply.
    """
    ids = identifications.where(at_least("prediction", min_confidence)).drop(*schemas.IDENTIFICATIONS_DROPPED)
    # Dates are parsed before the join, so a malformed one fails the run even without an identification.
    year, month, day = date_parts("date")
    recs = recordings.select("rec_id", *_RECORDING_COLUMNS, year.alias("year"), month.alias("month"), day.alias("day"), *carry)
    joined = enrich_taxon(join_recordings(ids, recs), species_list)
    return joined.select(
        *_RECORDING_COLUMNS, "year", "month", "day",
        "species", "prediction", "song_start", "rec_id", "result_id", "isseen", "isheard",
        "finbif_species", "identifier", *carry,
    )


def gridded_observations(recordings: DataFrame, identifications: DataFrame, species_list: DataFrame) -> DataFrame:
    """Positioned observations with their grid square, equal to ``add_grid(prepare_observations(...))``.

    Every recording is projected once, before its many identifications join it.
    """
    observations = prepare_observations(add_grid(recordings), identifications, species_list, carry=("n", "e"))
    return observations.where(is_present("lat") & is_present("lon"))


def add_grid(observations: DataFrame, size: int = GRID_SQUARE_METRES) -> DataFrame:
    """Keep positioned rows and add their grid square ``n`` (northing) and ``e`` (easting).

    Coordinates are projected to EPSG:2393 and divided by ``size`` metres.
    No box filter comes first, so points abroad get squares too; a point
    the projection cannot place gets null squares.
    """
    positioned = observations.where(is_present("lat") & is_present("lon"))
    projected = with_ykj_coordinates(positioned, "lat", "lon", "_northing", "_easting")
    return projected.select(
        *observations.columns,
        grid_cell(F.col("_northing"), size).alias("n"),
        grid_cell(F.col("_easting"), size).alias("e"),
    )


def is_clean(min_confidence: float = STATS_MIN_CONFIDENCE, box: BoundingBox = NATIONAL_BOX) -> Column:
    """Fit for statistics: complete user, taxon and position, confident, inside the box."""
    return (
        F.col("user_anon").isNotNull() & F.col("finbif_species").isNotNull()
        & above("prediction", min_confidence) & in_box("lat", "lon", box)
    )


def clean_observations(
    observations: DataFrame,
    min_confidence: float = STATS_MIN_CONFIDENCE,
    box: BoundingBox = NATIONAL_BOX,
) -> DataFrame:
    """Rows fit for statistics, reduced to the columns that these use."""
    return observations.where(is_clean(min_confidence, box)).select("user_anon", "finbif_species", "lat", "lon", "prediction")


def is_atlas_grade(
    min_confidence: float = ATLAS_MIN_CONFIDENCE, first_month: int = ATLAS_FIRST_MONTH, last_month: int = ATLAS_LAST_MONTH
) -> Column:
    """Confident enough for the atlas comparison, and in the breeding season."""
    return F.col("month").between(first_month, last_month) & at_least("prediction", min_confidence)


def atlas_prefilter(
    gridded: DataFrame,
    min_confidence: float = ATLAS_MIN_CONFIDENCE,
    first_month: int = ATLAS_FIRST_MONTH,
    last_month: int = ATLAS_LAST_MONTH,
) -> DataFrame:
    """Breeding-season, atlas-grade rows reduced to the 13 atlas columns."""
    return gridded.where(is_atlas_grade(min_confidence, first_month, last_month)).select(*schemas.ATLAS_INPUT_COLUMNS)
