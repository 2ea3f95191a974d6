"""Preparation jobs: the observation fact table and its filtered views.

Every function reads the raw inputs below ``data_dir`` and returns a lazy
plan, so a downstream job pays only for the columns and rows it uses:
filters reach the Parquet scans and unused columns are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aviary.functions.columns import date_parts
from aviary.operators import observations as obs
from aviary.session import input_job_dir
from aviary.settings import ATLAS_FIRST_MONTH, ATLAS_LAST_MONTH
from aviary.sources.sinks import sink_parquet
from aviary.sources.tables import describe_schema, read_input
from aviary.sources.versions import publish, read_version


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confident identifications joined to recordings and the species list (lazy)."""
    return obs.prepare_observations(
        read_input(spark, data_dir, "recordings"),
        read_input(spark, data_dir, "identifications"),
        read_input(spark, data_dir, "species_list"),
    )


def gridded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared observations with a position, with their national grid square (lazy)."""
    return obs.gridded_observations(
        read_input(spark, data_dir, "recordings"),
        read_input(spark, data_dir, "identifications"),
        read_input(spark, data_dir, "species_list"),
    )


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations fit for statistics (lazy)."""
    return obs.clean_observations(prepared(spark, data_dir))


def atlas_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeding-season, atlas-grade gridded observations (lazy)."""
    recordings = read_input(spark, data_dir, "recordings")
    # The month is tested before the projection, so other recordings are not projected at all.
    in_season = recordings.where(date_parts("date")[1].between(ATLAS_FIRST_MONTH, ATLAS_LAST_MONTH))
    return obs.atlas_prefilter(obs.gridded_observations(
        in_season, read_input(spark, data_dir, "identifications"), read_input(spark, data_dir, "species_list")
    ))


def written(rows: DataFrame, name: str, data_dir: str, out_dir: str | None) -> DataFrame:
    """Write ``rows`` as Parquet, replacing earlier output, and return the written table.

    Without ``out_dir`` each run publishes a new version, so results of
    earlier runs that are still in use stay readable.
    """
    spark = rows.sparkSession
    if out_dir:
        return spark.read.parquet(sink_parquet(rows, out_dir))
    path = input_job_dir(spark, name, data_dir)
    return read_version(spark, path, name, publish(spark, path, {name: rows}))


def prepare_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the observation fact table and write it as Parquet.

    Raw values are bound to the declared schemas by name; a non-null date
    without three integer parts fails the run.
    """
    return written(prepared(spark, data_dir), "observations", data_dir, out_dir)


def add_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grid every positioned observation and write the gridded table as Parquet."""
    return written(gridded(spark, data_dir), "observations_ykj", data_dir, out_dir)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir)


def atlas_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    return atlas_input(spark, data_dir)


def describe_observations_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and simple types of the prepared observation table, in order."""
    return describe_schema(prepared(spark, data_dir))
