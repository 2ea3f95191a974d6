"""Validation reports on the raw inputs: what preparation keeps, drops or passes unchecked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.functions.columns import at_least, in_box, is_present
from aviary.operators.dimensions import join_dimension
from aviary.settings import INGEST_MIN_CONFIDENCE
from aviary.sources.tables import read_input


def _confident(df: DataFrame) -> DataFrame:
    return df.where(at_least("prediction", INGEST_MIN_CONFIDENCE))


def orphan_identifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confident identifications whose recording is missing (or whose rec_id is null).

    A null rec_id never matches; such rows are keyed by their result_id and
    a flag so they spread over partitions instead of meeting in one.
    """
    ids = _confident(read_input(spark, data_dir, "identifications")).select(
        "result_id", "rec_id", "species", "prediction",
        F.coalesce("rec_id", "result_id").alias("_key"), F.col("rec_id").isNull().alias("_no_rec"),
    )
    recs = read_input(spark, data_dir, "recordings").select(
        F.col("rec_id").alias("_key"), F.lit(False).alias("_no_rec")
    ).distinct()
    return ids.join(recs, on=["_key", "_no_rec"], how="left_anti").select("result_id", "rec_id", "species", "prediction")


def recordings_without_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings with no confident identification, with their identification count at any confidence."""
    per_rec = read_input(spark, data_dir, "identifications").where(F.col("rec_id").isNotNull()).groupBy("rec_id").agg(
        F.count(F.lit(1)).alias("identifications"),
        F.count_if(at_least("prediction", INGEST_MIN_CONFIDENCE)).alias("confident"),
    )
    recs = read_input(spark, data_dir, "recordings").select("rec_id").distinct()
    return (
        recs.join(per_rec, on="rec_id", how="left")
        .where(F.coalesce(F.col("confident"), F.lit(0)) == 0)
        .select("rec_id", F.coalesce(F.col("identifications"), F.lit(0)).cast("long").alias("identifications"))
    )


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier labels the species list cannot map to a taxon identifier."""
    per_label = read_input(spark, data_dir, "identifications").where(F.col("species").isNotNull()).groupBy("species").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(at_least("prediction", INGEST_MIN_CONFIDENCE)).alias("confident_rows"),
    )
    listed = read_input(spark, data_dir, "species_list").select(
        "species", F.lit(True).alias("_listed"), "identifier"
    )
    joined = join_dimension(per_label, listed, "species", "left")
    reason = F.when(F.col("_listed").isNull(), F.lit("unlisted")).when(
        F.col("identifier").isNull(), F.lit("no identifier")
    )
    return joined.select("species", reason.alias("reason"), "rows", "confident_rows").where(F.col("reason").isNotNull())


def duplicate_identifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result ids occurring more than once: rows, distinct rows, predictions and model versions.

    The repeated ids are found from that column alone, so only their rows are
    shuffled with all columns. Exact copies are then collapsed by grouping on
    all ten columns (nulls group together, NaN equals NaN), which also
    pre-aggregates the skew of a much-repeated result.
    """
    ids = read_input(spark, data_dir, "identifications")
    repeated = ids.groupBy(F.col("result_id").alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    ids = ids.join(repeated, F.col("result_id").eqNullSafe(F.col("_repeated")), "left_semi")
    exact = ids.groupBy(*ids.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_result = exact.groupBy("result_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.when(is_present("prediction"), F.col("prediction"))).alias("predictions"),
        F.count_distinct("model_version").alias("model_versions"),
    )
    return per_result.select(
        "result_id", F.col("rows").cast("long"), "distinct_rows", "predictions", "model_versions"
    )


def invalid_recording_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings whose date is missing, not ``YYYY-MM-DD``, or not a real calendar day."""
    date = F.col("date")
    reason = (
        F.when(date.isNull(), F.lit("null"))
        .when(~date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("format"))
        .when(F.try_to_date(date, "yyyy-MM-dd").isNull(), F.lit("calendar"))
    )
    return (
        read_input(spark, data_dir, "recordings")
        .select("rec_id", "date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def unusable_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings whose position is missing, a 0,0 placeholder, or outside the national box."""
    reason = (
        F.when(~(is_present("lat") & is_present("lon")), F.lit("missing"))
        .when((F.col("lat") == 0) & (F.col("lon") == 0), F.lit("zero"))
        .when(~in_box("lat", "lon"), F.lit("outside"))
    )
    return (
        read_input(spark, data_dir, "recordings")
        .select("rec_id", "lat", "lon", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
