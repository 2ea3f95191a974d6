"""Statistics, seasonality and per-species summary jobs over the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.functions.columns import in_box, slug
from aviary.operators import stats
from aviary.operators.atlas import name_lookup
from aviary.operators.dimensions import join_dimension, materialized
from aviary.plans.observations import clean, gridded, prepared
from aviary.session import input_job_dir, shared_dir
from aviary.sources.sinks import sink_csv, sink_per_key, store_table
from aviary.sources.tables import read_input
from aviary.settings import ATLAS_MIN_CONFIDENCE, SUMMER_MONTHS


def clean_species_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean observations per accepted species; written as a comma-separated file with a header."""
    counts = stats.species_counts(clean(spark, data_dir)).orderBy(F.col("count").desc())
    counts = store_table(counts, "species_counts")
    sink_csv(counts, out_dir or input_job_dir(spark, "species_counts", data_dir), sep=",")
    return counts


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.confidence_histogram(clean(spark, data_dir))


def species_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir).groupBy("finbif_species").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("user_anon").alias("users")
    )


def approx_users_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per species from a HyperLogLog sketch: 0.6% standard error, and nearly exact for small groups."""
    return clean(spark, data_dir).groupBy("finbif_species").agg(
        F.count(F.lit(1)).alias("observations"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_anon", 14)).cast("double").alias("users_estimate"),
    )


def species_confidence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).where(F.col("finbif_species").isNotNull()).groupBy("finbif_species").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("prediction").alias("mean_prediction"),
        F.stddev_samp("prediction").alias("std_prediction"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile per species from a mergeable quantile sketch (rank error 1e-4)."""
    q = F.percentile_approx("prediction", [0.5, 0.9], 10000)
    return (
        prepared(spark, data_dir).where(F.col("finbif_species").isNotNull())
        .groupBy("finbif_species")
        .agg(F.count(F.lit(1)).alias("observations"), q.alias("q"))
        .select("finbif_species", "observations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings, observations, species and active months per user.

    Species and months are few, so they are gathered as sets beside the one
    distinct count; several distinct counts would copy every row.
    """
    month = F.when(F.col("year").isNotNull() & F.col("month").isNotNull(), F.struct("year", "month"))
    return prepared(spark, data_dir).where(F.col("user_anon").isNotNull()).groupBy("user_anon").agg(
        F.count_distinct("rec_id").alias("recordings"),
        F.count(F.lit(1)).alias("observations"),
        F.size(F.collect_set("finbif_species")).cast("long").alias("species"),
        F.size(F.collect_set(month)).cast("long").alias("months"),
    )


def species_year_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepared(spark, data_dir).where(
        F.col("finbif_species").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    return df.groupBy("finbif_species", "year", "month").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("user_anon").alias("users")
    )


def rec_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).groupBy("rec_type").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("prediction") >= ATLAS_MIN_CONFIDENCE).alias("atlas_grade"),
        F.count_distinct("finbif_species").alias("species"),
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per species and hour of day (0..23), zeros filled."""
    hour = F.regexp_extract("time", r"^([0-9]+):", 1)
    df = (
        prepared(spark, data_dir)
        .where(F.col("finbif_species").isNotNull() & F.col("time").isNotNull())
        .select("finbif_species", F.when(hour != "", hour).try_cast("int").alias("hour"))
        .where(F.col("hour").between(0, 23))
    )
    return stats.dense_profile(df, "finbif_species", "hour", 0, 23, "hour")


def monthly_counts(observations: DataFrame) -> DataFrame:
    """Observations with a user per species and month (1..12), zeros filled."""
    rows = observations.where(
        F.col("user_anon").isNotNull() & F.col("finbif_species").isNotNull() & F.col("month").isNotNull()
    )
    return stats.dense_profile(rows, "finbif_species", "month", 1, 12, "month")


def monthly_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Observations per species and month (1..12), zeros filled; one output per species slug."""
    profile = store_table(monthly_counts(prepared(spark, data_dir)), "monthly_profile")
    path = out_dir or input_job_dir(spark, "monthly_profiles", data_dir)
    sink_per_key(profile.withColumn("slug", slug("finbif_species")), path, "slug", fmt="csv")
    return profile


def distinct_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).where(F.col("finbif_species").isNotNull()).select("finbif_species").distinct()


def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_k(clean(spark, data_dir), "finbif_species")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_k(clean(spark, data_dir), "user_anon")


def species_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.species_slugs(distinct_species(spark, data_dir))


def species_square_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares, rows and users per species over gridded rows.

    One pass groups the facts by (species, square, user) with map-side
    partial aggregation; the distinct counts then run on that small table.
    """
    df = gridded(spark, data_dir).where(
        F.col("finbif_species").isNotNull() & F.col("n").isNotNull() & F.col("e").isNotNull()
    )
    cells = df.groupBy("finbif_species", "n", "e", "user_anon").agg(F.count(F.lit(1)).alias("rows"))
    return cells.groupBy("finbif_species").agg(
        F.count_distinct("n", "e").alias("squares"),
        F.sum("rows").cast("long").alias("observations"),
        F.count_distinct("user_anon").alias("users"),
    )


def square_species_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, species and users per grid square, pre-aggregated like species_square_occupancy."""
    df = gridded(spark, data_dir).where(F.col("n").isNotNull() & F.col("e").isNotNull())
    cells = df.groupBy("n", "e", "finbif_species", "user_anon").agg(F.count(F.lit(1)).alias("rows"))
    return cells.groupBy("n", "e").agg(
        F.sum("rows").cast("long").alias("observations"),
        F.count_distinct("finbif_species").alias("species"),
        F.count_distinct("user_anon").alias("users"),
    )


def identifiers_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species-list identifiers the vernacular name file cannot name, with their observation rows."""
    names = name_lookup(read_input(spark, data_dir, "bird_names")).where(F.col("finnish_name") != "")
    ids = read_input(spark, data_dir, "species_list").where(F.col("identifier").isNotNull()).select("identifier").distinct()
    unnamed = ids.join(names.select("identifier"), on="identifier", how="left_anti")
    counts = prepared(spark, data_dir).where(F.col("identifier").isNotNull()).groupBy("identifier").agg(
        F.count(F.lit(1)).alias("observations")
    )
    return unnamed.join(counts, on="identifier", how="left").select(
        "identifier", F.coalesce(F.col("observations"), F.lit(0)).cast("long").alias("observations")
    )


# ------------------------------------------------------------ species maps

def map_points(observations: DataFrame) -> DataFrame:
    """Summer points inside the box per species, with each species' total before null users drop."""
    shared_dir(observations.sparkSession)
    df = observations.where(
        F.col("finbif_species").isNotNull() & F.col("month").isin(*SUMMER_MONTHS) & in_box("lat", "lon")
    ).select("finbif_species", "user_anon", "lat", "lon", "month")
    totals = df.groupBy("finbif_species").agg(F.count(F.lit(1)).alias("observation_count"))
    # One row per species, stored once: broadcast after a size check, so the points are never shuffled by species.
    return join_dimension(df.where(F.col("user_anon").isNotNull()), materialized(totals), "finbif_species", "inner").select(
        "finbif_species", slug("finbif_species").alias("slug"), "user_anon", "lat", "lon", "month",
        "observation_count",
    )


def species_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_points(prepared(spark, data_dir))
