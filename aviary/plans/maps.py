"""Restartable species-maps job: one point output per species slug.

A run writes the species that are not finished yet, in one parallel job
partitioned by slug; no species is gathered into a single task. A slug
counts as finished once a mark for it is stored, and marks are written only
after the data, so a run that was stopped half-way writes its slugs anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.plans.statistics import species_map_points
from aviary.session import input_job_dir, path_exists
from aviary.sources.sinks import store_table

#: Below the output folder; the underscore hides it from readers of the points.
MARKS = "_finished"


def maps_dir(spark: SparkSession, data_dir: str) -> str:
    return input_job_dir(spark, "species_maps", data_dir)


def finished_slugs(spark: SparkSession, path: str) -> DataFrame:
    """Slugs whose output below ``path`` is complete."""
    marks = f"{path}/{MARKS}"
    if not path_exists(spark, marks):
        return spark.createDataFrame([], "slug string")
    return spark.read.schema("slug string").parquet(marks)


def pending_points(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Species-map points of species whose output is not finished."""
    return species_map_points(spark, data_dir).join(finished_slugs(spark, out_dir), on="slug", how="left_anti")


def pending_species(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Species (with slug) whose map output in ``out_dir`` is not finished."""
    return pending_points(spark, data_dir, out_dir or maps_dir(spark, data_dir)).select("finbif_species", "slug").distinct()


def resume_map_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each pending species' summer points to ``out_dir/slug=<slug>/`` and report all that is stored.

    One row per species: its slug, whether this run wrote or skipped it, its
    observation count (before null users were dropped), the points that this
    run wrote and those stored. Finished slugs are left untouched.
    """
    path = out_dir or maps_dir(spark, data_dir)
    # Stored, because this run adds marks of its own.
    finished = store_table(finished_slugs(spark, path), "finished_slugs")
    todo = species_map_points(spark, data_dir).join(finished, on="slug", how="left_anti").select(
        "finbif_species", "user_anon", "lat", "lon", "month", "observation_count", "slug"
    )
    # Dynamic: only the slugs of this run are replaced, half-written ones among them.
    todo.sortWithinPartitions("slug").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slug").parquet(path)
    points = spark.read.schema(todo.schema).parquet(path)
    stored = store_table(points.groupBy("finbif_species", "slug").agg(
        F.max("observation_count").alias("observation_count"), F.count(F.lit(1)).alias("points_stored")
    ), "stored_maps")
    fresh = stored.select("slug").distinct().join(finished, on="slug", how="left_anti")
    fresh.write.mode("append").parquet(f"{path}/{MARKS}")
    skipped = F.col("skipped").isNotNull()
    return stored.join(finished.withColumn("skipped", F.lit(True)), on="slug", how="left").select(
        "finbif_species", "slug", F.when(skipped, "skipped").otherwise("written").alias("status"), "observation_count",
        F.when(skipped, 0).otherwise(F.col("points_stored")).cast("long").alias("points_written"), "points_stored",
    )


def species_map_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Species, slug, observation count and stored points after :func:`resume_map_export`."""
    return resume_map_export(spark, data_dir, out_dir).select(
        "finbif_species", "slug", "observation_count", F.col("points_stored").alias("points")
    )
