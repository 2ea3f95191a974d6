"""Density job: clean observations counted per 0.2-degree hexagon and clipped to the country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.operators import geo, stats
from aviary.plans.observations import clean
from aviary.session import shared_dir
from aviary.settings import DENSITY_COUNTRY, HEX_SIZE_DEGREES
from aviary.sources.sinks import store_table
from aviary.sources.tables import read_input


def rings(spark: SparkSession, data_dir: str, name: str = DENSITY_COUNTRY) -> DataFrame:
    return geo.boundary_rings(read_input(spark, data_dir, "boundaries"), name)


def boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rings(spark, data_dir).select("name", "polygon_id", "ring_id", "ring")


def boundary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.boundary_bounds(rings(spark, data_dir))


def hex_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.hex_grid(rings(spark, data_dir), HEX_SIZE_DEGREES)


def _points(observations: DataFrame) -> DataFrame:
    return observations.withColumn("x", F.col("lon")).withColumn("y", F.col("lat"))


def hex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = geo.make_grid(rings(spark, data_dir))
    return geo.hex_counts(_points(clean(spark, data_dir)).select("x", "y"), grid)


def species_hex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = geo.make_grid(rings(spark, data_dir))
    pts = _points(clean(spark, data_dir)).select("finbif_species", "x", "y")
    return geo.hex_counts(pts, grid, by=["finbif_species"]).select("finbif_species", "row", "col", "count")


def land_cells(observations: DataFrame, border: DataFrame) -> DataFrame:
    """Counted cells of clean observations that touch the country."""
    shared_dir(observations.sparkSession)
    grid = geo.make_grid(border)
    return geo.clip_cells(geo.hex_counts(_points(observations).select("x", "y"), grid), border, grid)


def clip_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_cells(clean(spark, data_dir), rings(spark, data_dir))


def density_cells_with_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of the density map with the shape that is left when they are cut to the land."""
    border = rings(spark, data_dir)
    return geo.cut_cells(clip_hex_cells(spark, data_dir), border, geo.make_grid(border))


def point_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(clean(spark, data_dir)).select("user_anon", "finbif_species", "lat", "lon", "x", "y")
    flagged = geo.flag_in_land(pts, rings(spark, data_dir))
    return flagged.select("user_anon", "finbif_species", "lat", "lon", "inside")


def summarise(observations: DataFrame, cells: DataFrame) -> DataFrame:
    """One row: row statistics over clean, unclipped observations and cell statistics over clipped cells."""
    rows = observations.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("finbif_species").alias("species"),
        F.count_distinct("user_anon").alias("users"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        F.avg("prediction").alias("prediction_mean"),
        F.stddev_samp("prediction").alias("prediction_std"),
    )
    # The cell figures are one aggregated row over a grid of bounded size.
    figures = cells.agg(
        F.count(F.lit(1)).alias("active_cells"),
        F.avg("count").alias("mean_cell_count"),
        F.max("count").alias("max_cell_count"),
    ).first()
    return rows.select(
        "*",
        F.lit(figures["active_cells"]).cast("long").alias("active_cells"),
        F.lit(figures["mean_cell_count"]).cast("double").alias("mean_cell_count"),
        F.lit(figures["max_cell_count"]).cast("long").alias("max_cell_count"),
    )


def density_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures over the clean observations, which are stored once, and over the cells made from them."""
    cleaned = store_table(clean(spark, data_dir), "clean_observations")
    return summarise(cleaned, land_cells(cleaned, rings(spark, data_dir)))


def _ring_text(ring: Column) -> Column:
    return F.concat(F.lit("("), F.concat_ws(", ", F.transform(
        ring, lambda p: F.format_string("%.6f %.6f", p["x"], p["y"]))), F.lit(")"))


def density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole density job as one table of report sections.

    section 'cell' rows carry a clipped cell and the rings of its shape on
    land; 'species' and 'user' rows the top-10 lists; the 'summary' row the
    formatted text. The clean observations and the cells are stored once and
    every section is made from them.
    """
    border = rings(spark, data_dir)
    cleaned = store_table(clean(spark, data_dir), "clean_observations")
    cells = store_table(geo.cut_cells(land_cells(cleaned, border), border, geo.make_grid(border)), "density_cells")
    cell_rows = cells.select(
        F.lit("cell").alias("section"), F.col("row").cast("int").alias("rank"),
        F.concat_ws(",", F.col("row").cast("string"), F.col("col").cast("string")).alias("key"),
        "count", F.concat_ws(", ", F.transform("rings", _ring_text)).alias("text"),
    )
    top_species = stats.top_k(cleaned, "finbif_species").select(
        F.lit("species").alias("section"), "rank", F.col("finbif_species").alias("key"), "count",
        F.format_string("%d. %s: %s", "rank", "finbif_species", F.format_number("count", 0)).alias("text"),
    )
    top_users = stats.top_k(cleaned, "user_anon").select(
        F.lit("user").alias("section"), "rank", F.col("user_anon").alias("key"), "count",
        F.format_string("%d. %s: %s", "rank", "user_anon", F.format_number("count", 0)).alias("text"),
    )
    s = summarise(cleaned, cells)
    summary = s.select(
        F.lit("summary").alias("section"), F.lit(0).alias("rank"), F.lit(None).cast("string").alias("key"),
        F.col("observations").alias("count"),
        F.format_string(
            "Observations: %s; species: %s; users: %s; latitude %s to %s; longitude %s to %s; "
            "confidence mean %s, std %s; active cells: %s, mean %s, max %s",
            F.format_number("observations", 0), F.format_number("species", 0), F.format_number("users", 0),
            F.format_number("lat_min", 3), F.format_number("lat_max", 3),
            F.format_number("lon_min", 3), F.format_number("lon_max", 3),
            F.format_number("prediction_mean", 3), F.format_number("prediction_std", 3),
            F.format_number("active_cells", 0), F.format_number("mean_cell_count", 1),
            F.format_number("max_cell_count", 0),
        ).alias("text"),
    )
    return summary.unionByName(top_species).unionByName(top_users).unionByName(cell_rows)
