"""When species are recorded: season dates per year and reporting rates corrected for effort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aviary.functions.columns import calendar_date, date_parts
from aviary.plans.observations import prepared
from aviary.session import shared_dir
from aviary.sources.tables import read_input


def species_season_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, early (5 %), median, late (95 %) and last date of each species in each year.

    Observations are counted per day first, so the running totals go over at
    most 366 rows a species and year.
    """
    daily = (
        prepared(spark, data_dir).where(F.col("finbif_species").isNotNull())
        .select("finbif_species", "year", calendar_date("year", "month", "day").alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("finbif_species", "year", "date").agg(F.count(F.lit(1)).alias("rows"))
    )
    season = Window.partitionBy("finbif_species", "year")
    running = daily.select(
        "*", F.sum("rows").over(season.orderBy("date")).alias("so_far"), F.sum("rows").over(season).alias("total")
    )

    def reached(percent: int):
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("date")))

    return running.groupBy("finbif_species", "year").agg(
        F.sum("rows").alias("observations"), F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"), reached(5).alias("early_date"), reached(50).alias("median_date"),
        reached(95).alias("late_date"), F.max("date").alias("last_date"),
    )


def species_reporting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's recordings in which a species was identified, zeros included."""
    shared_dir(spark)
    year, month, _ = date_parts("date")
    efforts = (
        read_input(spark, data_dir, "recordings").select("rec_id", year.alias("year"), month.alias("month"))
        .where(F.col("year").isNotNull() & F.col("month").between(1, 12))
        .groupBy("year", "month").agg(F.count_distinct("rec_id").alias("recordings"))
    )
    seen = (
        prepared(spark, data_dir).where(F.col("finbif_species").isNotNull())
        .groupBy("finbif_species", "year", "month").agg(F.count_distinct("rec_id").alias("with_species"))
        .checkpoint()
    )
    # One row per calendar month: every species gets the whole list.
    months = efforts.agg(F.collect_list(F.struct("year", "month", "recordings")).alias("months")).scalar()
    grid = seen.select("finbif_species").distinct().select("finbif_species", F.inline(months))
    found = F.coalesce("with_species", F.lit(0))
    return grid.join(seen, on=["finbif_species", "year", "month"], how="left").select(
        "finbif_species", "year", "month", "recordings", found.cast("long").alias("with_species"),
        (found / F.col("recordings")).alias("rate"),
    )
