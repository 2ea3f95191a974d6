"""What is recorded against how much was listened: sessions, trends and estimated richness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aviary.functions.columns import at_least, calendar_date, date_parts
from aviary.operators.observations import enrich_taxon
from aviary.plans.observations import gridded
from aviary.plans.phenology import species_reporting_rates
from aviary.settings import INGEST_MIN_CONFIDENCE
from aviary.sources.sinks import store_table
from aviary.sources.tables import read_input

SESSION_GAP_SECONDS = 30 * 60
TIME_OF_DAY = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
#: A trend is taken for real from this many standard errors on.
CLEAR_TREND = 1.96


def recording_starts(recordings: DataFrame) -> DataFrame:
    """Distinct recordings of known users with their ``day``, ``start`` (text) and ``second``, where date and time are real.

    Times are taken as written; every day has 24 hours.
    """
    hour, minute, second = (F.split("time", ":")[i].cast("int") for i in range(3))
    rows = recordings.where(F.col("user_anon").isNotNull() & F.col("time").rlike(TIME_OF_DAY)).select(
        "rec_id", "user_anon", "time", calendar_date(*date_parts("date")).alias("day")
    ).where("day IS NOT NULL").distinct()
    return rows.select(
        "rec_id", "user_anon", "day", F.concat_ws(" ", F.col("day").cast("string"), "time").alias("start"),
        (F.unix_date("day") * F.lit(86400).cast("long") + hour * 3600 + minute * 60 + second).alias("second"),
    )


def listening_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's sessions, whose recordings start less than the gap apart, with the recordings and species of each.

    A user's recordings are first cut into runs within each day, so that no
    task sorts all recordings of a busy user. The runs, a few dozen a day at
    most, are then joined across midnight.
    """
    starts = recording_starts(read_input(spark, data_dir, "recordings"))
    in_day = Window.partitionBy("user_anon", "day").orderBy("second")
    begins = F.coalesce(F.col("second") - F.lag("second").over(in_day) >= gap_seconds, F.lit(True))
    starts = starts.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_day))
    starts = store_table(starts.drop("begins"), "recording_starts")

    run = ["user_anon", "day", "run"]
    runs = starts.groupBy(*run).agg(
        F.min("start").alias("first"), F.max("start").alias("last"), F.min("second").alias("from"), F.max("second").alias("to"),
        F.count_distinct("rec_id").alias("recordings"))
    by_user = Window.partitionBy("user_anon").orderBy("from")
    opens = F.coalesce(F.col("from") - F.lag("to").over(by_user) >= gap_seconds, F.lit(True))
    runs = runs.withColumn("opened", F.when(opens, F.col("first")))
    runs = store_table(runs.withColumn("first_start", F.last("opened", ignorenulls=True).over(by_user)), "recording_runs")

    session = ["user_anon", "first_start"]
    identified = read_input(spark, data_dir, "identifications").where(at_least("prediction", INGEST_MIN_CONFIDENCE)).select("rec_id", "species")
    heard = enrich_taxon(identified.distinct(), read_input(spark, data_dir, "species_list")).where("finbif_species IS NOT NULL")
    species = (
        starts.join(heard, on="rec_id").select(*run, "finbif_species").distinct()
        .join(runs.select(*run, "first_start"), on=run).groupBy(*session).agg(F.count_distinct("finbif_species").alias("species"))
    )
    sessions = runs.groupBy(*session).agg(F.max("last").alias("last_start"), F.sum("recordings").alias("recordings"))
    return sessions.join(species, on=session, how="left").select(
        *session, "last_start", "recordings", F.coalesce("species", F.lit(0)).cast("long").alias("species"))


def species_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of each species' reporting rate, and whether it stands out from chance.

    Years are compared within the same calendar month only, so that a change
    in when people record doesn't look like one in the species.
    """
    month = Window.partitionBy("finbif_species", "month")
    effort = F.sum("recordings").over(month)
    years = (F.col("year") * effort - F.sum(F.col("year") * F.col("recordings")).over(month)) / effort
    rates = species_reporting_rates(spark, data_dir).select(
        "finbif_species", "recordings", "with_species", years.alias("d"), (F.sum("with_species").over(month) / effort).alias("p"))
    change = F.sum(F.col("d") * F.col("with_species"))
    spread = F.col("d") * F.col("d") * F.col("recordings")
    slope = F.try_divide(change, F.sum(spread))
    z = F.try_divide(change, F.sqrt(F.sum(spread * F.col("p") * (1 - F.col("p")))))
    trends = rates.groupBy("finbif_species").agg(F.sum("with_species").alias("with_species"), slope.alias("slope"), z.alias("z"))
    trend = F.when(F.col("z") >= CLEAR_TREND, "up").when(F.col("z") <= -CLEAR_TREND, "down").otherwise("unclear")
    return trends.withColumn("trend", trend)


def square_richness_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species that each grid square really has, estimated from those found in one and in two recordings only (Chao2)."""
    located = gridded(spark, data_dir).where("n IS NOT NULL AND e IS NOT NULL AND finbif_species IS NOT NULL")
    # The first species of each recording also counts the recording.
    found = located.groupBy("n", "e", "rec_id").agg(F.collect_set("finbif_species").alias("species"))
    per_species = found.select("n", "e", F.posexplode("species").alias("place", "species")).groupBy("n", "e", "species").agg(
        F.count(F.lit(1)).alias("found_in"), F.count_if(F.col("place") == 0).alias("recordings"))
    squares = per_species.groupBy("n", "e").agg(
        F.sum("recordings").alias("recordings"), F.count(F.lit(1)).alias("species"),
        F.count_if(F.col("found_in") == 1).alias("once"), F.count_if(F.col("found_in") == 2).alias("twice"))
    unseen = (F.col("recordings") - 1) / F.col("recordings") * F.col("once") * (F.col("once") - 1) / (2 * (F.col("twice") + 1))
    return squares.withColumn("estimate", F.col("species") + unseen).withColumn("completeness", F.col("species") / F.col("estimate"))
