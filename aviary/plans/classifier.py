"""How far the sound classifier can be trusted: confirmed detections and species it may confuse."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.functions.columns import above, at_least, is_present
from aviary.plans.observations import prepared
from aviary.settings import ATLAS_MIN_CONFIDENCE, INGEST_MIN_CONFIDENCE, STATS_MIN_CONFIDENCE
from aviary.sources.sinks import store_table


def confidence_rule_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species and confidence rule: observations, those with an observer's note, and those confirmed by it."""
    noted = F.col("isseen").isNotNull() | F.col("isheard").isNotNull()
    confirmed = F.coalesce("isseen", F.lit(False)) | F.coalesce("isheard", F.lit(False))
    rules = {
        "preparation": at_least("prediction", INGEST_MIN_CONFIDENCE),
        "statistics": above("prediction", STATS_MIN_CONFIDENCE),
        "atlas": at_least("prediction", ATLAS_MIN_CONFIDENCE),
    }
    per_rule = F.array(*[
        F.struct(
            F.lit(name).alias("rule"), F.count_if(rule).alias("observations"),
            F.count_if(rule & noted).alias("noted"), F.count_if(rule & confirmed).alias("confirmed"),
        )
        for name, rule in rules.items()
    ])
    per_species = (
        prepared(spark, data_dir).where(F.col("finbif_species").isNotNull())
        .groupBy("finbif_species").agg(per_rule.alias("rules"))
    )
    return per_species.select("finbif_species", F.inline("rules")).withColumn(
        "share", F.when(F.col("noted") > 0, F.col("confirmed") / F.col("noted"))
    )


def confused_species_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species identified at the same moment of the same recording, with the number of such moments.

    A moment's species form a set no larger than the species list, however
    often a result repeats. Each set gives its pairs, those of a species with
    itself included, which count all moments of that species.
    """
    moments = (
        prepared(spark, data_dir)
        .where(F.col("finbif_species").isNotNull() & F.col("rec_id").isNotNull() & is_present("song_start"))
        .groupBy("rec_id", "song_start").agg(F.sort_array(F.collect_set("finbif_species")).alias("found"))
    )
    pairs = (
        moments.select("rec_id", "found", F.posexplode("found").alias("place", "species_a"))
        .select("rec_id", "species_a", F.explode(F.slice("found", F.col("place") + 1, F.size("found"))).alias("species_b"))
        .groupBy("species_a", "species_b", "rec_id").agg(F.count(F.lit(1)).alias("moments"))
        .groupBy("species_a", "species_b").agg(F.sum("moments").alias("shared"), F.count(F.lit(1)).alias("recordings"))
    )
    pairs = store_table(pairs, "species_pairs")
    single = pairs.where("species_a = species_b")
    return (
        pairs.where("species_a <> species_b")
        .join(single.select("species_a", F.col("shared").alias("moments_a")), on="species_a")
        .join(single.select("species_b", F.col("shared").alias("moments_b")), on="species_b")
        .select("species_a", "species_b", "shared", "recordings", "moments_a", "moments_b")
    )


def calibrated_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each species' observations are really right, by what observers noted at the same confidence.

    One rising curve (isotonic regression) turns confidence into the chance of
    being right. Equal confidences are counted first, so the fit sees each once.
    """
    noted = F.col("isseen").isNotNull() | F.col("isheard").isNotNull()
    right = F.coalesce("isseen", F.lit(False)) | F.coalesce("isheard", F.lit(False))
    counts = store_table(
        prepared(spark, data_dir).where(F.col("finbif_species").isNotNull()).groupBy("finbif_species", "prediction").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(noted).alias("noted"), F.count_if(right).alias("right")), "confidence_counts")
    outcomes = counts.groupBy("prediction").agg(F.sum("noted").cast("double").alias("noted"), F.sum("right").alias("right"))
    outcomes = outcomes.where("noted > 0").withColumn("outcome", F.col("right") / F.col("noted"))
    if outcomes.isEmpty():
        judged = counts.withColumn("chance", F.lit(None).cast("double"))
    else:
        curve = IsotonicRegression(featuresCol="prediction", labelCol="outcome", weightCol="noted", predictionCol="chance")
        judged = curve.fit(outcomes).transform(counts)
    return judged.groupBy("finbif_species").agg(
        F.sum("rows").alias("observations"), F.sum(F.col("rows") * F.col("chance")).alias("expected_correct")
    ).withColumn("share", F.col("expected_correct") / F.col("observations"))
