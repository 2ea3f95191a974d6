"""Exchange with other systems: validated occurrence records out, new deliveries of identifications in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.functions.columns import calendar_date
from aviary.operators import observations as obs
from aviary.operators.dimensions import sized_broadcast
from aviary.plans.observations import prepared
from aviary.session import input_job_dir
from aviary.sources.sinks import sink_parquet, store_table
from aviary.sources.versions import publish, published_versions, read_version

#: Tables of a version of the stored observations.
OBSERVATIONS, SPECIES = "observations", "species"


def occurrence_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One occurrence record per recording and taxon, written to ``out_dir/records``.

    Only clean observations take part. Those without a taxon identifier or a
    real calendar date are written to ``out_dir/rejected`` with the reason.
    Copies of a recording carry the same values, so any of them serves.
    """
    path = out_dir or input_job_dir(spark, "occurrences", data_dir)
    reason = F.when(F.col("identifier").isNull(), F.lit("no identifier")).when(
        F.col("event_date").isNull(), F.lit("no calendar date"))
    rows = prepared(spark, data_dir).where(obs.is_clean()).withColumn(
        "event_date", calendar_date("year", "month", "day")).withColumn("reason", reason)
    rows = store_table(rows, "occurrence_rows")
    sink_parquet(rows.where("reason IS NOT NULL").drop("event_date"), f"{path}/rejected")
    records = rows.where("reason IS NULL").groupBy("rec_id", "finbif_species", "identifier").agg(
        *[F.min(c).alias(c) for c in ("event_date", "user_anon", "time", "lat", "lon")],
        F.count_distinct("result_id").alias("detections"), F.max("prediction").alias("best_prediction"),
    )
    records = store_table(records, "occurrence_records")
    sink_parquet(records, f"{path}/records")
    return records


def take_delivery(spark: SparkSession, path: str, delivery: DataFrame, recordings: DataFrame, species_list: DataFrame) -> int:
    """Merge a delivery of identifications into the observation table at ``path``, as a new version; returns its number.

    Every result in the delivery, whatever its confidence, replaces the stored
    rows of the same ``result_id``. The species counts of the version before
    change by the rows that came and went; the table isn't counted again. A
    run that stops leaves the version before in use, and taking a delivery
    twice changes nothing.
    """
    delivered = store_table(obs.prepare_observations(recordings, delivery, species_list), "delivered_observations")
    rows, added = delivered, species_rows(delivered, "added")
    removed, before = species_rows(delivered.limit(0), "removed"), species_rows(delivered.limit(0), "observations")
    if published_versions(spark, path):
        stored = read_version(spark, path, OBSERVATIONS)
        # Few of the stored results come again. They are found by their ids alone, so the whole rows needn't be
        # shuffled. Equal ids are collapsed first, so a result delivered very often is one row of the join.
        replaced = store_table(stored.select("result_id", "finbif_species").join(
            delivery.select("result_id").distinct(), on="result_id", how="left_semi"), "replaced_observations")
        removed = species_rows(replaced, "removed")
        gone = sized_broadcast(replaced.select("result_id").distinct())
        rows = stored.join(gone, on="result_id", how="left_anti").select(*delivered.columns).unionByName(delivered)
        before = read_version(spark, path, SPECIES).where("observations > 0").select("finbif_species", "observations")
    counts = before.join(added, on="finbif_species", how="full").join(removed, on="finbif_species", how="full")
    counts = counts.na.fill(0).withColumn("observations", F.col("observations") + F.col("added") - F.col("removed"))
    return publish(spark, path, {OBSERVATIONS: rows, SPECIES: counts})


def species_rows(observations: DataFrame, name: str) -> DataFrame:
    """Rows per accepted species, in a column ``name``."""
    named = observations.where(F.col("finbif_species").isNotNull())
    return named.groupBy("finbif_species").agg(F.count(F.lit(1)).alias(name))


def observation_versions(spark: SparkSession, path: str) -> DataFrame:
    """Per version of the table at ``path`` and species: its observations, and those added and removed with that version."""
    versions = [
        read_version(spark, path, SPECIES, version).select(
            F.lit(version).alias("version"), "finbif_species", "observations", "added", "removed")
        for version in published_versions(spark, path)
    ]
    return reduce(DataFrame.unionByName, versions)
