"""Reconciliation of classifier labels with the taxonomy checklist.

Exact name first; else the first checklist row (in file order) whose
synonym text contains the label; then the identifier of the last row of
that accepted name. Both inputs are dimensions (a classifier's label set
and a national checklist), so the synonym search is a broadcast
substring join that does not grow with the observation data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.operators.dimensions import sized_broadcast


def match_exact_name(labels: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Labels that equal an accepted name exactly."""
    names = taxonomy.select(F.col("scientific_name").alias("species")).distinct()
    return labels.select("species").join(names, on="species", how="left_semi").select(
        "species", F.col("species").alias("exact_name")
    )


def match_synonym(labels: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """For each label, the accepted name of the first row whose synonyms contain it."""
    syn = taxonomy.where(F.col("synonyms").isNotNull()).select("row_order", "scientific_name", "synonyms")
    pairs = syn.join(
        sized_broadcast(labels.select("species")),
        on=F.instr(F.col("synonyms"), F.col("species")) > 0,
        how="inner",
    )
    return pairs.groupBy("species").agg(F.min_by("scientific_name", "row_order").alias("synonym_name"))


def lookup_identifier(taxonomy: DataFrame) -> DataFrame:
    """Accepted name -> identifier of its last row in file order (null identifiers included)."""
    return taxonomy.groupBy("scientific_name").agg(F.max_by("identifier", "row_order").alias("identifier"))


def reconcile_species(labels: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """species, label_index, finbif_species, identifier for every label."""
    exact = match_exact_name(labels, taxonomy)
    # Most labels have an exact name; only the others are compared with the synonym texts.
    synonym = match_synonym(labels.join(exact, on="species", how="left_anti"), taxonomy)
    named = (
        labels.join(exact, on="species", how="left")
        .join(synonym, on="species", how="left")
        .withColumn("finbif_species", F.coalesce("exact_name", "synonym_name"))
    )
    ids = lookup_identifier(taxonomy).withColumnRenamed("scientific_name", "finbif_species")
    return named.join(ids, on="finbif_species", how="left").select(
        "species", "label_index", "finbif_species", "identifier"
    )


def species_list_drift(reconciled: DataFrame, species_list: DataFrame) -> DataFrame:
    """Labels missing from the stored species list, or whose stored taxon differs from a fresh reconciliation."""
    listed = species_list.select(
        "species", F.lit(True).alias("_listed"),
        F.col("finbif_species").alias("listed_finbif_species"), F.col("identifier").alias("listed_identifier"),
    )
    joined = reconciled.join(listed, on="species", how="left")
    changed = ~F.col("listed_finbif_species").eqNullSafe(F.col("finbif_species")) | ~F.col(
        "listed_identifier"
    ).eqNullSafe(F.col("identifier"))
    status = F.when(F.col("_listed").isNull(), F.lit("unlisted")).when(changed, F.lit("changed"))
    return joined.select(
        "species", status.alias("status"), "listed_finbif_species", "listed_identifier",
        F.col("finbif_species").alias("reconciled_finbif_species"),
        F.col("identifier").alias("reconciled_identifier"),
    ).where(F.col("status").isNotNull())
