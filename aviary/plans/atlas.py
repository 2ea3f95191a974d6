"""Atlas comparison jobs and the flattened atlas tables they build on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.functions.columns import at_least
from aviary.operators import atlas as ops
from aviary.operators import observations as obs
from aviary.operators.dimensions import materialized, sized_broadcast
from aviary.plans.observations import atlas_input
from aviary.session import input_job_dir, shared_dir
from aviary.sources.sinks import sink_csv_one_header, store_table
from aviary.sources.tables import read_input
from aviary.sources.versions import publish, published_versions, read_version

#: The table of an atlas review's versions.
REVIEW = "review"


def _dims(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_input(spark, data_dir, name)
        for name in ("squares", "square_docs", "expectations", "bird_names")
    }


def candidates(spark: SparkSession, data_dir: str, rule: str = "literal") -> DataFrame:
    """Atlas candidates under ``rule`` as a lazy plan (no output written)."""
    shared_dir(spark)
    d = _dims(spark, data_dir)
    return ops.atlas_candidates(
        atlas_input(spark, data_dir), d["squares"], d["square_docs"], d["expectations"],
        ops.name_lookup(d["bird_names"]), rule,
    )


def run_atlas_comparison(
    spark: SparkSession, data_dir: str, rule: str = "literal", out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the comparison: write the ``;`` results file once, replacing earlier output.

    Squares without a stored document are skipped by the join and returned
    as the second result, the list to fetch before the next run.
    """
    path = out_dir or input_job_dir(spark, f"atlas_candidates_{rule}", data_dir)
    found = store_table(candidates(spark, data_dir, rule), "atlas_results")
    sink_csv_one_header(found, path, sep=";")
    d = _dims(spark, data_dir)
    return found, ops.squares_to_fetch(d["squares"], d["square_docs"])


def atlas_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: observations new to their square's atlas yet expected there (literal rule)."""
    return run_atlas_comparison(spark, data_dir, "literal")[0]


def atlas_candidates_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas comparison where only classes A to D count as already recorded."""
    return run_atlas_comparison(spark, data_dir, "classes")[0]


def atlas_candidates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas comparison where every listed species counts as already recorded."""
    return run_atlas_comparison(spark, data_dir, "all")[0]


def squares_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _dims(spark, data_dir)
    return ops.squares_to_fetch(d["squares"], d["square_docs"])


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.name_lookup(read_input(spark, data_dir, "bird_names"))


def square_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.square_metadata(read_input(spark, data_dir, "square_docs"))


def square_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.square_species(read_input(spark, data_dir, "square_docs"))


def square_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.square_expectations(read_input(spark, data_dir, "expectations"))


def recorded_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recorded_species(read_input(spark, data_dir, "square_docs"), "literal")


def limit_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _dims(spark, data_dir)
    return ops.limit_squares(d["squares"], d["square_docs"])


def _bounded(dim: DataFrame) -> DataFrame:
    """A derived atlas dimension (bounded by squares x species), stored once and broadcast if small."""
    shared_dir(dim.sparkSession)
    return sized_broadcast(materialized(dim))


def _observation_counts(observations: DataFrame) -> DataFrame:
    """Atlas-grade observations pre-aggregated per (n, e, identifier): rows and best prediction.

    Aggregating before any join shrinks the fact side to at most one row
    per square and species, with partial aggregation on the map side.
    """
    return observations.groupBy("n", "e", "identifier").agg(
        F.count(F.lit(1)).alias("rows"), F.max("prediction").alias("max_prediction")
    )


def atlas_new_species_per_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each species new and plausible for a square, once, with its evidence (literal rule)."""
    return review_list(spark, data_dir, atlas_input(spark, data_dir))


def review_list(spark: SparkSession, data_dir: str, observations: DataFrame) -> DataFrame:
    """The species that atlas-grade ``observations`` would add to a square, with the atlas tables of ``data_dir``."""
    d = _dims(spark, data_dir)
    keys = ops.atlas_keys(
        d["squares"], d["square_docs"], d["expectations"], ops.name_lookup(d["bird_names"]),
        "literal", distinct_squares=True,
    )
    counts = _observation_counts(observations).where(F.col("identifier").isNotNull())
    return counts.join(_bounded(keys), on=["n", "e", "identifier"], how="inner").select(
        "n", "e", "identifier", "finnish_name", "atlas_prediction",
        F.col("rows").alias("observations"), "max_prediction",
    )


def update_review(spark: SparkSession, data_dir: str, observations: DataFrame, path: str) -> DataFrame:
    """Bring the atlas review at ``path`` up to date with the observation table and return what changed.

    The list as it stands now is published as a new version, for the next
    comparison; the changes since the version before are also written to a
    ``;`` file with one header, below ``path/changes``. Without a version
    before, every species of the list is new.
    """
    in_season = obs.add_grid(observations.where(obs.is_atlas_grade()))
    now = store_table(review_list(spark, data_dir, obs.atlas_prefilter(in_season)), "atlas_review")
    before = read_version(spark, path, REVIEW) if published_versions(spark, path) else now.limit(0)
    changes = store_table(review_changes(before, now), "atlas_review_changes")
    version = publish(spark, path, {REVIEW: now})
    sink_csv_one_header(changes, f"{path}/changes/{version}")
    return changes


def review_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Species of a square that are new, withdrawn or changed in evidence between two review lists."""
    key, evidence = ["n", "e", "identifier"], ["observations", "max_prediction"]
    old = before.select(*key, F.struct("*").alias("old"))
    both = now.select(*key, F.struct("*").alias("new")).join(old, on=key, how="full")
    status = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    same = F.struct(*[f"old.{c}" for c in evidence]) == F.struct(*[f"new.{c}" for c in evidence])
    return both.where(~F.coalesce(F.col("old").isNotNull() & F.col("new").isNotNull() & same, F.lit(False))).select(
        *key, status.alias("status"),
        *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("finnish_name", "atlas_prediction")],
        *[F.coalesce(f"{at}.observations", F.lit(0)).alias(f"observations_{name}") for at, name in (("old", "before"), ("new", "after"))],
        F.col("old.max_prediction").alias("max_prediction_before"), F.col("new.max_prediction").alias("max_prediction_after"),
    )


def square_candidate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review sheet: every listed square with its candidate species and the best observation of each.

    Observations are reduced to one row per square and species before they
    meet the atlas tables, so a square's list is no longer than the species list.
    """
    d = _dims(spark, data_dir)
    names = ops.name_lookup(d["bird_names"])
    keys = ops.atlas_keys(d["squares"], d["square_docs"], d["expectations"], names, "literal", distinct_squares=True)
    # The review shows expectations as stored, not rounded as in the results.
    keys = keys.select("n", "e", "identifier", "finnish_name").join(
        ops.plausible_species(d["expectations"], names), on=["n", "e", "identifier", "finnish_name"])
    best = (
        atlas_input(spark, data_dir).where(F.col("identifier").isNotNull()).groupBy("n", "e", "identifier")
        .agg(F.min(F.struct((-F.col("prediction")).alias("rank"), "result_id")).alias("best"),
             F.count(F.lit(1)).alias("observations"))
    )
    entry = F.struct(
        "best.rank", "identifier", "finnish_name", (-F.col("best.rank")).alias("best_prediction"), "expectation",
        "observations", "best.result_id",
    )
    found = best.join(_bounded(keys), on=["n", "e", "identifier"]).groupBy("n", "e").agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda x: x.dropFields("rank")).alias("candidates"))
    listed = d["squares"].select(F.col("ykj_n").alias("n"), F.col("ykj_e").alias("e")).distinct()
    documents = ops.square_metadata(d["square_docs"]).select(
        "n", "e", F.lit(True).alias("has_document"), F.col("name").alias("square_name"))
    none = F.array().cast(found.schema["candidates"].dataType)
    return (
        listed.join(documents, on=["n", "e"], how="left").join(found, on=["n", "e"], how="left")
        .withColumn("candidates", F.coalesce("candidates", none))
        .select("n", "e", F.coalesce("has_document", F.lit(False)).alias("has_document"), "square_name",
                F.size("candidates").alias("species"), "candidates")
    )


def candidates_per_association_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate observations per bird association area, with squares and species involved."""
    d = _dims(spark, data_dir)
    keys = ops.atlas_keys(
        d["squares"], d["square_docs"], d["expectations"], ops.name_lookup(d["bird_names"]), "literal"
    )
    counts = _observation_counts(atlas_input(spark, data_dir)).where(F.col("identifier").isNotNull())
    joined = counts.join(_bounded(keys), on=["n", "e", "identifier"], how="inner")
    return joined.groupBy("bird_association_area").agg(
        F.count_distinct("n", "e").alias("squares"),
        F.sum("rows").cast("long").alias("candidates"),
        F.count_distinct("identifier").alias("species"),
    )


def square_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed square with a document: rows in season, rows not yet recorded, candidates."""
    d = _dims(spark, data_dir)
    squares = ops.squares_with_document(d["squares"], d["square_docs"]).select(
        F.col("ykj_n").alias("n"), F.col("ykj_e").alias("e")
    ).distinct()
    recorded = ops.recorded_species(d["square_docs"], "literal").select(
        "n", "e", F.col("species_id").alias("identifier"), F.lit(False).alias("candidate")
    )
    keys = ops.atlas_keys(
        d["squares"], d["square_docs"], d["expectations"], ops.name_lookup(d["bird_names"]),
        "literal", distinct_squares=True,
    ).select("n", "e", "identifier", F.lit(True).alias("candidate"))
    counts = (
        _observation_counts(atlas_input(spark, data_dir))
        .join(squares, on=["n", "e"], how="left_semi")
        # No candidate is recorded, so a key has one of both flags at most.
        .join(_bounded(recorded.unionByName(keys)), on=["n", "e", "identifier"], how="left")
    )
    kept = F.col("identifier").isNotNull() & F.coalesce("candidate", F.lit(True))
    per_square = counts.groupBy("n", "e").agg(
        F.sum("rows").alias("observations"),
        F.sum(F.when(kept, F.col("rows")).otherwise(0)).alias("after_exclusion"),
        F.sum(F.when(kept & F.col("candidate"), F.col("rows")).otherwise(0)).alias("candidates"),
    )
    return squares.join(per_square, on=["n", "e"], how="left").select(
        "n", "e",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("observations", "after_exclusion", "candidates")],
    )


def expected_unrecorded_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species the atlas expects in a square but neither lists nor has a confident summer record of."""
    d = _dims(spark, data_dir)
    names = ops.name_lookup(d["bird_names"]).select("identifier", "finnish_name")
    squares = ops.squares_with_document(d["squares"], d["square_docs"]).select(
        F.col("ykj_n").alias("n"), F.col("ykj_e").alias("e")
    ).distinct()
    expected = (
        ops.square_expectations(d["expectations"])
        .where(at_least("first_value", 1.0))
        .join(squares, on=["n", "e"], how="left_semi")
    )
    listed = (
        ops.square_species(d["square_docs"]).where(F.col("species_id").isNotNull())
        .select("n", "e", F.col("species_id").alias("identifier"))
        .join(names, on="identifier", how="inner").select("n", "e", "finnish_name")
    )
    observed = (
        atlas_input(spark, data_dir).where(F.col("identifier").isNotNull())
        .select("n", "e", "identifier").distinct()
        .join(names, on="identifier", how="inner").select("n", "e", "finnish_name")
    )
    return (
        expected.join(listed, on=["n", "e", "finnish_name"], how="left_anti")
        .join(observed, on=["n", "e", "finnish_name"], how="left_anti")
        .select("n", "e", "finnish_name", F.col("first_value").alias("expectation"))
    )
