"""Structured Streaming versions of preparation, species counts and the atlas comparison.

Identifications are read as a file stream; recordings, the species list
and the atlas tables are static. Each query keeps its progress (and, for
the counts, its aggregation state) in a checkpoint below the shared
folder, so a restart after a stop neither loses nor repeats rows: the
file sinks commit each micro-batch exactly once through their metadata
log, and the counts are rewritten whole from the checkpointed state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary import schemas
from aviary.functions.columns import at_least
from aviary.operators import atlas as atlas_ops
from aviary.operators import observations as obs
from aviary.operators.dimensions import materialized, sized_broadcast
from aviary.session import is_file, job_dir, path_exists, setting, shared_dir
from aviary.settings import INGEST_MIN_CONFIDENCE
from aviary.sources.sinks import WRITE_AS_IS, read_csv_one_header, write_header
from aviary.sources.tables import input_path, read_input

EMPTY_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
RECORDINGS_PER_TASK = 500_000


def _location(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Output and checkpoint folders of one streaming job over one input folder."""
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    base = job_dir(spark, "streams", name, tag)
    return f"{base}/output", f"{base}/checkpoint"


def identification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifications as a stream of appended Parquet files, bound to the declared schema.

    All files that have arrived make one batch: each batch shuffles the static
    recordings anew, so smaller ones would multiply that work.
    """
    path = input_path(data_dir, "identifications")
    reader = spark.readStream.schema(schemas.IDENTIFICATIONS)
    if is_file(spark, path):
        # A single stored file: watch its folder for files of that name.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def prepared_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-static preparation: each arriving identification meets the static recordings."""
    return obs.prepare_observations(
        read_input(spark, data_dir, "recordings"),
        identification_stream(spark, data_dir),
        read_input(spark, data_dir, "species_list"),
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append prepared observations to a Parquet table as identifications arrive."""
    out, ckpt = _location(spark, "prepare_observations", data_dir)
    query = (
        prepared_stream(spark, data_dir).writeStream.format("parquet")
        .option("checkpointLocation", ckpt).outputMode("append")
        .trigger(availableNow=True).start(out)
    )
    _run(query)
    return spark.read.schema(schemas.OBSERVATIONS).parquet(out)


def distinct_recordings(recordings: DataFrame) -> DataFrame:
    """The distinct rows that preparation can tell apart, dealt by ``rec_id`` as the join with identifications needs them.

    A stream's joins keep the number of partitions they start with, so it grows
    with the recordings: a task then sorts its share in memory.
    """
    spark = recordings.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), recordings.count() // RECORDINGS_PER_TASK)
    return recordings.drop(*schemas.RECORDINGS_DROPPED).repartition(parts, "rec_id").distinct()


def stream_distinct_observations(spark: SparkSession, data_dir: str, remember: str = "24 hours") -> DataFrame:
    """Append every distinct prepared observation once, also when deliveries are sent twice.

    Repeats are left out of the identifications, the recordings and the species
    list before these are joined, so only narrow rows are shuffled to find them.
    Identifications that came before are remembered by a digest, until the first
    delivery after ``remember`` has passed. The time that counts is that of
    arrival, so no row is ever too late because its recording is old.
    """
    out, ckpt = _location(spark, "distinct_observations", data_dir)
    ids = identification_stream(spark, data_dir).where(at_least("prediction", INGEST_MIN_CONFIDENCE))
    ids = ids.drop(*schemas.IDENTIFICATIONS_DROPPED)
    # The text form of a row holds every value by name; null columns are left out of it.
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*ids.columns)).cast("binary"), 256)), 1, 16)
    arrived = ids.select("*", digest.alias("_digest"), F.current_timestamp().alias("_arrived"))
    once = arrived.withWatermark("_arrived", remember).dropDuplicatesWithinWatermark(["_digest"])
    species = read_input(spark, data_dir, "species_list").select("species", "finbif_species", "identifier").distinct()
    observations = obs.prepare_observations(
        distinct_recordings(read_input(spark, data_dir, "recordings")), once.drop("_digest", "_arrived"), species)
    # A batch without rows would only forget old digests, which the next one with rows does too, and shuffle all recordings again.
    with setting(spark, EMPTY_BATCHES_CONF, "false"):
        query = (
            observations.writeStream.format("parquet")
            .option("checkpointLocation", ckpt).outputMode("append")
            .trigger(availableNow=True).start(out)
        )
    _run(query)
    return spark.read.schema(schemas.OBSERVATIONS).parquet(out)


def stream_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of clean observations per species, kept as checkpointed streaming state.

    Every micro-batch rewrites the full count table from the state; a
    replayed batch writes the same table again, so nothing is counted twice.
    """
    out, ckpt = _location(spark, "species_counts", data_dir)
    counts = obs.clean_observations(prepared_stream(spark, data_dir)).groupBy("finbif_species").agg(
        F.count(F.lit(1)).alias("count")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    _run(query)
    if not path_exists(spark, out):
        return spark.createDataFrame([], "finbif_species string, count bigint")
    return spark.read.schema("finbif_species string, count bigint").parquet(out)


def stream_atlas_candidates(spark: SparkSession, data_dir: str, rule: str = "literal") -> DataFrame:
    """Append atlas candidates to a ``;`` output as identifications arrive.

    The atlas side is reduced once to its (square, identifier) key table,
    broadcast to the stream. The header is a file of its own that sorts
    before the data parts.
    """
    out, ckpt = _location(spark, f"atlas_candidates_{rule}", data_dir)
    shared_dir(spark)
    keys = sized_broadcast(materialized(atlas_ops.atlas_keys(
        read_input(spark, data_dir, "squares"), read_input(spark, data_dir, "square_docs"),
        read_input(spark, data_dir, "expectations"),
        atlas_ops.name_lookup(read_input(spark, data_dir, "bird_names")), rule,
    )))
    observations = obs.atlas_prefilter(obs.gridded_observations(
        read_input(spark, data_dir, "recordings"),
        identification_stream(spark, data_dir),
        read_input(spark, data_dir, "species_list"),
    ))
    results = observations.join(keys, on=["n", "e", "identifier"], how="inner").select(
        *schemas.ATLAS_RESULT_COLUMNS
    )
    query = (
        results.writeStream.format("csv").options(**WRITE_AS_IS).option("sep", ";").option("header", False)
        .option("checkpointLocation", ckpt).outputMode("append")
        .trigger(availableNow=True).start(out)
    )
    _run(query)
    write_header(spark, out, schemas.ATLAS_RESULT_COLUMNS, ";")
    return read_csv_one_header(spark, out, schemas.ATLAS_RESULTS, sep=";")
