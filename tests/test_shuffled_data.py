"""What jobs shuffle and leave on disk must not grow faster than their input."""

from __future__ import annotations

import math
import random
import time

from pyspark.sql import functions as F

from aviary.llm.storage import stored
from aviary.plans import exchange
from aviary.streaming import incremental
from tests.conftest import as_bag


def observation_tables(spark, path, n=60):
    """Recordings, identifications in 20 files, and a species list, made up for the test; stored below ``path``."""
    place = [(60.5 + 0.01 * (i % 7), 25.0 + 0.01 * (i % 5)) for i in range(n)]
    recordings = spark.createDataFrame(
        [(f"r{i}", f"u{i % 4}", f"2024-06-{i % 28 + 1}", lat, lon) for i, (lat, lon) in enumerate(place)],
        "rec_id string, user_anon string, date string, lat double, lon double",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in ("time", "rec_type", "point_count_loc", "url", "real_obs")],
             *[F.lit(None).cast("double").alias(c) for c in ("len", "dur")])
    identifications = spark.createDataFrame(
        [("a", 0.99, float(i), f"r{i}", f"i{i}", "1") for i in range(n)],
        "species string, prediction double, song_start double, rec_id string, result_id string, model_version string",
    ).select("*", *[F.lit(None).cast("boolean").alias(c) for c in ("isseen", "isheard")],
             F.lit(None).cast("double").alias("orig_prediction"), F.lit(None).cast("string").alias("feedback"))
    species = spark.createDataFrame([("a", "A", "MX.1", 1, None)], "species string, finbif_species string, identifier string, count bigint, breedingtime string")
    recordings.write.parquet(f"{path}/recordings.parquet")
    identifications.repartition(20, "result_id").write.option("maxRecordsPerFile", 3).parquet(f"{path}/identifications.parquet")
    species.write.parquet(f"{path}/species_list.parquet")
    return recordings, identifications, species


def batches(spark, job, path):
    _, checkpoint = incremental._location(spark, job, str(path))
    return spark.read.text(f"{checkpoint}/commits").select(F.input_file_name()).distinct().count()


def test_stored_tables_leave_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffled()
    assert stored(spark.range(1000).repartition(4, "id"), "numbers").count() == 1000
    # count() itself shuffles one row for each task; files are removed in the background.
    for _ in range(50):
        left = [f for f in shuffled() - before if f.endswith(".data")]
        if len(left) <= 4:
            break
        time.sleep(0.1)
    spark.range(10).repartition(4, "id").write.format("noop").mode("overwrite").save()
    assert len(left) <= 4 and shuffled() - before - set(left), "files of other queries stay"


def test_all_waiting_files_make_one_batch(spark, tmp_path):
    observation_tables(spark, tmp_path)
    assert len(list((tmp_path / "identifications.parquet").glob("*.parquet"))) > 16
    assert incremental.stream_prepare_observations(spark, str(tmp_path)).count() == 60
    assert batches(spark, "prepare_observations", tmp_path) == 1


def test_all_waiting_files_are_searched_for_repeats_at_once(spark, tmp_path):
    observation_tables(spark, tmp_path)
    assert incremental.stream_distinct_observations(spark, str(tmp_path)).count() == 60
    # One batch with rows, and one without that lets old digests be forgotten.
    assert batches(spark, "distinct_observations", tmp_path) <= 2


def test_distinct_observations_shuffle_the_recordings_once(spark, tmp_path):
    recordings, identifications, species = observation_tables(spark, tmp_path)
    for table, name in ((recordings, "recordings"), (identifications, "identifications"), (species, "species_list")):
        table.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    # A second recording of the same name makes one more observation, however often it is repeated.
    other = recordings.where("rec_id = 'r1'").withColumn("user_anon", F.lit("other"))
    other.union(other).write.mode("append").parquet(f"{tmp_path}/recordings.parquet")
    assert incremental.stream_distinct_observations(spark, str(tmp_path)).count() == 61
    assert batches(spark, "distinct_observations", tmp_path) == 1


def test_only_results_that_come_again_are_looked_up_in_whole_rows(spark, tmp_path, monkeypatch):
    recordings, ids, species = observation_tables(spark, tmp_path / "in")
    path, looked_up, plain = str(tmp_path / "out"), [], exchange.sized_broadcast
    monkeypatch.setattr(exchange, "sized_broadcast", lambda rows: looked_up.append(as_bag(rows.collect())) or plain(rows))
    first, second = ids.where("song_start < 31"), ids.where("song_start >= 30")
    for delivery in (first, second):
        exchange.take_delivery(spark, path, delivery, recordings, species)
    assert looked_up == [[("i30",)]]
    assert [tuple(r)[2:] for r in exchange.observation_versions(spark, path).orderBy("version").collect()] == [(31, 31, 0), (60, 30, 1)]
