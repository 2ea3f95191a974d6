"""Species-list maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aviary.operators import taxonomy as ops
from aviary.session import input_job_dir
from aviary.sources.sinks import sink_csv, store_table
from aviary.sources.tables import read_input


def reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reconcile_species(
        read_input(spark, data_dir, "species_labels"), read_input(spark, data_dir, "taxonomy")
    )


def reconcile_species(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile classifier labels with the taxonomy and write the ``;`` species list with a header."""
    table = store_table(reconciled(spark, data_dir), "species_list")
    sink_csv(table, out_dir or input_job_dir(spark, "reconciled_species", data_dir), sep=";")
    return table


def species_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.species_list_drift(reconciled(spark, data_dir), read_input(spark, data_dir, "species_list"))
