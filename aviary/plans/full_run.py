"""The whole analysis in one run: observations are prepared and gridded once, and every product is made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.operators import atlas, stats
from aviary.operators import observations as obs
from aviary.plans import density, statistics
from aviary.plans.observations import prepared
from aviary.session import input_job_dir
from aviary.sources.sinks import sink_parquet
from aviary.sources.tables import read_input


def run_all_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, observations: DataFrame | None = None
) -> DataFrame:
    """Write every product to its own folder below ``out_dir`` and report their row counts.

    With ``observations``, a stored table of prepared observations, the run
    starts from that, doesn't write it again and reads no recordings or
    identifications.
    """
    path = out_dir or input_job_dir(spark, "all_analyses", data_dir)
    products = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        products[name] = spark.read.schema(df.schema).parquet(sink_parquet(df, f"{path}/{name}"))
        return products[name]

    if observations is None:
        write("prepare_observations", prepared(spark, data_dir))
    else:
        products["prepare_observations"] = observations
    facts = products["prepare_observations"]
    squares = write("add_grid", obs.add_grid(facts))
    clean = obs.clean_observations(facts)
    write("clean_species_counts", stats.species_counts(clean))
    write("confidence_histogram", stats.confidence_histogram(clean))
    write("monthly_profile", statistics.monthly_counts(facts))
    write("species_map_points", statistics.map_points(facts))
    cells = write("clip_hex_cells", density.land_cells(clean, density.rings(spark, data_dir)))
    write("density_summary", density.summarise(clean, cells))
    write("atlas_candidates", atlas.atlas_candidates(
        obs.atlas_prefilter(squares), read_input(spark, data_dir, "squares"), read_input(spark, data_dir, "square_docs"),
        read_input(spark, data_dir, "expectations"), atlas.name_lookup(read_input(spark, data_dir, "bird_names")),
    ))
    counts = [df.agg(F.lit(name).alias("product"), F.count(F.lit(1)).alias("rows")) for name, df in products.items()]
    report = counts[0]
    for count in counts[1:]:
        report = report.unionByName(count)
    return report
