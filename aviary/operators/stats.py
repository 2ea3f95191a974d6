"""Aggregations of the statistics, seasonality and density jobs.

All are hash aggregations with partial (map-side) aggregation, so a
species or user holding a large share of the rows is reduced to one row
per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aviary.functions.columns import slug
from aviary.settings import HISTOGRAM_BINS, TOP_K


def species_counts(df: DataFrame, key: str = "finbif_species") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` keys with most rows, ranked 1..k; ties by key ascending (code-point order).

    The ordering limit runs as a distributed top-k; only the final ``k``
    rows are ranked.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "count")


def histogram_bounds(df: DataFrame, col: str = "prediction") -> tuple[float, float]:
    """Range of the histogram: the data's min and max, widened by 0.5 when equal, 0..1 when empty."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None or hi is None:
        return 0.0, 1.0
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return float(lo), float(hi)


def confidence_histogram(df: DataFrame, col: str = "prediction", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram over the data's own range, empty bins included.

    The two bounds are one aggregated row; every value is then assigned to
    its bin arithmetically and counted, and the counts are laid over the
    full list of bins. The last bin is closed.
    """
    lo, hi = histogram_bounds(df, col)
    width = (hi - lo) / bins
    b = F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int") + 1
    assigned = df.select(F.least(F.greatest(b, F.lit(1)), F.lit(bins)).alias("bin"))
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, on="bin", how="left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def dense_profile(df: DataFrame, key: str, period: str, first: int, last: int, name: str) -> DataFrame:
    """Rows per key and period, with every period ``first..last`` present (zeros filled).

    One aggregation per key builds an array of per-period counts, which is
    then exploded: no join and no second pass over the input.
    """
    periods = list(range(first, last + 1))
    counts = F.array(*[F.count_if(F.col(period) == p) for p in periods])
    per_key = df.groupBy(key).agg(counts.alias("_counts"))
    return per_key.select(
        key, F.posexplode("_counts").alias("_pos", "count")
    ).select(key, (F.col("_pos") + first).cast("int").alias(name), F.col("count").cast("long"))


def species_slugs(species: DataFrame, col: str = "finbif_species") -> DataFrame:
    """File-safe name of each species and how many species share it."""
    with_slug = species.select(col, slug(col).alias("slug"))
    shared = with_slug.groupBy("slug").agg(F.count(F.lit(1)).alias("shared"))
    return with_slug.join(shared, on="slug").select(col, "slug", "shared")
