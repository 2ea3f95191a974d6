"""Development samples of the raw files.

The head sample takes the first rows in a total order (the key, then every
other column). The random sample ranks rows by a seeded hash of their
position, so the same input and seed give the same rows. Both first find a
bound a little beyond the last row wanted and sort only the rows within it,
so the final sort gets little more than the sample itself at any input size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.session import input_job_dir
from aviary.settings import SAMPLE_HEAD_ROWS, SAMPLE_RANDOM_ROWS, SAMPLE_RANDOM_SEED
from aviary.sources.sinks import sink_csv, store_table
from aviary.sources.tables import read_input


def _within(df: DataFrame, bound: Column, n: int) -> DataFrame:
    """Rows within ``bound``, or all rows when the bound leaves fewer than ``n``."""
    near = df.where(bound)
    return near if near.count() >= n else df


def _key_bound(df: DataFrame, key: str, n: int, share: float = 0.02) -> Column:
    """A test that about 1.2 ``n`` rows with the smallest keys pass, estimated from a share of the keys."""
    keys = df.select(key).sample(share, seed=0).orderBy(F.col(key).asc_nulls_first()).limit(max(1, int(1.2 * n * share)))
    last = keys.agg(F.max(key)).first()[0]
    return F.col(key).isNull() | (F.col(key) <= F.lit(last)) if last is not None else F.col(key).isNull()


def sample_head(df: DataFrame, key: str, n: int = SAMPLE_HEAD_ROWS) -> DataFrame:
    """First ``n`` rows ordered by ``key`` then the other columns, ascending, nulls first."""
    order = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in df.columns if c != key]
    return _within(df, _key_bound(df, key, n), n).orderBy(*order).limit(n)


def file_place() -> list[Column]:
    """Where a row of a Parquet table stands: its file and its number in that."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def sample_random(
    df: DataFrame, n: int = SAMPLE_RANDOM_ROWS, seed: int = SAMPLE_RANDOM_SEED, place: list[Column] | None = None
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, every row equally likely.

    Each row gets a seeded 64-bit hash of its ``place`` and the ``n``
    smallest hashes win. Copies of a row are separate positions and can both
    be drawn. With :func:`file_place` the draw depends on the files and the
    seed alone; without a place it also depends on how tasks split the rows.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *(place or [F.monotonically_increasing_id()])))
    # Hashes are spread evenly, so the n-th smallest lies below this share of their range.
    share = min(1.0, (n + 10 * math.sqrt(n)) / max(1, df.count()))
    bound = F.col("_h") <= F.lit(min(2**63 - 1, int(-(2**63) + share * 2**64)))
    return _within(keyed, bound, n).orderBy("_h").limit(n).select(*df.columns)


def sample_head_recordings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    sample = store_table(sample_head(read_input(spark, data_dir, "recordings"), "rec_id"), "sample")
    sink_csv(sample, out_dir or input_job_dir(spark, "sample_recordings", data_dir))
    return sample


def sample_head_identifications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    sample = store_table(sample_head(read_input(spark, data_dir, "identifications"), "result_id"), "sample")
    sink_csv(sample, out_dir or input_job_dir(spark, "sample_identifications", data_dir))
    return sample


def sample_random_identifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_random(read_input(spark, data_dir, "identifications"), place=file_place())
