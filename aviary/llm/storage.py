"""Written intermediate tables and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aviary.session import fresh_dir, shuffles_removed


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage: a lost executor costs the lost tasks only, and later
    steps that use the table several times compute it once. What was shuffled
    for it is removed.
    """
    path = fresh_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
