"""Writers for prepared tables, reports and per-species outputs.

All writers run in parallel, one file per task. A delimited file "with one
header" is a small header file followed by headerless data parts, so the
files joined in name order form one file with a single header line while no
task has to hold the whole result.

Jobs that write a delimited file return the result as stored in Parquet:
text files can't tell every value apart for every reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aviary.session import fresh_dir, hadoop_path

HEADER_FILE = "header.csv"
# Values are written as they are: outer spaces stay, quotes are doubled.
WRITE_AS_IS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of its own and read it back, so that it is computed once."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a prepared table as Parquet, replacing earlier output by default."""
    df.write.mode(mode).parquet(path)
    return path


def sink_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> str:
    """Write a delimited table; every part file carries the header row."""
    df.write.mode(mode).options(**WRITE_AS_IS).option("header", True).option("sep", sep).csv(path)
    return path


def write_header(spark: SparkSession, path: str, columns: list[str], sep: str) -> None:
    """Put the header line into a file of its own, which sorts before the data parts."""
    fs, target = hadoop_path(spark, f"{path}/{HEADER_FILE}")
    out = fs.create(target, True)
    out.write(bytearray(f"{sep.join(columns)}\n".encode()))
    out.close()


def sink_csv_one_header(df: DataFrame, path: str, sep: str = ";", mode: str = "overwrite") -> str:
    """Write a delimited file with exactly one header line, in parallel; see :func:`read_csv_one_header`."""
    df.write.mode(mode).options(**WRITE_AS_IS).option("header", False).option("sep", sep).csv(path)
    write_header(df.sparkSession, path, df.columns, sep)
    return path


# Written output marks null as an unquoted empty field and the empty string as "".
# Reading with a null marker that never occurs in text keeps the two apart: the
# parser reports an unquoted empty field as this marker (read as null) and a
# quoted empty field as the empty string.
_READ_NULL_MARKER = "\u0000"


def read_csv_output(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Read a delimited output with a header, written by :func:`sink_csv`, keeping '' apart from null."""
    return (
        spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
        .option("nullValue", _READ_NULL_MARKER).schema(schema).csv(path)
    )


def read_csv_one_header(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a file written by :func:`sink_csv_one_header` with a declared schema."""
    return (
        spark.read.option("pathGlobFilter", "part-*").option("header", False).option("sep", sep).option("escape", '"')
        .option("multiLine", True).option("nullValue", _READ_NULL_MARKER).schema(schema).csv(path)
    )


def sink_per_key(df: DataFrame, path: str, key: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """One output folder per value of ``key`` (for example a species slug).

    There is no shuffle by key: every task writes its own file into each
    key folder it holds, so a species with a third of all rows is still
    written by all tasks in parallel. Sorting within each task by the key
    keeps one open file per task at a time.
    """
    (
        df.sortWithinPartitions(key)
        .write.mode(mode)
        .partitionBy(key)
        .option("header", True)
        .format(fmt)
        .save(path)
    )
    return path
