"""Scans of the raw inputs with declared schemas.

Inputs are stored as Parquet (one table per name below a data folder) or
as the original delimited exports. Either way, columns are selected and
cast by name to the declared schema, so a file with reordered or extra
columns reads the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aviary import schemas


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    A missing column is an error; extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    cols: list[Column] = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read Parquet, optionally bound to a schema, pruned and filtered.

    Column selection and the filter reach the Parquet scan.
    """
    df = spark.read.parquet(path)
    if schema is not None:
        df = bind_schema(df, schema)
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


def fields_span_lines(spark: SparkSession, path: str) -> bool:
    """True when a quoted field of a delimited file may hold a line break: some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """Read a delimited export with a header row and bind it by column name.

    Every column is read as text and cast afterwards, so the header decides
    which value lands in which column. Casts follow ANSI rules: a value that
    does not parse fails the run instead of turning silently into null.

    Many tasks read one large file, unless a field holds a line break: then a
    record's end can't be told from within the file, and one task reads it all.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("multiLine", fields_span_lines(spark, path))
        .option("inferSchema", False)
        .csv(path)
    )
    return bind_schema(raw, schema)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a comma-separated export with a header (the raw recordings and identifications)."""
    return scan_delimited(spark, path, schema, ",")


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named inputs stored as Parquet below ``data_dir``."""
    return scan_parquet(spark, input_path(data_dir, name), schemas.INPUTS[name])


def describe_schema(df: DataFrame) -> DataFrame:
    """The columns of a table as rows: position (1-based), name and simple type name."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def read_documents(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """One row per stored JSON document in ``folder``: its file name and raw text.

    This turns a folder of per-square files (atlas documents or
    expectations) into the (file_name, doc) table the atlas jobs read; the
    square key is parsed later from the file name.
    """
    raw = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("doc"))


def read_name_file(spark: SparkSession, path: str) -> DataFrame:
    """The vernacular name file as (line_no, line), line numbers from 1.

    The file is a small dimension, read whole and split into lines, so line
    numbers follow the file's order; the empty piece after a final newline
    is not a line. A missing file fails the run.
    """
    parts = F.split("value", "\n")
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(parts).alias("pos", "line"), F.size(parts).alias("n"))
    return (
        lines.where(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == "")))
        .select((F.col("pos") + 1).cast("long").alias("line_no"), "line")
    )
