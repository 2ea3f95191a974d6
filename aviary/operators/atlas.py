"""Atlas comparison: which observations would be new and plausible for their square.

The atlas side (squares, their stored documents, modelled expectations and
the vernacular names) is a set of dimensions bounded by the national grid
times the species list. It is reduced first to one key table with a row
per (listed square, identifier) that is plausible and not yet recorded;
the large observation table then meets it in a single equi-join on
(n, e, identifier), broadcast when the key table's size is proven small.
The observations are never shuffled by square, so a busy square or a
common species cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary import schemas
from aviary.functions.columns import at_least, round_expectation, square_file_name, square_from_file_name, square_key
from aviary.operators.dimensions import join_dimension, materialized, sized_broadcast
from aviary.settings import (
    ATLAS_CLASSES_A_TO_D,
    ATLAS_MIN_EXPECTATION,
    ATLAS_PREDICTION_DIGITS,
    BROADCAST_MAX_ROWS,
    SQUARE_LIMIT,
)

RULES = ("literal", "classes", "all")

# Unicode whitespace, plus the ASCII separators that Python's str.strip removes.
_STRIP_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}\x{85}\x{a0}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}]+$"


# ---------------------------------------------------------------- documents

def keyed_documents(docs: DataFrame) -> DataFrame:
    """Stored documents with integer square keys; non-canonical file names are left out."""
    n, e = square_from_file_name("file_name")
    keyed = docs.select(n, e, "file_name", "doc")
    return keyed.where(
        F.col("n").isNotNull() & F.col("e").isNotNull()
        & (F.col("file_name") == square_file_name("n", "e"))
    )


def square_metadata(square_docs: DataFrame) -> DataFrame:
    """One row per document: square, name, activity category, association area, entries listed."""
    parsed = keyed_documents(square_docs).select(
        "n", "e", F.from_json("doc", schemas.SQUARE_DOC).alias("d")
    )
    return parsed.select(
        "n", "e",
        F.col("d.name").alias("name"),
        F.col("d.activityCategory.value").alias("activity_category"),
        F.col("d.birdAssociationArea.value").alias("bird_association_area"),
        F.coalesce(F.size("d.data"), F.lit(0)).cast("int").alias("species_listed"),
    )


def square_species(square_docs: DataFrame) -> DataFrame:
    """One row per entry of each document's species list, with the JSON kind of its class."""
    entries = keyed_documents(square_docs).select(
        "n", "e",
        F.explode(F.variant_get(F.parse_json("doc"), "$.data", "array<variant>")).alias("entry"),
    )
    cls = F.variant_get("entry", "$.atlasClass", "variant")
    kind = F.schema_of_variant(cls)
    return entries.select(
        "n", "e",
        F.variant_get("entry", "$.speciesId", "string").alias("species_id"),
        F.when(kind == "STRING", F.variant_get(cls, "$", "string")).alias("atlas_class"),
        F.when(kind == "STRING", F.lit("string"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(cls.isNull() | (kind == "VOID"), F.lit("null"))
        .otherwise(F.lit("other")).alias("class_kind"),
    )


def _marks_recorded(atlas_class: Column, rule: str) -> Column:
    """Whether a listed entry marks its species as already recorded in the square.

    literal  every class except the strings A to D (null, other strings and objects)
    classes  only the strings A to D
    all      every listed entry
    """
    if rule == "literal":
        return atlas_class.isNull() | ~atlas_class.isin(*ATLAS_CLASSES_A_TO_D)
    if rule == "classes":
        return atlas_class.isin(*ATLAS_CLASSES_A_TO_D)
    if rule == "all":
        return F.lit(True)
    raise ValueError(f"rule must be one of {RULES}")


def recorded_species(square_docs: DataFrame, rule: str = "literal") -> DataFrame:
    """Distinct (n, e, species_id) a square's document marks as already recorded."""
    entries = keyed_documents(square_docs).select(
        "n", "e", F.explode(F.from_json("doc", schemas.SQUARE_DOC).getField("data")).alias("entry")
    )
    return (
        entries.where(F.col("entry.speciesId").isNotNull() & _marks_recorded(F.col("entry.atlasClass"), rule))
        .select("n", "e", F.col("entry.speciesId").alias("species_id"))
        .distinct()
    )


def square_expectations(expectations: DataFrame) -> DataFrame:
    """One row per square and Finnish name with the first expected value and the list length."""
    parsed = keyed_documents(expectations).select(
        "n", "e", F.explode(F.from_json("doc", schemas.EXPECTATION_DOC)).alias("finnish_name", "entry")
    )
    preds = F.col("entry.predictions")
    return parsed.select(
        "n", "e", "finnish_name",
        F.get(preds, 0).getField("value").alias("first_value"),
        F.coalesce(F.size(preds), F.lit(0)).cast("int").alias("value_count"),
    )


# ---------------------------------------------------------------- names

def name_lookup(bird_names: DataFrame) -> DataFrame:
    """Identifier -> Finnish name from the tab-separated vernacular name file.

    Line 1 is the header. Each line is stripped of surrounding whitespace
    and split on tabs without quoting; lines with fewer than three fields
    are skipped. The last line of an identifier wins.
    """
    fields = F.split(F.regexp_replace("line", _STRIP_PATTERN, ""), "\t", -1)
    parsed = (
        bird_names.where(F.col("line_no") != 1)
        .select("line_no", fields.alias("f"))
        .where(F.size("f") >= 3)
        .select(
            "line_no",
            F.col("f")[0].alias("scientific_name"),
            F.col("f")[1].alias("identifier"),
            F.col("f")[2].alias("finnish_name"),
        )
    )
    latest = F.max_by(F.struct("scientific_name", "finnish_name", "line_no"), "line_no")
    return (
        parsed.groupBy("identifier").agg(latest.alias("x"))
        .select("identifier", "x.scientific_name", "x.finnish_name", "x.line_no")
    )


# ---------------------------------------------------------------- squares

def squares_with_document(squares: DataFrame, square_docs: DataFrame) -> DataFrame:
    """Listed squares (duplicates kept) that have a stored document."""
    docs = keyed_documents(square_docs).select(F.col("n").alias("ykj_n"), F.col("e").alias("ykj_e"))
    return squares.join(docs, on=["ykj_n", "ykj_e"], how="left_semi")


def squares_to_fetch(squares: DataFrame, square_docs: DataFrame) -> DataFrame:
    """Distinct listed squares without a stored document, with their request key ``n:e``."""
    wanted = squares.select("ykj_n", "ykj_e").distinct()
    stored = square_docs.select("file_name")
    missing = wanted.join(
        stored, on=square_file_name("ykj_n", "ykj_e") == F.col("file_name"), how="left_anti"
    )
    return missing.select("ykj_n", "ykj_e", square_key("ykj_n", "ykj_e", ":").alias("square_key"))


def limit_squares(squares: DataFrame, square_docs: DataFrame, limit: int = SQUARE_LIMIT) -> DataFrame:
    """The first ``limit`` listed squares (by row_order) that have a document."""
    return (
        squares_with_document(squares, square_docs)
        .orderBy("row_order")
        .limit(limit)
        .select("row_order", "ykj_n", "ykj_e", "square_name")
    )


# ---------------------------------------------------------------- comparison

def plausible_species(expectations: DataFrame, names: DataFrame, min_expectation: float = ATLAS_MIN_EXPECTATION) -> DataFrame:
    """(n, e, identifier, finnish_name, expectation) whose first expected value meets the threshold.

    Names join on the Finnish name; identifiers whose name is empty never
    qualify.
    """
    exp = square_expectations(expectations).where(at_least("first_value", min_expectation))
    named = names.where(F.col("finnish_name").isNotNull() & (F.col("finnish_name") != "")).select(
        "identifier", "finnish_name"
    )
    return join_dimension(exp, named, on="finnish_name", how="inner").select(
        "n", "e", "identifier", "finnish_name", F.col("first_value").alias("expectation")
    )


def atlas_keys(
    squares: DataFrame,
    square_docs: DataFrame,
    expectations: DataFrame,
    names: DataFrame,
    rule: str = "literal",
    distinct_squares: bool = False,
) -> DataFrame:
    """Candidate keys: one row per listed square (x its listings) and plausible, unrecorded identifier.

    Columns: n, e, identifier, finnish_name, atlas_prediction, square_name,
    activity_category, bird_association_area. With ``distinct_squares`` a
    square listed twice gives its keys once.
    """
    meta = square_metadata(square_docs).select(
        "n", "e", F.col("name").alias("square_name"), "activity_category", "bird_association_area"
    )
    listed = squares.select(F.col("ykj_n").alias("n"), F.col("ykj_e").alias("e"))
    if distinct_squares:
        listed = listed.distinct()
    recorded = recorded_species(square_docs, rule).withColumnRenamed("species_id", "identifier")
    keys = (
        plausible_species(expectations, names)
        .join(meta, on=["n", "e"], how="inner")
        .join(recorded, on=["n", "e", "identifier"], how="left_anti")
        .join(listed, on=["n", "e"], how="inner")
    )
    return keys.select(
        "n", "e", "identifier", "finnish_name",
        round_expectation("expectation", ATLAS_PREDICTION_DIGITS).alias("atlas_prediction"),
        "square_name", "activity_category", "bird_association_area",
    )


def atlas_candidates(
    observations: DataFrame,
    squares: DataFrame,
    square_docs: DataFrame,
    expectations: DataFrame,
    names: DataFrame,
    rule: str = "literal",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Observations of species the square's atlas has not recorded but expects.

    ``observations`` are atlas_prefilter rows. One output row per
    observation and listing of its square; no deduplication.
    """
    keys = sized_broadcast(
        materialized(atlas_keys(squares, square_docs, expectations, names, rule)), max_broadcast_rows
    )
    joined = observations.join(keys, on=["n", "e", "identifier"], how="inner")
    return joined.select(*schemas.ATLAS_RESULT_COLUMNS)
