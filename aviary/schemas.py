"""Declared schemas of the inputs and of the prepared tables.

Raw files are bound to these schemas by column name, never by position,
because the physical column order of an export is not guaranteed.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RECORDINGS = _schema(
    ("rec_id", S), ("user_anon", S), ("date", S), ("time", S), ("rec_type", S),
    ("point_count_loc", S), ("lat", D), ("lon", D), ("url", S),
    ("real_obs", S), ("len", D), ("dur", D),
)
# Columns of a recording that preparation drops.
RECORDINGS_DROPPED = ("real_obs", "len", "dur")

IDENTIFICATIONS = _schema(
    ("species", S), ("prediction", D), ("song_start", D), ("rec_id", S), ("result_id", S),
    ("isseen", B), ("isheard", B), ("orig_prediction", D), ("feedback", S), ("model_version", S),
)
IDENTIFICATIONS_DROPPED = ("orig_prediction", "feedback", "model_version")

SPECIES_LIST = _schema(
    ("species", S), ("count", L), ("breedingtime", S), ("finbif_species", S), ("identifier", S),
)

SPECIES_LABELS = _schema(("species", S), ("label_index", I))

TAXONOMY = _schema(("row_order", L), ("scientific_name", S), ("synonyms", S), ("identifier", S))

BIRD_NAMES = _schema(("line_no", L), ("line", S))

SQUARES = _schema(("row_order", L), ("ykj_n", I), ("ykj_e", I), ("square_name", S))

SQUARE_DOCS = _schema(("file_name", S), ("doc", S))

EXPECTATIONS = _schema(("file_name", S), ("doc", S))

POINT = T.StructType([T.StructField("x", D, True), T.StructField("y", D, True)])

BOUNDARIES = _schema(
    ("name", S), ("polygon_id", I), ("ring_id", I), ("ring", T.ArrayType(POINT, True)),
)

INPUTS: dict[str, T.StructType] = {
    "recordings": RECORDINGS,
    "identifications": IDENTIFICATIONS,
    "species_list": SPECIES_LIST,
    "species_labels": SPECIES_LABELS,
    "taxonomy": TAXONOMY,
    "bird_names": BIRD_NAMES,
    "squares": SQUARES,
    "square_docs": SQUARE_DOCS,
    "expectations": EXPECTATIONS,
    "boundaries": BOUNDARIES,
}

# The observation fact table, in its documented column order.
OBSERVATIONS = _schema(
    ("user_anon", S), ("date", S), ("time", S), ("rec_type", S), ("point_count_loc", S),
    ("lat", D), ("lon", D), ("url", S), ("year", I), ("month", I), ("day", I),
    ("species", S), ("prediction", D), ("song_start", D), ("rec_id", S), ("result_id", S),
    ("isseen", B), ("isheard", B), ("finbif_species", S), ("identifier", S),
)
OBSERVATION_COLUMNS = tuple(OBSERVATIONS.fieldNames())
GRIDDED_COLUMNS = OBSERVATION_COLUMNS + ("n", "e")

# The thirteen columns the atlas comparison works on.
ATLAS_INPUT_COLUMNS = (
    "lat", "lon", "n", "e", "prediction", "month", "identifier", "rec_id", "result_id",
    "song_start", "isseen", "isheard", "date",
)
# The five columns the atlas comparison adds.
ATLAS_ADDED_COLUMNS = (
    "finnish_name", "atlas_prediction", "square_name", "activity_category",
    "bird_association_area",
)
ATLAS_RESULT_COLUMNS = ATLAS_INPUT_COLUMNS + ATLAS_ADDED_COLUMNS

ATLAS_RESULTS = _schema(
    ("lat", D), ("lon", D), ("n", I), ("e", I), ("prediction", D), ("month", I),
    ("identifier", S), ("rec_id", S), ("result_id", S), ("song_start", D), ("isseen", B),
    ("isheard", B), ("date", S), ("finnish_name", S), ("atlas_prediction", D),
    ("square_name", S), ("activity_category", S), ("bird_association_area", S),
)

# A stored atlas document of one square.
SQUARE_DOC = T.StructType([
    T.StructField("name", S, True),
    T.StructField("activityCategory", T.StructType([T.StructField("value", S, True)]), True),
    T.StructField("birdAssociationArea", T.StructType([T.StructField("value", S, True)]), True),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("speciesId", S, True),
        # Read as text: a string class stays a string, an object stays raw JSON.
        T.StructField("atlasClass", S, True),
    ])), True),
])

# An expectations document: Finnish name -> predictions.
EXPECTATION_ENTRY = T.StructType([
    T.StructField("predictions", T.ArrayType(T.StructType([T.StructField("value", D, True)])), True),
])
EXPECTATION_DOC = T.MapType(S, EXPECTATION_ENTRY, True)
