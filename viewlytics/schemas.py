"""Fixed schemas of the log feed, the bronze layer, gold and the dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# One JSON line of a daily log file.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("TotalDuration", T.LongType()),
        T.StructField("AppName", T.StringType()),
    ]
)

RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_score", T.LongType()),
        T.StructField("_source", SOURCE_SCHEMA),
    ]
)

# Flat log rows with the day taken from the file name.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Index", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Id", T.StringType()),
        T.StructField("Score", T.LongType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("TotalDuration", T.LongType()),
        T.StructField("AppName", T.StringType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Output columns of the category pivot, in order, and the labels MostWatch uses.
CATEGORY_COLUMNS = [
    "TVDuration",
    "MovieDuration",
    "SportDuration",
    "ChildDuration",
    "RelaxDuration",
]
DURATION_SUFFIX = "Duration"

# Standard app -> category mapping of the profile jobs.
DEFAULT_APP_CATEGORIES = {
    "CHANNEL": "TVDuration",
    "KPLUS": "TVDuration",
    "VOD": "MovieDuration",
    "FIMS": "MovieDuration",
    "BHD": "MovieDuration",
    "SPORT": "SportDuration",
    "CHILD": "ChildDuration",
    "RELAX": "RelaxDuration",
}

VALIDITY_FIELDS = [
    T.StructField("is_current", T.BooleanType()),
    T.StructField("effective_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
]


def gold_schema(categories: Sequence[str]) -> T.StructType:
    """Schema of the gold table with the given category columns."""
    return T.StructType(
        [T.StructField("Contract", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in categories]
        + [
            T.StructField("MostWatch", T.StringType()),
            T.StructField("SumDuration", T.LongType()),
            T.StructField("RFM", T.LongType()),
            T.StructField("TypeOfCustomers", T.StringType()),
        ]
        + VALIDITY_FIELDS
    )


GOLD_SCHEMA = gold_schema(CATEGORY_COLUMNS)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
# Gold columns that may hold nulls; every other one is required.
GOLD_NULLABLE = {"end_time"}
GOLD_UNIQUE = ["Contract"]

# Contract dimension kept as type-2 history, and its update batches.
DIMENSION_KEY = "Contract"
DIMENSION_ATTRIBUTES = ["Plan", "Region", "Device"]
