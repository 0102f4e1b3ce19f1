"""Names, types and fixed vocabularies of the house-sale feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 delivered fields of a sale line, in file order.
SALE_FIELDS: tuple[str, ...] = (
    "id", "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot",
    "floors", "waterfront", "view", "condition", "grade", "yr_built", "zipcode",
    "lat", "long",
)

# Delivery metadata carried by the report feed beside the 16 fields.
DELIVERY_FIELDS: tuple[str, ...] = ("src_file", "received_at")

# Target type of each field once a line is typed.
SALE_TYPES: dict[str, T.DataType] = {
    "id": T.LongType(),
    "date": T.DateType(),
    "price": T.DoubleType(),
    "bedrooms": T.IntegerType(),
    "bathrooms": T.DoubleType(),
    "sqft_living": T.DoubleType(),
    "sqft_lot": T.DoubleType(),
    "floors": T.DoubleType(),
    "waterfront": T.StringType(),
    "view": T.StringType(),
    "condition": T.StringType(),
    "grade": T.IntegerType(),
    "yr_built": T.IntegerType(),
    "zipcode": T.StringType(),
    "lat": T.DoubleType(),
    "long": T.DoubleType(),
}

INTEGER_FIELDS = tuple(c for c in SALE_FIELDS if isinstance(SALE_TYPES[c], (T.LongType, T.IntegerType)))
DECIMAL_FIELDS = tuple(c for c in SALE_FIELDS if isinstance(SALE_TYPES[c], T.DoubleType))
TEXT_FIELDS = ("waterfront", "view", "condition", "zipcode")
LABEL_FIELDS = ("waterfront", "view", "condition")

# Schema of the raw report feed: every field as delivered text.
RAW_SALE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALE_FIELDS]
    + [T.StructField("src_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
)

TYPED_SALE_SCHEMA = T.StructType(
    [T.StructField(c, SALE_TYPES[c]) for c in SALE_FIELDS]
    + [T.StructField("src_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
)

# The model job's columns.  The model drops these before fitting.
NON_FEATURES: tuple[str, ...] = ("id", "date", "zipcode", "lat", "long")
LABEL = "price"
# The ten features, in file order.
FEATURES: tuple[str, ...] = tuple(c for c in SALE_FIELDS if c not in NON_FEATURES and c != LABEL)
# Columns filled with medians: the label and the ten features.
MODEL_COLUMNS: tuple[str, ...] = (LABEL,) + FEATURES

# Text that the model feed uses for a missing value (pandas' default NA spellings).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Score of each view label, used when a real mean view score is wanted.
VIEW_SCORES: dict[str, int] = {"No View": 0, "Fair": 1, "Average": 2, "Good": 3, "Excellent": 4}

# Names under which the four market reports are published.
REPORT_FILES: dict[str, str] = {
    "price_stats_by_zipcode": "price_stats_by_zipcode",
    "features_by_bedrooms": "house_features_analysis",
    "condition_grade_distribution": "condition_distribution",
    "waterfront_summary": "waterfront_analysis",
}

SALE_DATE_FORMAT = "yyyyMMdd'T'HHmmss"
