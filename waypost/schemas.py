"""Explicit schemas for the input tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
TEXT_MAP = MapType(TEXT, TEXT)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def array_of_structs(**columns: DataType) -> ArrayType:
    """Build an array type whose elements are structs with the given fields."""
    return ArrayType(struct_of(**columns))


LISTING_COLUMNS = (
    "place_type",
    "place_name",
    "address",
    "grade",
    "district",
    "division",
    "local_authority",
)
LISTING_KEY = ("place_name", "address")
LISTING_DETAILS = tuple(name for name in LISTING_COLUMNS if name not in LISTING_KEY)
LISTING_FIELDS = dict.fromkeys(LISTING_COLUMNS, TEXT)

LISTINGS_SCHEMA = struct_of(**LISTING_FIELDS)
PLACES_SCHEMA = struct_of(place_id=LONG, **LISTING_FIELDS, city=TEXT, tags=TEXT)
PLACE_UPDATES_SCHEMA = struct_of(
    update_id=LONG,
    **LISTING_FIELDS,
    is_closed=BOOLEAN,
    changed_at=TIME,
    received_at=TIME,
)
LISTING_STATES_SCHEMA = struct_of(
    **LISTING_FIELDS, is_closed=BOOLEAN, changed_at=TIME, update_id=LONG
)
TRAVELLERS_SCHEMA = struct_of(user_id=LONG, home_district=TEXT, preferred_types=TEXT)
RATING_VALUES_SCHEMA = struct_of(user_id=LONG, place_id=LONG, rating=DOUBLE)
DATED_RATINGS_SCHEMA = struct_of(
    user_id=LONG, place_id=LONG, rating=DOUBLE, rated_at=TIME
)
RATINGS_SCHEMA = struct_of(
    user_id=LONG, place_id=LONG, rating=DOUBLE, rated_at=TIME, received_at=TIME
)
CANDIDATE_SCORES_SCHEMA = struct_of(user_id=LONG, place_id=LONG, score=DOUBLE)
EXPORT_FILES_SCHEMA = struct_of(file_id=LONG, csv_text=TEXT)
DISTRICTS_SCHEMA = struct_of(district=TEXT, province=TEXT)
TAG_RULES_SCHEMA = struct_of(rule_id=LONG, keyword=TEXT, tag=TEXT)
RECOMMENDATION_ENTRIES_SCHEMA = struct_of(
    user_id=LONG, rank=INT, place_id=LONG, pred_rating=DOUBLE
)
TYPE_COUNTS_SCHEMA = struct_of(
    district=TEXT, place_type=TEXT, n_places=LONG, grade_a_count=LONG
)
PLACE_HISTORY_SCHEMA = struct_of(
    place_id=LONG,
    place_name=TEXT,
    address=TEXT,
    version=INT,
    place_type=TEXT,
    grade=TEXT,
    district=TEXT,
    is_closed=BOOLEAN,
    valid_from=TIME,
    valid_to=TIME,
    n_ratings=LONG,
    mean_rating=DOUBLE,
)

INPUT_TABLES = {
    "raw_places": LISTINGS_SCHEMA,
    "place_files": EXPORT_FILES_SCHEMA,
    "places": PLACES_SCHEMA,
    "place_updates": PLACE_UPDATES_SCHEMA,
    "travellers": TRAVELLERS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_files": EXPORT_FILES_SCHEMA,
    "candidate_scores": CANDIDATE_SCORES_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "tag_rules": TAG_RULES_SCHEMA,
}
