"""The tables in an output folder, used to pass data between jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from waypost.operators.changes import RATING_KEY
from waypost.schemas import (
    BOOLEAN,
    DATED_RATINGS_SCHEMA,
    DOUBLE,
    INT,
    LISTING_FIELDS,
    LISTING_KEY,
    LISTING_STATES_SCHEMA,
    LONG,
    PLACE_HISTORY_SCHEMA,
    PLACES_SCHEMA,
    RATING_VALUES_SCHEMA,
    RATINGS_SCHEMA,
    TEXT,
    TRAVELLERS_SCHEMA,
    TYPE_COUNTS_SCHEMA,
    struct_of,
)
from waypost.sources.daily import DailyTable
from waypost.sources.dashboard import Dashboard
from waypost.sources.lists import RecommendationStore
from waypost.sources.models import ModelStore
from waypost.sources.report import ReportStore
from waypost.sources.screened import ValidatedTable
from waypost.sources.store import CSV, NUMERIC_CSV, KeyedTable, VersionedTable
from waypost.workspace import make_temp_path

INGESTED_LISTINGS_SCHEMA = struct_of(
    file_id=LONG, **LISTING_FIELDS, malformed_record=TEXT
)
INGESTED_RATINGS_SCHEMA = struct_of(
    file_id=LONG, status=TEXT, user_id=LONG, place_id=LONG, rating=DOUBLE, line=TEXT
)
SAMPLED_RATINGS_SCHEMA = struct_of(
    draw_id=LONG,
    user_id=LONG,
    place_id=LONG,
    weight=INT,
    is_fallback=BOOLEAN,
    rating=DOUBLE,
)
SCREENED_RATINGS_SCHEMA = StructType([*RATINGS_SCHEMA, *struct_of(status=TEXT)])


class Outputs:
    """Table handles for one output folder. Handles are lazy: referencing one neither creates nor reads the table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

        self.listings = ValidatedTable(
            spark, self.path("listings"), INGESTED_LISTINGS_SCHEMA
        )
        self.places = KeyedTable(
            spark, self.path("places"), PLACES_SCHEMA, ["place_id"]
        )
        self.users = VersionedTable(spark, self.path("users"), TRAVELLERS_SCHEMA)
        self.ratings = VersionedTable(
            spark, self.path("ratings"), SAMPLED_RATINGS_SCHEMA
        )
        self.analytics = ReportStore(spark, self.path("analytics"))
        self.model = ModelStore(spark, self.path("model"))
        self.recommendations = RecommendationStore(spark, self.path("recommendations"))
        self.dashboard = Dashboard(spark, self.path("dashboard"))

        self.places_csv = VersionedTable(
            spark, self.path("places_csv"), PLACES_SCHEMA, CSV
        )
        self.users_csv = VersionedTable(
            spark, self.path("users_csv"), TRAVELLERS_SCHEMA, CSV
        )
        self.ratings_csv = VersionedTable(
            spark, self.path("ratings_csv"), RATING_VALUES_SCHEMA, NUMERIC_CSV
        )

        self.place_problems = VersionedTable(
            spark, self.path("place_problems"), struct_of(place_id=LONG, problem=TEXT)
        )
        self.listing_states = KeyedTable(
            spark, self.path("listing_states"), LISTING_STATES_SCHEMA, LISTING_KEY
        )
        self.place_history = VersionedTable(
            spark, self.path("place_history"), PLACE_HISTORY_SCHEMA
        )
        self.district_counts = VersionedTable(
            spark, self.path("district_counts"), TYPE_COUNTS_SCHEMA
        )
        self.ingested_ratings = ValidatedTable(
            spark, self.path("ingested_ratings"), INGESTED_RATINGS_SCHEMA
        )
        self.screened_ratings = ValidatedTable(
            spark, self.path("screened_ratings"), SCREENED_RATINGS_SCHEMA
        )
        self.current_ratings = KeyedTable(
            spark, self.path("current_ratings"), DATED_RATINGS_SCHEMA, RATING_KEY
        )
        self.rating_history = DailyTable(
            spark, self.path("rating_history"), RATINGS_SCHEMA
        )

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Outputs:
        """Return outputs rooted at a new temporary path in the cluster's shared folder."""
        return cls(spark, make_temp_path(spark, name))

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}"
