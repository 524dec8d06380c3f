"""Publish and read dashboard files at paths that are stable across releases.

    current/analytics.json           the analytics document
    current/recommendations/*.json   one record per user
    earlier/000001/                  archived releases; retention is left to the owner
    drafts/                          staged releases from in-progress or failed runs

A release is staged as a draft and then renamed, so its analytics and recommendations become visible together. This
requires atomic directory renames, as on HDFS or a POSIX file system. Concurrent publishers are not supported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from waypost.schemas import TEXT_MAP, struct_of
from waypost.sources.files import Folder
from waypost.sources.lists import USER_LISTS_SCHEMA
from waypost.sources.report import DOCUMENT_SCHEMA, TYPE_FIELD_MAPPING_TYPE
from waypost.sources.store import JSON, MissingTable
from waypost.workspace import run_concurrently

CURRENT = "current"
EARLIER = "earlier"
DRAFTS = "drafts"
DOCUMENT_NAME = "analytics.json"
LISTS_NAME = "recommendations"

# Field names are data-dependent, so each district record is declared as a map.
COUNT_FIELDS_SCHEMA = struct_of(
    clusters=struct_of(
        type_fields=TYPE_FIELD_MAPPING_TYPE, districts=ArrayType(TEXT_MAP)
    )
)


class Dashboard:
    """Output directory for the dashboard and other external consumers. Files are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.document_path = f"{self._folder.path}/{CURRENT}/{DOCUMENT_NAME}"
        self.lists_path = f"{self._folder.path}/{CURRENT}/{LISTS_NAME}"

    def publish(self, document_df: DataFrame, recommendations_df: DataFrame) -> None:
        """Publish a single-row analytics document and recommendations. On error, the previous release stays current."""
        self._restore()
        staging_dir = f"{DRAFTS}/{uuid.uuid4().hex}"
        run_concurrently(
            self._spark,
            lambda: self._write(document_df.coalesce(1), f"{staging_dir}/_document"),
            lambda: self._write(recommendations_df, f"{staging_dir}/{LISTS_NAME}"),
        )
        (part_file,) = self._folder.names(f"{staging_dir}/_document/*.json")
        self._folder.rename(
            f"{staging_dir}/_document/{part_file}", f"{staging_dir}/{DOCUMENT_NAME}"
        )
        try:
            self._set_aside()
            self._folder.rename(staging_dir, CURRENT)
        finally:
            self._restore()

    def document(self) -> DataFrame:
        """Read the current analytics document."""
        return self._read(self.document_path, DOCUMENT_SCHEMA)

    def lists(self) -> DataFrame:
        """Read the current recommendation lists, one row per user."""
        return self._read(self.lists_path, USER_LISTS_SCHEMA)

    def type_counts(self) -> DataFrame:
        """Unpivot the document's per-type count fields into ``n_places`` per ``district`` and ``place_type``."""
        return (
            self._read(self.document_path, COUNT_FIELDS_SCHEMA)
            .select(
                "clusters.type_fields", F.explode("clusters.districts").alias("fields")
            )
            .select("fields", F.inline("type_fields"))
            .selectExpr(
                "fields['District'] AS district",
                "Type AS place_type",
                "bigint(fields[field]) AS n_places",
            )
        )

    def _set_aside(self) -> None:
        if self._folder.has_match(CURRENT):
            self._folder.make_folder(EARLIER)
            self._folder.rename(CURRENT, _archive_path(self._last_earlier() + 1))

    def _restore(self) -> None:
        """Restore the latest archived release if there is no current release."""
        if not self._folder.has_match(CURRENT) and (
            release_number := self._last_earlier()
        ):
            self._folder.rename(_archive_path(release_number), CURRENT)

    def _last_earlier(self) -> int:
        return max(
            (
                int(name)
                for name in self._folder.names(f"{EARLIER}/*")
                if name.isdecimal()
            ),
            default=0,
        )

    def _write(self, df: DataFrame, relative_path: str) -> None:
        df.write.options(**JSON.options).json(f"{self._folder.path}/{relative_path}")

    def _read(self, path: str, schema: StructType) -> DataFrame:
        if not self._folder.has_match(CURRENT):
            raise MissingTable(f"no release has been published to {self._folder.path}")
        return self._spark.read.options(**JSON.options).schema(schema).json(path)


def _archive_path(release_number: int) -> str:
    return f"{EARLIER}/{release_number:06d}"
